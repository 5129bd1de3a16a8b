"""Key-replacing merge of report revisions into a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_keys(panel: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Every panel row whose ``keys`` occur in ``updates`` is replaced by the
    update rows of that key; other panel rows (NULL keys included) stay.

    ``updates`` must hold non-NULL keys and the panel's columns.  A left anti
    join removes the replaced rows, then the updates are appended: an
    idempotent merge, so applying the same updates again changes nothing.
    """
    kept = panel.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*panel.columns).unionByName(updates.select(*panel.columns))
