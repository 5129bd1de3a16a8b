"""Latest report per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   payload: list[str]) -> DataFrame:
    """One row per distinct ``keys``: the ``payload`` of the row with the
    largest ``order`` tuple (compared left to right).

    Uses ``max`` over a struct instead of a ranking window.  Partial maxima
    are taken before the shuffle (by sorting, as structs have no fixed width),
    so a key with very many reports is never gathered into one task.
    """
    fields = list(dict.fromkeys(order + [c for c in payload if c not in keys]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("__best")[c].alias(c) for c in payload if c not in keys])
            .select(*payload))
