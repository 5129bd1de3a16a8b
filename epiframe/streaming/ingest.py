"""Continuous feed ingestion with quarantine, and merging into the panel.

Report lines are deduplicated on report_id across the whole stream (the
state store remembers every id seen, so copies that arrive far apart are
still dropped).  Each micro-batch is then split as in batch ingestion:
valid rows go to the typed table, invalid lines to the quarantine table.

For merging into the panel, each micro-batch also folds its valid reports
into a compact winners table (the latest report per key so far), and the
merged panel is a catalog view over the base panel and that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators.staging import publish_view
from epiframe.plans import feeds as feed_plans
from epiframe.sources import feeds, schemas
from epiframe.streaming import common

KINDS = {"outcome_feed": (feeds.OUTCOME_FEED, schemas.OUTCOME_FEED),
         "vaccination_feed": (feeds.VACCINATION_FEED, schemas.VACCINATION_FEED)}


def start_feed_ingestion(spark: SparkSession, feed: str, source: str, typed_path: str,
                         quarantine_path: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Start loading feed ``feed`` ('outcome_feed' or 'vaccination_feed')
    from the lines arriving under ``source``; returns the StreamingQuery."""
    kind, schema = KINDS[feed]
    lines = common.read_stream(spark, source, schema, max_files_per_trigger)
    unique = lines.dropDuplicates(["report_id"])

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        valid, rejected = feeds.split_feed_lines(batch, kind)
        common.write_epoch(valid, epoch, typed_path)
        common.write_epoch(rejected, epoch, quarantine_path)
        batch.unpersist()

    writer = unique.writeStream.outputMode("append").foreachBatch(sink)
    return common.run(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, feed: str, typed_path: str) -> DataFrame:
    """Typed rows loaded so far."""
    kind, _ = KINDS[feed]
    return common.read_all_epochs(spark, typed_path, kind.typed)


def read_quarantined(spark: SparkSession, feed: str, quarantine_path: str) -> DataFrame:
    """Quarantined raw lines so far (see feeds.quarantine_columns)."""
    kind, raw_schema = KINDS[feed]
    types = {f.name: f.dataType for f in list(schemas.REJECTS.fields) + list(raw_schema.fields)}
    fields = [T.StructField(c, types.get(c, types.get(c.removeprefix("raw_"))))
              for c in feeds.quarantine_columns(kind)]
    return common.read_all_epochs(spark, quarantine_path, T.StructType(fields))


def merged_outcomes(panel: DataFrame, spark: SparkSession, typed_path: str) -> DataFrame:
    """The outcomes panel merged with every valid report loaded so far: per
    key the latest received report (then larger report_id) replaces the
    panel rows.  Evaluated on read, so it is current after every committed
    micro-batch, and a report older than one already applied changes
    nothing."""
    reports = read_ingested(spark, "outcome_feed", typed_path)
    return feed_plans.upsert_outcome_reports(panel, reports)


# The live panel: base rows whose key has no accepted report, plus the
# accepted report of every key, as of the newest committed epoch.
LIVE_PANEL_SQL = """
WITH accepted AS (
  SELECT {cols} FROM {winners} WHERE epoch = (SELECT max(epoch) FROM {winners})
)
SELECT {cols} FROM {base} AS b
LEFT ANTI JOIN accepted AS w ON b.location = w.location AND b.date = w.date
UNION ALL
SELECT {cols} FROM accepted
"""


def start_panel_upsert(spark: SparkSession, source: str, base_ref: str, base: str,
                       checkpoint: str, winners_table: str, view: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start merging case reports arriving under ``source`` into the
    outcomes panel ``base_ref`` (a table name or ``parquet.`path```).

    Each micro-batch, after copies of earlier report_ids are dropped, is
    split into valid rows and quarantined lines (written under ``base`` as
    epochs).  The valid rows are folded into ``winners_table``: per
    (location, date) the report with the latest received_at, then larger
    report_id, among the winners of the epoch before and the batch.  They are
    stored as the batch's own epoch under ``base``, so a replayed batch only
    replaces its own rows, and a job that starts in a new process, with an
    empty catalog, finds the earlier winners again.  ``view`` is the merged
    panel: base rows of keys without a report plus the newest winners.
    """
    kind, schema = KINDS["outcome_feed"]
    lines = common.read_stream(spark, source, schema, max_files_per_trigger)
    unique = lines.dropDuplicates(["report_id"])
    winner_cols = ["received_at", "report_id"] + schemas.OUTCOMES.fieldNames()
    cols = ", ".join(schemas.OUTCOMES.fieldNames())
    winner_types = T.StructType([schemas.OUTCOME_REPORTS[c] for c in winner_cols])
    common.ensure_epoch_table(spark, winners_table, winner_types, f"{base}/winners")
    publish_view(spark, view, LIVE_PANEL_SQL.format(cols=cols, base=base_ref, winners=winners_table),
                 persistent=True)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        valid, rejected = feeds.split_feed_lines(batch, kind)
        common.write_epoch(valid, epoch, f"{base}/typed")
        common.write_epoch(rejected, epoch, f"{base}/quarantine")
        arriving = valid.select(*winner_cols)
        earlier = batch.sparkSession.table(winners_table).filter(F.col(common.EPOCH) < epoch)
        newest = earlier.agg(F.max(common.EPOCH)).first()[0]
        earlier = earlier.filter(F.col(common.EPOCH) == F.lit(newest)).select(*winner_cols)
        winners = feed_plans.latest_reports(earlier.unionByName(arriving), winner_cols)
        common.insert_epoch(winners, epoch, winners_table)
        batch.unpersist()

    writer = unique.writeStream.outputMode("append").foreachBatch(sink)
    return common.run(writer, checkpoint, available_now)
