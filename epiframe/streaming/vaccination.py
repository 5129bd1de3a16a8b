"""Running vaccination counts kept current while both panels stream in.

Outcomes and dose rows arrive as two streams, tagged and unioned into one
query.  Each micro-batch appends its rows, repeats included, to two
accumulated catalog tables partitioned by epoch; the batch replaces its own
epoch partition, so a replayed batch does not add rows twice.  The result
is a catalog view over those tables with the shape of the batch analysis
(per-key dose sums, a window over days, a join back to the pairs), so every
read is current: a late row completes the pairs it forms and revises the
totals of its location on and after its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.staging import publish_view
from epiframe.plans import vaccination
from epiframe.sources import schemas
from epiframe.streaming import common

SIDE = "__side"

# The live result: the running counts of the view statement plus doses per
# 100 people.
LIVE_SQL = """
SELECT *, CAST(running_vaccinations AS DOUBLE)
            / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS vaccination_pct
FROM ({query}) AS running
"""


def _tagged(stream: DataFrame, side: str) -> DataFrame:
    cols = [F.col(f.name) if f.name in stream.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.OUTCOMES.fields]
    cols += [F.col("new_vaccinations") if "new_vaccinations" in stream.columns
             else F.lit(None).cast("bigint").alias("new_vaccinations")]
    return stream.select(F.lit(side).alias(SIDE), *cols)


def start_vaccination_progress(spark: SparkSession, outcomes_source: str, doses_source: str,
                               store: str, checkpoint: str, name: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    """Start accumulating both panels under ``store`` into tables
    ``<name>_outcomes`` and ``<name>_doses`` and publish the live result as
    catalog view ``name``; returns the StreamingQuery."""
    o_table, v_table = f"{name}_outcomes", f"{name}_doses"
    common.ensure_epoch_table(spark, o_table, schemas.OUTCOMES, f"{store}/outcomes")
    common.ensure_epoch_table(spark, v_table, schemas.VACCINATIONS, f"{store}/vaccinations")
    query = vaccination.VIEW_SQL.format(outcomes=o_table, vaccinations=v_table)
    publish_view(spark, name, LIVE_SQL.format(query=query), persistent=True)
    o = common.read_stream(spark, outcomes_source, schemas.OUTCOMES, max_files_per_trigger)
    v = common.read_stream(spark, doses_source, schemas.VACCINATIONS, max_files_per_trigger)
    both = _tagged(o, "o").unionByName(_tagged(v, "v"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        outcomes_rows = batch.filter(F.col(SIDE) == "o").select(*schemas.OUTCOMES.fieldNames())
        dose_rows = batch.filter(F.col(SIDE) == "v").select(*schemas.VACCINATIONS.fieldNames())
        common.insert_epoch(outcomes_rows, epoch, o_table)
        common.insert_epoch(dose_rows, epoch, v_table)
        batch.unpersist()

    writer = both.writeStream.outputMode("append").foreachBatch(sink)
    return common.run(writer, checkpoint, available_now)


def read_vaccination_progress(spark: SparkSession, name: str) -> DataFrame:
    """Current running counts over everything accumulated so far."""
    return spark.table(name)
