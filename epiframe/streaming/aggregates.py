"""Continuously maintained aggregate results.

The batch analyses are applied unchanged to a streaming DataFrame: Spark
keeps their group states in the checkpointed state store, and each
micro-batch emits the complete, current result (one row per group), which
is inserted as a new epoch of an epoch-partitioned result table.  A view
shows the newest epoch.  The result after the whole stream equals the
batch analysis over the whole table, whatever the order in which rows
arrived, because every aggregate used (sum, max) is order independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.staging import publish_view
from epiframe.plans import exploration
from epiframe.sources import schemas
from epiframe.streaming import common

# Analyses that can be kept current over a stream of outcomes rows.
MAINTAINED = {
    "global_totals": exploration.extract_global_totals,
    "region_deaths": exploration.extract_region_deaths,
    "peak_infection": exploration.extract_peak_infection,
    "peak_deaths_by_continent": exploration.peak_deaths_by_continent,
}


LATEST_SQL = "SELECT {cols} FROM {table} WHERE epoch = (SELECT max(epoch) FROM {table})"


def _result_schema(spark: SparkSession, analysis: str):
    return MAINTAINED[analysis](spark.createDataFrame([], schemas.OUTCOMES)).schema


def start_maintained_result(spark: SparkSession, analysis: str, source: str, result_path: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None, name: str | None = None):
    """Start the streaming job that keeps ``analysis`` current over the
    outcomes rows arriving under ``source``; returns the StreamingQuery.

    With ``name``, the epochs are kept in catalog table ``<name>_epochs``
    at ``result_path`` and the current result is catalog view ``name``."""
    stream = common.read_stream(spark, source, schemas.OUTCOMES, max_files_per_trigger)
    result = MAINTAINED[analysis](stream)
    if name:
        schema = _result_schema(spark, analysis)
        table = f"{name}_epochs"
        common.ensure_epoch_table(spark, table, schema, result_path)
        cols = ", ".join(f"`{c}`" for c in schema.fieldNames())
        publish_view(spark, name, LATEST_SQL.format(cols=cols, table=table), persistent=True)

        def sink(df: DataFrame, epoch: int) -> None:
            common.insert_epoch(df, epoch, table)
    else:
        def sink(df: DataFrame, epoch: int) -> None:
            common.write_epoch(df, epoch, result_path)
    writer = result.writeStream.outputMode("complete").foreachBatch(sink)
    return common.run(writer, checkpoint, available_now)


def read_maintained_result(spark: SparkSession, analysis: str, result_path: str) -> DataFrame:
    """The current result of a maintained analysis written without a name."""
    return common.read_latest_epoch(spark, result_path, _result_schema(spark, analysis))
