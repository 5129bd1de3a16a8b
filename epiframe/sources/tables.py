"""Readers for the panel tables and feeds stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.session import limit_tasks
from epiframe.sources import schemas

OUTCOMES = "outcomes"
VACCINATIONS = "vaccinations"
OUTCOME_FEED = "outcome_feed"
VACCINATION_FEED = "vaccination_feed"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming table ``name``; a file stream source given this path
    follows the table whether it is one Parquet file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cases and deaths panel.  Extra columns in the files pass through."""
    limit_tasks(spark)
    return spark.read.parquet(table_path(tables_dir, OUTCOMES))


def read_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dose reports panel.  Extra columns in the files pass through."""
    limit_tasks(spark)
    return spark.read.parquet(table_path(tables_dir, VACCINATIONS))


def read_outcome_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw case and death report feed, read with its all-text schema."""
    return spark.read.schema(schemas.OUTCOME_FEED).parquet(table_path(tables_dir, OUTCOME_FEED))


def read_vaccination_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw dose report feed, read with its all-text schema."""
    return spark.read.schema(schemas.VACCINATION_FEED).parquet(
        table_path(tables_dir, VACCINATION_FEED))
