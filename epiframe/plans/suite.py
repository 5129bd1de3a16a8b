"""Running all exploration analyses together, and publishing extracts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.staging import publish_table
from epiframe.plans import exploration, vaccination

# The dashboard extracts and the analyses that compute them.
EXTRACTS = {
    "global_totals": exploration.extract_global_totals,
    "region_deaths": exploration.extract_region_deaths,
    "peak_infection": exploration.extract_peak_infection,
    "infection_series": exploration.extract_infection_series,
}

# Options of the CSV copies: a header, every field quoted, spaces and line
# breaks kept, quotes doubled, and NULL written as \N so that it stays apart
# from empty and space-only text.  Text that itself starts with a backslash
# is written with one more (see csv_text).
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def run_all_analyses(spark: SparkSession, outcomes: DataFrame, vaccinations: DataFrame,
                     folder: str, outcomes_ref: str, vaccinations_ref: str) -> DataFrame:
    """Run every exploration analysis with default parameters on one
    snapshot of both tables and return (analysis, rows).

    ``outcomes`` and ``vaccinations`` are read once by the caller, so all
    analyses see the same rows.  Every result is computed in full and stored
    as ``<folder>/<analysis>``; the row counts are those of the stored
    results.  The staging table remains afterwards, and so does the view,
    which reads ``outcomes_ref`` and ``vaccinations_ref`` and therefore shows
    rows that arrive later.
    """
    results = {
        "country_rows": exploration.country_rows(outcomes),
        "key_series": exploration.key_series(outcomes),
        "case_fatality_daily": exploration.case_fatality_daily(outcomes),
        "infection_rate_daily": exploration.infection_rate_daily(outcomes),
        "peak_infection_by_country": exploration.peak_infection_by_country(outcomes),
        "peak_deaths_by_country": exploration.peak_deaths_by_country(outcomes),
        "peak_deaths_by_continent": exploration.peak_deaths_by_continent(outcomes),
        "global_totals": exploration.global_totals(outcomes),
        "vaccination_progress": vaccination.vaccination_progress(outcomes, vaccinations),
        "vaccination_progress_staged": vaccination.vaccination_progress_staged(
            outcomes, vaccinations, f"{folder}/staging"),
        "vaccination_progress_view": vaccination.vaccination_progress_view(
            spark, outcomes_ref, vaccinations_ref, persistent=True),
        "extract_global_totals": exploration.extract_global_totals(outcomes),
        "extract_region_deaths": exploration.extract_region_deaths(outcomes),
        "extract_peak_infection": exploration.extract_peak_infection(outcomes),
        "extract_infection_series": exploration.extract_infection_series(outcomes),
    }
    counts = []
    for name, df in results.items():
        df.write.parquet(f"{folder}/{name}")
        counts.append((name, spark.read.parquet(f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "analysis string, rows bigint")


def export_extracts(outcomes: DataFrame, out_dir: str, version: str | None = None,
                    table_prefix: str = "exported_") -> DataFrame:
    """Write the four dashboard extracts under ``out_dir`` and return
    (extract, rows) counted from the written Parquet.

    Each run writes ``<out_dir>/<extract>/<version>/parquet`` and, for tools
    that read text, ``.../csv`` (see CSV_OPTIONS), then switches the catalog
    tables ``<table_prefix><extract>`` and ``<table_prefix><extract>_csv`` to
    the new folders: the new output replaces the earlier one for every reader
    of a table in one catalog step, and no earlier file is deleted.  ``version`` defaults to a new unique
    name.
    """
    spark = outcomes.sparkSession
    version = version or uuid.uuid4().hex
    counts = []
    for name, build in EXTRACTS.items():
        folder = f"{out_dir}/{name}/{version}"
        stored = publish_table(build(outcomes), f"{table_prefix}{name}", f"{folder}/parquet")
        publish_table(csv_text(stored), f"{table_prefix}{name}_csv", f"{folder}/csv", "csv", CSV_OPTIONS)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("extract"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def csv_text(df: DataFrame) -> DataFrame:
    """Text starting with a backslash gets another one, so that no text
    reads as the NULL marker."""
    return df.select(*[F.when(F.col(name).startswith("\\"), F.concat(F.lit("\\"), F.col(name)))
                       .otherwise(F.col(name)).alias(name) if kind == "string" else F.col(name)
                       for name, kind in df.dtypes])


def read_extract_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV copy of an extract back with its schema."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return rows.select(*[F.regexp_replace(name, r"^\\\\", r"\\").alias(name) if kind == "string"
                         else F.col(name) for name, kind in rows.dtypes])
