"""Lasting views for dashboards.

The views keep the plain-SQL statements of their analyses, which Spark reads
as well, over the stored panels.  They hold no rows: every read lists the
panels' files anew, so rows that were appended since show up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.staging import publish_view
from epiframe.plans import sql_statement
from epiframe.plans.vaccination import VIEW_NAME, VIEW_SQL

EXTRACTS = ["extract_global_totals", "extract_region_deaths", "extract_peak_infection", "extract_infection_series"]


def publish_dashboard_views(spark: SparkSession, outcomes_ref: str, vaccinations_ref: str) -> DataFrame:
    """Create or replace the views of the four extracts and of the running
    dose counts in the session's current database, and return (view, rows) as
    read through them.

    The references name catalog tables or paths, as in ``parquet.`path```.
    Any session that uses the catalog can read the views by name."""
    statements = {name: f"WITH outcomes AS (SELECT * FROM {outcomes_ref})\n{sql_statement(name)}"
                  for name in EXTRACTS}
    statements[VIEW_NAME] = VIEW_SQL.format(outcomes=outcomes_ref, vaccinations=vaccinations_ref)
    database = spark.catalog.currentDatabase()
    # With its database a name never means a session's temporary view.
    views = {name: publish_view(spark, f"{database}.{name}", sql, persistent=True)
             for name, sql in statements.items()}
    return reduce(DataFrame.unionByName, [
        view.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        for name, view in views.items()])
