"""Typed staging tables and named views in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stage_snapshot(df: DataFrame, table: str, columns_ddl: str, location: str) -> DataFrame:
    """Store ``df`` as a typed snapshot table and return the stored rows.

    The rows go to a table of their own with the declared column types at
    ``location``, a fresh folder, so overlapping runs never see each other's
    rows.  The insert converts each value and fails when a text is longer
    than a declared VARCHAR or a number overflows a DECIMAL; then nothing is
    stored and ``table`` stays as it was.  Otherwise ``table`` is pointed at
    the new rows.  The returned DataFrame reads this run's files, so later
    runs and changes to the inputs of ``df`` do not show in it.
    """
    spark = df.sparkSession
    own = f"{table}_{uuid.uuid4().hex}"
    create = f"({columns_ddl}) USING parquet LOCATION '{location}'"
    spark.sql(f"CREATE TABLE {own} {create}")
    try:
        df.write.insertInto(own)
        stored = spark.read.schema(spark.table(own).schema).parquet(location)
    finally:
        spark.sql(f"DROP TABLE {own}")      # the files stay
    if spark.catalog.tableExists(table) and spark.table(table).schema == stored.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} {create}")
    return stored


def publish_view(spark: SparkSession, view: str, query_sql: str,
                 persistent: bool = False) -> DataFrame:
    """Create or replace ``view`` as a stored query and read it by name.

    The view keeps the query text, so every read re-resolves its source
    tables and sees rows appended to them after the view was made.  A
    persistent view lives in the catalog beyond the session; it may only
    read catalog tables or paths, not temporary views.
    """
    kind = "VIEW" if persistent else "TEMP VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS {query_sql}")
    return spark.table(view)


def publish_table(df: DataFrame, table: str, location: str, source: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Write ``df`` to the fresh folder ``location`` and point catalog table
    ``table`` at it.

    The rows are written completely before the catalog changes; an
    existing table is switched with one ``ALTER TABLE ... SET LOCATION``,
    so readers see either the previous or the new rows, never a mix and
    never a missing table.  Earlier folders are left in place.
    """
    spark = df.sparkSession
    options = options or {}
    df.write.format(source).options(**options).save(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, location, source, df.schema, **options)
    return spark.table(table)
