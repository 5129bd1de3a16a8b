"""Shared pieces of the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import run_folder
from epiframe.sources.tables import table_path

#: A word: a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of what is written meanwhile as soon
    as it is written, and not when the driver happens to collect its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows read from a table written in the shared folder, so that
    a lost executor does not repeat the work before it.  Unlike a checkpoint
    of the plan, a table tells the planner its true size, also in loops."""
    path = run_folder(df.sparkSession, "steps")
    # Unlike the default codec, zstd holds no direct buffers between files.
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, then: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """The same rows read from a table in the shared folder that is dealt by
    ``key``: later joins on the key move only their other side.  ``then``
    changes the rows once they are dealt, before they are written."""
    spark = df.sparkSession
    buckets, name = shuffle_partitions(spark), f"bucketed_{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        (then(df.repartition(buckets, key)).write.bucketBy(buckets, key).option("compression", "zstd")
         .option("path", run_folder(spark, "steps")).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")         # the files stay
    return table


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def word_count(name: str = "text") -> Column:
    """Number of words in a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(name), F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds each row's position, from 0, in the given order, without sorting
    all rows in one task.  Only one count per partition reaches the driver."""
    sorted_rows = checkpointed(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
        .sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    counts = dict(sorted_rows.groupBy(part.alias("part")).count().collect())
    before, total = {}, 0
    for key in sorted(counts):
        before[key], total = total, total + counts[key]
    if not before:
        return sorted_rows
    offsets = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    return sorted_rows.withColumn(
        name, F.element_at(offsets, part) + F.col(name).bitwiseAND((1 << 33) - 1))
