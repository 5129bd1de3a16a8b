"""Ingestion of the raw report feeds.

Report lines arrive as text.  Each count is converted with the tolerant
count parser, and a line with any invalid count is quarantined (kept with
its report_id, the first offending column and its raw text) instead of
being loaded.  Redelivered lines share a report_id and are identical, so
each report_id is loaded once.  Names are copied unchanged (never trimmed
or case-folded), and the day is parsed from ISO or M/d/yyyy text, giving
NULL when it cannot be read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_report_date
from epiframe.functions.numeric import parse_count
from epiframe.sources import schemas


@dataclass(frozen=True)
class FeedKind:
    """How one feed maps onto typed rows."""
    name: str
    text_columns: tuple[str, ...]
    count_columns: tuple[str, ...]
    typed: object


OUTCOME_FEED = FeedKind("outcome_feed", ("continent", "location"),
                        tuple(schemas.OUTCOME_COUNTS), schemas.OUTCOME_REPORTS)
VACCINATION_FEED = FeedKind("vaccination_feed", ("location",),
                            tuple(schemas.VACCINATION_COUNTS), schemas.VACCINATION_REPORTS)


def _parsed(feed: DataFrame, kind: FeedKind) -> DataFrame:
    """Every line with typed values and, for invalid lines, the first
    invalid count column and its text; the raw text fields are kept under
    ``raw_<name>`` for the quarantine."""
    values, checks = {}, {}
    for c in kind.count_columns:
        values[c], checks[c] = parse_count(c)
    first_bad = F.coalesce(*[F.when(~checks[c], F.lit(c)) for c in kind.count_columns])
    bad_text = F.coalesce(*[F.when(~checks[c], F.col(c)) for c in kind.count_columns])
    typed = [F.col("report_id"), F.col("received_at"),
             *[F.col(c) for c in kind.text_columns],
             parse_report_date("date").alias("date"),
             *[values[c].alias(c) for c in kind.count_columns]]
    raw = [F.col(c).alias(f"raw_{c}") for c in ("date", *kind.count_columns)]
    return feed.select(*typed, first_bad.alias("__bad_column"), bad_text.alias("__bad_value"),
                       *raw)


def quarantine_columns(kind: FeedKind) -> list[str]:
    """Columns of a quarantine table: the reject columns, then the whole
    raw line (names as delivered, day and counts as raw text)."""
    return ([f.name for f in schemas.REJECTS.fields] + ["received_at", *kind.text_columns]
            + [f"raw_{c}" for c in ("date", *kind.count_columns)])


def split_feed_lines(feed: DataFrame, kind: FeedKind) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined raw lines), one row per report_id.

    Lines are parsed and told apart first, so that each side only shuffles
    its own lines to drop copies; copies are identical, which makes this a
    hash aggregate without a sort.  A quarantined line keeps its
    report_id, the first invalid count column, that column's text and every
    raw field of the line."""
    parsed = _parsed(feed, kind)
    typed_cols = [f.name for f in kind.typed.fields]
    valid = parsed.filter(F.col("__bad_column").isNull()).select(*typed_cols).distinct()
    rejected = (parsed.filter(F.col("__bad_column").isNotNull())
                .withColumn("feed", F.lit(kind.name))
                .withColumn("column", F.col("__bad_column"))
                .withColumn("value", F.col("__bad_value"))
                .select(*quarantine_columns(kind)).distinct())
    return valid, rejected


def split_feed(feed: DataFrame, kind: FeedKind) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejects as feed, report_id, column, value)."""
    valid, rejected = split_feed_lines(feed, kind)
    return valid, rejected.select(*[f.name for f in schemas.REJECTS.fields])


def load_feed(feed: DataFrame, kind: FeedKind, typed_path: str,
              quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the valid rows as a typed Parquet table and the quarantined
    raw lines beside it, then return both as read back from storage.  Both
    paths must be new: existing data is never replaced."""
    valid, rejected = split_feed_lines(feed, kind)
    spark = feed.sparkSession
    valid.write.parquet(typed_path)
    rejected.write.parquet(quarantine_path)
    return spark.read.parquet(typed_path), spark.read.parquet(quarantine_path)
