"""Analyses of the report feeds, and merging revisions into the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_report_date
from epiframe.operators.latest import latest_per_key
from epiframe.operators.merge import replace_keys
from epiframe.sources import schemas
from epiframe.sources.feeds import OUTCOME_FEED, VACCINATION_FEED, FeedKind, split_feed

KEYS = ["location", "date"]


def feed_rejects(outcome_feed: DataFrame, vaccination_feed: DataFrame) -> DataFrame:
    """Quarantined lines of both feeds with the first offending column."""
    _, bad_o = split_feed(outcome_feed, OUTCOME_FEED)
    _, bad_v = split_feed(vaccination_feed, VACCINATION_FEED)
    return bad_o.unionByName(bad_v)


def feed_revisions(outcome_reports: DataFrame) -> DataFrame:
    """(location, date) keys reported more than once among the valid case
    reports, with the first and last arrival (by received_at, then
    report_id) and their new case counts.  The last one is what the merge
    keeps.  Minima and maxima are partly taken before the shuffle."""
    rows = outcome_reports.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    arrival = F.struct("received_at", "report_id", "new_cases")
    agg = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("reports"),
                                  F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    return agg.filter(F.col("reports") > 1).select(
        *KEYS, "reports",
        F.col("first.received_at").alias("first_received"),
        F.col("last.received_at").alias("last_received"),
        F.col("first.new_cases").alias("first_new_cases"),
        F.col("last.new_cases").alias("last_new_cases"))


def feed_lateness(feed: DataFrame, name: str) -> DataFrame:
    """Report lines by days between the reported day and arrival."""
    lines = feed.select("report_id", "received_at", "date").dropDuplicates(["report_id"])
    lateness = F.datediff(F.to_date("received_at"), parse_report_date("date")).cast("bigint")
    return (lines.groupBy(lateness.alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("reports"))
            .select(F.lit(name).alias("feed"), "lateness_days", "reports"))


def feed_lateness_profile(outcome_feed: DataFrame, vaccination_feed: DataFrame) -> DataFrame:
    """Report lines per feed and lateness in days (NULL: day unreadable)."""
    return (feed_lateness(outcome_feed, "outcome_feed")
            .unionByName(feed_lateness(vaccination_feed, "vaccination_feed")))


def latest_reports(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Per (location, date), the valid report with the latest received_at,
    ties broken by the larger report_id; NULL keys are not merged."""
    keyed = reports.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    return latest_per_key(keyed, KEYS, ["received_at", "report_id"], columns)


def upsert_reports(panel: DataFrame, reports: DataFrame) -> DataFrame:
    """Replace every panel row whose key has a winning report by one row of
    the winner's panel columns; new keys add a row; other rows stay.
    Idempotent: merging the same reports again changes nothing."""
    winners = latest_reports(reports, panel.columns)
    return replace_keys(panel, winners, KEYS)


def upsert_outcome_reports(outcomes: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """The outcomes panel with the latest valid case report per key merged."""
    panel = outcomes.select(*[f.name for f in schemas.OUTCOMES.fields])
    return upsert_reports(panel, outcome_reports)


def upsert_vaccination_reports(vaccinations: DataFrame,
                               vaccination_reports: DataFrame) -> DataFrame:
    """The dose table with the latest valid dose report per key merged; all
    split deliveries of a merged key are replaced by the one report."""
    panel = vaccinations.select(*[f.name for f in schemas.VACCINATIONS.fields])
    return upsert_reports(panel, vaccination_reports)


def valid_reports(feed: DataFrame, kind: FeedKind) -> DataFrame:
    """Valid typed rows of a feed, one per report_id."""
    return split_feed(feed, kind)[0]
