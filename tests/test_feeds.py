"""Feed ingestion, quarantine, revisions and merging into the panels."""

import datetime as dt
import os

from pyspark.sql import functions as F

from epiframe.plans import feeds as fp
from epiframe.sources import feeds, schemas, tables
from tests import fixtures

T = dt.datetime

# Report lines made up for the test, with the text defects of real feeds.
OUTCOME_LINES = [
    (1, T(2021, 1, 5, 8), "Asia", "Aland", "2021-01-04", "100", "10", "1", "0", "0"),
    (1, T(2021, 1, 5, 8), "Asia", "Aland", "2021-01-04", "100", "10", "1", "0", "0"),
    (2, T(2021, 1, 6, 8), "Asia", "Aland", "1/4/2021", "100", "12", " 3 ", "0", ""),
    (3, T(2021, 1, 6, 8), "Asia", "Aland", "2021-01-04", "100", "12", "2", "0", "0"),
    (4, T(2021, 1, 7, 8), None, "aland ", "unknown", "100", "n/a", "1", "0", "0"),
    (5, T(2021, 1, 7, 8), "", "Bland", "2021-02-30", "1,234", "12.5", "1", "0", "0"),
    (6, T(2021, 1, 8, 8), "Asia", "Bland", " 2021-01-05 ", None, "12.0", "−1", "0", "0"),
    (7, T(2021, 1, 9, 8), "Asia", None, "2021-01-05", "5", "5", "5", "5", "5"),
]


def _feed(spark):
    return spark.createDataFrame(OUTCOME_LINES, schemas.OUTCOME_FEED)


def test_split_feed_partitions_report_ids(spark):
    valid, rejected = feeds.split_feed(_feed(spark), feeds.OUTCOME_FEED)
    v = {r.report_id: r for r in valid.collect()}
    q = {r.report_id: (r.column, r.value) for r in rejected.collect()}
    assert sorted(v) == [1, 2, 3, 7]
    assert q == {4: ("total_cases", "n/a"), 5: ("population", "1,234"),
                 6: ("new_cases", "−1")}
    assert v[2].date == dt.date(2021, 1, 4) and v[2].new_cases == 3 and v[2].new_deaths == 0
    assert v[1].date == dt.date(2021, 1, 4) and v[7].location is None
    assert valid.columns == [f.name for f in schemas.OUTCOME_REPORTS.fields]


def test_load_feed_writes_typed_and_quarantine(spark, scratch):
    valid, rejected = feeds.load_feed(_feed(spark), feeds.OUTCOME_FEED,
                                      f"{scratch}/typed", f"{scratch}/quarantine")
    assert valid.count() == 4 and rejected.count() == 3
    assert dict(valid.dtypes)["date"] == "date"
    lines = {r.report_id: r for r in rejected.collect()}
    assert lines[5].raw_date == "2021-02-30" and lines[5].raw_total_cases == "12.5"
    assert lines[4].location == "aland " and lines[4].continent is None
    assert rejected.columns[:4] == ["feed", "report_id", "column", "value"]


def test_feed_revisions_first_and_last(spark):
    valid, _ = feeds.split_feed(_feed(spark), feeds.OUTCOME_FEED)
    rows = fp.feed_revisions(valid).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.location, r.date, r.reports) == ("Aland", dt.date(2021, 1, 4), 3)
    assert (r.first_new_cases, r.last_new_cases) == (1, 2)
    assert r.last_received == T(2021, 1, 6, 8)


def test_upsert_replaces_keys_and_is_idempotent(spark):
    panel = fixtures.outcomes(spark, [
        ("Asia", "Aland", dt.date(2021, 1, 4), 90, 8, 1, 0, 0),
        ("Asia", "Aland", dt.date(2021, 1, 4), 90, 8, 1, 0, 0),
        ("Asia", "Aland", dt.date(2021, 1, 3), 90, 7, 1, 0, 0),
        ("Asia", None, dt.date(2021, 1, 3), 1, 1, 1, 1, 1),
    ])
    valid, _ = feeds.split_feed(_feed(spark), feeds.OUTCOME_FEED)
    merged = fp.upsert_outcome_reports(panel, valid)
    rows = sorted(map(tuple, merged.collect()), key=str)
    assert len(rows) == 3
    jan4 = [r for r in rows if r[1] == "Aland" and r[2] == dt.date(2021, 1, 4)]
    assert jan4 == [("Asia", "Aland", dt.date(2021, 1, 4), 100, 12, 2, 0, 0)]
    again = sorted(map(tuple, fp.upsert_outcome_reports(merged, valid).collect()), key=str)
    assert again == rows


def test_lateness_profile_counts_each_report_once(spark):
    profile = {(r.feed, r.lateness_days): r.reports
               for r in fp.feed_lateness(_feed(spark), "outcome_feed").collect()}
    assert profile == {("outcome_feed", 1): 1, ("outcome_feed", 2): 2, ("outcome_feed", None): 2,
                       ("outcome_feed", 3): 1, ("outcome_feed", 4): 1}


def test_ingest_and_rejects_cover_every_report_id(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    for kind, read in [(feeds.OUTCOME_FEED, tables.read_outcome_feed),
                       (feeds.VACCINATION_FEED, tables.read_vaccination_feed)]:
        raw = read(spark, d)
        valid, rejected = feeds.split_feed(raw, kind)
        ids = valid.select("report_id").unionByName(rejected.select("report_id"))
        assert ids.count() == ids.distinct().count() == raw.select("report_id").distinct().count()


def test_upsert_on_odd_tables_is_idempotent(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    valid, _ = feeds.split_feed(tables.read_vaccination_feed(spark, d), feeds.VACCINATION_FEED)
    once = fp.upsert_vaccination_reports(tables.read_vaccinations(spark, d), valid)
    twice = fp.upsert_vaccination_reports(once, valid)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = once.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    merged_keys = fp.latest_reports(valid, ["location", "date"]).select("location", "date")
    dup = keys.join(merged_keys, ["location", "date"]).groupBy("location", "date").count()
    assert dup.filter("count > 1").count() == 0


def test_latest_report_breaks_arrival_ties_by_report_id(spark):
    # Two made-up reports of one key arriving at the same moment.
    same = T(2021, 1, 6, 8)
    lines = [(10, same, "Asia", "Cland", "2021-01-04", "1", "5", "5", "0", "0"),
             (11, same, "Asia", "Cland", "2021-01-04", "1", "7", "7", "0", "0"),
             (9, T(2021, 1, 7, 8), "Asia", "Cland", "2021-01-05", "1", "8", "1", "0", "0")]
    valid, _ = feeds.split_feed(spark.createDataFrame(lines, schemas.OUTCOME_FEED),
                                feeds.OUTCOME_FEED)
    winners = {r.date.day: r.total_cases for r in
               fp.latest_reports(valid, ["location", "date", "total_cases"]).collect()}
    assert winners == {4: 7, 5: 8}
    revisions = fp.feed_revisions(valid).collect()
    assert [(r.reports, r.first_new_cases, r.last_new_cases) for r in revisions] == [(2, 5, 7)]
