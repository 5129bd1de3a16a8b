"""Running all analyses together and exporting the dashboard extracts."""

from epiframe.plans import suite
from tests import fixtures
from tests.helpers import assert_same_rows


def test_export_round_trips_parquet_and_csv(spark, scratch):
    rows = fixtures.OUTCOME_ROWS + [
        ("", " Padded ", fixtures.D(2021, 1, 4), 10, 1, 1, 0, None),
        ("", "", fixtures.D(2021, 1, 4), 10, 1, 1, 0, 3),
        ("", None, fixtures.D(2021, 1, 4), 10, 1, 1, 0, 4),
    ]
    o = fixtures.outcomes(spark, rows)
    counts = {r.extract: r.rows for r in
              suite.export_extracts(o, scratch, version="v1", table_prefix="t_").collect()}
    for name, build in suite.EXTRACTS.items():
        want = build(o)
        assert counts[name] == want.count()
        stored = spark.read.parquet(f"{scratch}/{name}/v1/parquet")
        assert stored.schema == want.schema
        assert_same_rows(stored.collect(), want.collect(), name)
        text = suite.read_extract_csv(spark, f"{scratch}/{name}/v1/csv", want.schema)
        assert_same_rows(text.collect(), want.collect(), name + " csv")
    deaths = {r.location: r.total_deaths for r in
              suite.read_extract_csv(spark, f"{scratch}/region_deaths/v1/csv",
                                     suite.EXTRACTS["region_deaths"](o).schema).collect()}
    assert deaths[" Padded "] is None and deaths[""] == 3 and None not in deaths
    smaller = fixtures.outcomes(spark, fixtures.OUTCOME_ROWS[:3])
    again = {r.extract: r.rows for r in
             suite.export_extracts(smaller, scratch, version="v2", table_prefix="t_").collect()}
    assert spark.table("t_infection_series").count() == again["infection_series"] == 3
    assert spark.read.parquet(f"{scratch}/infection_series/v1/parquet").count() == \
        counts["infection_series"]


def test_exported_csv_keeps_odd_names_and_replaces_earlier_rows(spark, scratch):
    # Made-up names that could break a text format.
    names = ["two\nlines", 'a "quoted" name', "\\N", "\\\\x", "comma, here"]
    day = fixtures.D(2021, 1, 4)
    rows = [("", name, day, 10, 1, 1, 0, k) for k, name in enumerate(names)]
    suite.export_extracts(fixtures.outcomes(spark, rows), scratch, version="v1", table_prefix="odd_")
    schema = spark.table("odd_region_deaths").schema
    text = suite.read_extract_csv(spark, f"{scratch}/region_deaths/v1/csv", schema)
    assert {r.location: r.total_deaths for r in text.collect()} == {n: k for k, n in enumerate(names)}
    suite.export_extracts(fixtures.outcomes(spark, rows[:2]), scratch, version="v2", table_prefix="odd_")
    assert spark.table("odd_region_deaths").count() == 2
    assert spark.table("odd_region_deaths_csv").count() == 2
