"""Analyses and audits on small rows whose answers are written out."""

import datetime as dt

from epiframe.functions.scope import name_matches
from epiframe.plans import exploration, quality
from tests import fixtures

D = dt.date
#: Made-up rows: a repeat, a revision, a correction, a gap and padded names.
ROWS = [
    ("Asia", "Aland", D(2021, 1, 1), 100, 10, 10, 1, 1),
    ("Asia", "Aland", D(2021, 1, 2), 100, 15, 5, 2, 1),
    ("Asia", "Aland", D(2021, 1, 5), 200, 14, -1, 2, 0),
    ("Asia ", "aland ", D(2021, 1, 1), 50, 5, 5, 5, 5),
    ("Europe", "Bland", D(2021, 1, 1), 0, 7, 7, 3, 3),
    ("Europe", "Bland", D(2021, 1, 1), 0, 7, 7, 3, 3),
    ("", "World", D(2021, 1, 1), 1000, 22, 22, 9, 9),
]


def found(df, *columns):
    return {tuple(row[c] for c in columns) for row in df.collect()}


def test_rankings_and_totals(spark):
    o = fixtures.outcomes(spark, ROWS)
    assert found(exploration.continent_totals(o), "continent", "total_cases", "total_deaths") == {
        ("Asia", 19.0, 7.0), ("Europe", 14.0, 6.0)}
    assert found(exploration.fatality_by_country(o), "location", "death_pct") == {
        ("Aland", 2 / 14 * 100), ("aland ", 100.0), ("Bland", 6 / 14 * 100), ("World", 9 / 22 * 100)}
    assert found(exploration.peak_death_pct_by_country(o), "location", "population", "peak_deaths",
                 "peak_death_pct") == {("Aland", 100, 2, 2.0), ("Aland", 200, 2, 1.0), ("aland ", 50, 5, 10.0),
                                       ("Bland", 0, 3, None), ("World", 1000, 9, 9 / 1000 * 100)}
    assert found(exploration.continent_death_totals(o), "continent", "locations", "total_deaths") == {
        ("Asia", 2, 7), ("Europe", 1, 3)}
    assert found(exploration.deaths_per_million_by_country(o), "location", "population",
                 "deaths_per_million") == {("Aland", 100, 20000.0), ("Aland", 200, 10000.0),
                                           ("aland ", 50, 100000.0), ("Bland", 0, None), ("World", 1000, 9000.0)}


def test_series_audits(spark):
    o = fixtures.outcomes(spark, ROWS + [("Asia", "Aland", D(2021, 1, 6), 200, 20, 4, 2, 0)])
    assert found(quality.case_total_breaks(o), "location", "date", "total_cases", "expected_total_cases") == {
        ("Aland", D(2021, 1, 6), 20, 18)}
    assert found(quality.population_revisions(o), "location", "populations", "min_population",
                 "max_population") == {("Aland", 2, 100, 200)}
    assert found(quality.latest_status_by_country(o), "location", "last_date", "population", "total_cases",
                 "total_deaths") == {("Aland", D(2021, 1, 6), 200, 20, 2), ("aland ", D(2021, 1, 1), 50, 5, 5),
                                     ("Bland", D(2021, 1, 1), 0, 7, 3), ("World", D(2021, 1, 1), 1000, 22, 9)}
    doses = fixtures.vaccinations(spark, [("ALAND", D(2021, 1, 1), 4), ("Bland", D(2021, 1, 1), 4)])
    assert found(quality.location_spelling_variants(o, doses), "normalized_location", "location", "outcome_rows",
                 "vaccination_rows") == {("aland", "Aland", 4, 0), ("aland", "aland ", 1, 0), ("aland", "ALAND", 0, 1)}


def test_aggregates_against_their_members(spark):
    o = fixtures.outcomes(spark, ROWS + [
        (None, "Asia", D(2021, 1, 1), 150, 16, 16, 6, 6),
        (" ", "Asia", D(2021, 1, 9), 150, 20, 3, 6, 0),           # no member reported that day
        ("", "High income", D(2021, 1, 1), 9, 9, 9, 9, 9),        # a group without members here
        ("", None, D(2021, 1, 1), 9, 9, 9, 9, 9)])
    audit = quality.aggregate_consistency(o)
    assert found(audit, *audit.columns) == {
        ("Asia", D(2021, 1, 1), 16, 15, 1), ("Asia", D(2021, 1, 2), None, 5, None),
        ("Asia", D(2021, 1, 5), None, -1, None), ("Asia", D(2021, 1, 9), 3, None, None),
        ("Europe", D(2021, 1, 1), None, 14, None), ("World", D(2021, 1, 1), 22, 29, -7),
        ("World", D(2021, 1, 2), None, 5, None), ("World", D(2021, 1, 5), None, -1, None)}
    assert audit._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_name_patterns(spark):
    names = spark.createDataFrame([("a\\b",), ("a%b",), ("A\\Bc",), ("axb",)], "location string")
    assert found(names.filter(name_matches("a\\b%")), "location") == {("a\\b",), ("A\\Bc",)}
    reports = exploration.name_filtered_reports(fixtures.outcomes(spark, ROWS), "%LAND")
    assert found(reports.filter("report <> 'extract_infection_series'"), "report", "continent", "cases",
                 "deaths") == {("peak_deaths_by_continent", "Asia", None, 2.0),
                               ("peak_deaths_by_continent", "Europe", None, 3.0),
                               ("extract_global_totals", None, 28.0, 8.0)}
    assert reports.filter("report = 'extract_infection_series'").count() == 4
    nothing = exploration.name_filtered_reports(fixtures.outcomes(spark, ROWS), "none")
    assert found(nothing, "report", "cases") == {("extract_global_totals", None)}
