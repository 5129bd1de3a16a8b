"""Hand-derived answers for the exploration analyses on the invented panels."""

import math

import pytest

from epiframe.plans import exploration as ex
from tests import fixtures


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.fixture(scope="module")
def o(spark):
    return fixtures.outcomes(spark)


@pytest.fixture(scope="module")
def v(spark):
    return fixtures.vaccinations(spark)


def test_country_rows_keep_blank_aggregates(o):
    rows = ex.country_rows(o).collect()
    assert len(rows) == 12
    assert "Europe" not in {r.location for r in rows}
    keys = [(r.location, r.date) for r in rows]
    assert keys == sorted(keys)
    assert ex.key_series(o).columns == ["location", "date", "total_cases", "new_cases",
                                        "total_deaths", "population"]


def test_case_fatality_daily_matches_ignoring_case(o):
    rows = ex.case_fatality_daily(o).collect()
    assert [r.location for r in rows] == ["United States"] * 3
    assert [r.death_pct for r in rows][0] is None
    assert close(rows[1].death_pct, 10.0) and close(rows[2].death_pct, 5.0)


def test_infection_rate_daily(o):
    got = {(r.location, r.date.day): r.infection_pct for r in ex.infection_rate_daily(o).collect()}
    assert len(got) == 13
    assert close(got[("Canada", 1)], 25) and close(got[("Canada", 2)], 20)
    assert close(got[("World", 3)], 0.00000375)
    assert got[("Zeroland", 1)] is None and got[("International", 1)] is None
    assert got[("Nullland", 1)] is None and close(got[("United States", 1)], 0.0)


def test_peak_infection_by_country(o):
    rows = ex.peak_infection_by_country(o).collect()
    got = {r.location: (r.peak_cases, r.peak_infection_pct) for r in rows}
    assert len(rows) == 9
    assert got["Canada"] == (100.0, 25.0)
    assert close(got["North America"][1], 20) and close(got["United States"][1], 20)
    assert got["International"] == (30.0, None)
    assert got["Nullland"] == (None, None) and got["Zeroland"] == (20.0, None)
    pcts = [r.peak_infection_pct for r in rows]
    known = [p for p in pcts if p is not None]
    assert known == sorted(known, reverse=True) and pcts[-3:] == [None] * 3


def test_peak_deaths(o):
    by_country = [(r.location, r.peak_deaths) for r in ex.peak_deaths_by_country(o).collect()]
    assert by_country[:5] == [("World", 15), ("North America", 13), ("United States", 10),
                              ("Oceania", 7), ("Canada", 4)]
    assert by_country[-1] == ("Nullland", None) and len(by_country) == 9
    by_continent = {r.continent: r.peak_deaths for r in ex.peak_deaths_by_continent(o).collect()}
    assert by_continent == {"": 15, "North America": 10, "Europe": 2, "Asia": None}


def test_global_totals_count_aggregates_but_extract_does_not(o):
    g = ex.global_totals(o).collect()
    assert len(g) == 1 and g[0].total_cases == 1000 and g[0].total_deaths == 53
    assert close(g[0].death_pct, 5.3)
    e = ex.extract_global_totals(o).collect()[0]
    assert (e.total_cases, e.total_deaths) == (300, 15) and close(e.death_pct, 5)


def test_global_totals_of_empty_input_is_one_null_row(spark):
    empty = fixtures.outcomes(spark, [])
    assert [tuple(r) for r in ex.global_totals(empty).collect()] == [(None, None, None)]
    assert [tuple(r) for r in ex.extract_global_totals(empty).collect()] == [(None, None, None)]


def test_extract_region_deaths(o):
    got = [(r.location, r.total_deaths) for r in ex.extract_region_deaths(o).collect()]
    assert got == [("North America", 13), ("Oceania", 7)]


def test_extract_peak_infection_and_series(o):
    peak = {r.location: (r.peak_cases, r.peak_infection_pct)
            for r in ex.extract_peak_infection(o).collect()}
    assert len(peak) == 10 and peak["Europe"] == (20, 4.0)
    series = ex.extract_infection_series(o).collect()
    assert len(series) == 13


def test_large_death_sums_do_not_overflow_32_bits(spark):
    rows = [("", "Islands", fixtures.D(2021, 1, d), 1, 1, 1, 1, n)
            for d, n in [(1, 2147483647), (2, 1)]]
    got = ex.extract_region_deaths(fixtures.outcomes(spark, rows)).collect()
    assert got[0].total_deaths == 2147483648


def test_population_revision_splits_ranking(spark):
    rows = [("Asia", "Split", fixtures.D(2021, 1, 1), 100, 5, 5, 0, 0),
            ("Asia", "Split", fixtures.D(2021, 1, 2), 200, 6, 1, 0, 0)]
    df = fixtures.outcomes(spark, rows)
    assert ex.peak_infection_by_country(df).count() == 2
    assert ex.extract_peak_infection(df).count() == 2


def test_repeated_rows_merge_in_series_with_larger_count(spark):
    rows = [("Asia", "Twice", fixtures.D(2021, 1, 1), 100, 5, 5, 0, 0),
            ("Asia", "Twice", fixtures.D(2021, 1, 1), 100, 7, 5, 0, 0)]
    got = ex.extract_infection_series(fixtures.outcomes(spark, rows)).collect()
    assert len(got) == 1 and got[0].peak_cases == 7 and close(got[0].peak_infection_pct, 7.0)


def test_location_filter_and_daily_totals(o):
    rep = ex.location_filtered_report(o).collect()
    assert [r.location for r in rep] == ["United States"]
    daily = {r.date.day: (r.total_cases, r.total_deaths) for r in ex.global_totals_daily(o).collect()}
    assert daily == {1: (120.0, 6.0), 2: (70.0, 8.0), 3: (110.0, 1.0)}
