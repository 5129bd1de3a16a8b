"""Country days and the reports built on them, with answers written out.

All names and counts are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.operators.waves import split_waves
from epiframe.plans import countries
from epiframe.sources import schemas
from tests.fixtures import D
from tests.helpers import assert_same_rows

JAN = lambda day: D(2021, 1, day)


def outcomes(spark, rows):
    return spark.createDataFrame(rows, schemas.OUTCOMES)


def series(name, cases, deaths=None, start=D(2021, 1, 4), population=1000):
    deaths = deaths or [0] * len(cases)
    return [("Asia", name, start + dt.timedelta(k), population, None, c, None, d)
            for k, (c, d) in enumerate(zip(cases, deaths))]


def test_spellings_repeats_and_gaps_are_settled(spark):
    o = outcomes(spark, [
        ("Asia", "Éast ", JAN(1), 100, 5, 5, None, 1),
        ("Asia ", "ÉAST", JAN(1), None, 7, -2, None, None),     # a second report of the day
        ("", " éast", JAN(4), None, None, None, 3, 2),          # days 2 and 3 are missing
        ("Europe", "Éast", JAN(5), 90, 6, 1, None, None),
        ("Asia", "Éast", None, 999, 999, 999, 999, 999),        # no day
        (None, "World", JAN(1), 1, 1, 1, 1, 1), ("Asia", "World", JAN(2), 1, 1, 1, 1, 1),   # half of the rows
        ("Asia", "  ", JAN(1), 1, 1, 1, 1, 1), ("Asia", None, JAN(1), 1, 1, 1, 1, 1)])
    v = spark.createDataFrame([("éast", JAN(2), 4), ("ÉAST ", JAN(2), 4), ("ÉAST ", JAN(2), None),
                               ("Éast", JAN(9), 50), (None, JAN(1), 1), ("Éast", None, 1)], schemas.VACCINATIONS)
    found = countries.harmonized_country_panel(o, v).orderBy("date").collect()
    assert [tuple(row) for row in found] == [
        ("Éast", "Asia", JAN(1), 100, 7, 5, None, 1, 0, True),
        ("Éast", "Asia", JAN(2), 100, 7, None, None, None, 8, False),
        ("Éast", "Asia", JAN(3), 100, 7, None, None, None, 0, False),
        ("Éast", "Asia", JAN(4), 100, 7, None, 3, 2, 0, True),
        ("Éast", "Asia", JAN(5), 90, 6, 1, 3, None, 0, True)]


def test_commonest_spellings_name_a_country(spark):
    row = lambda location, continent, day: (continent, location, JAN(day), 1, 1, 1, 1, 1)
    o = outcomes(spark, [row("B", "Asia", 1), row("b ", "Europe", 2), row("b", " Europe", 3), row("B", "Asia", 4),
                         row("B", None, 5), row("C", "", 1), row("C", "Asia", 2), row("D", None, 1)])
    assert [tuple(r) for r in countries.country_names(o).collect()] == [("b", "B", "Asia")]


def test_panel_is_read_once_for_the_names(spark):
    plan = countries.country_names(outcomes(spark, series("A", [1])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1


def test_doses_outside_the_reports_add_no_days(spark):
    rows = series("A", [1, None, 1]) + series("Unplaced", [1]) + series("Alone", [5])
    o = outcomes(spark, [r for r in rows if r[5]]).withColumn(
        "continent", F.when(F.col("location") != "Unplaced", F.col("continent")))
    v = spark.createDataFrame([("a", D(2021, 1, 1), 100), ("A", D(2021, 1, 5), 7), ("A ", D(2021, 1, 5), 7),
                               ("A", D(2021, 1, 6), None), ("A", D(2022, 1, 1), 9), ("Unheard of", D(2021, 1, 4), 3),
                               ("Unplaced", D(2021, 1, 4), 3)], schemas.VACCINATIONS)
    found = countries.harmonized_country_panel(o, v).orderBy("location", "date").collect()
    assert [(row.location, row.date.day, row.new_cases, row.doses, row.reported) for row in found] == [
        ("A", 4, 1, 0, True), ("A", 5, None, 14, False), ("A", 6, 1, 0, True), ("Alone", 4, 5, 0, True)]
    found = countries.fatality_by_vaccination_coverage(o, v, width=1).orderBy("coverage_from").collect()
    assert [(row.coverage_from, row.country_days) for row in found] == [(0, 2), (1, 2)]
    none = countries.weekly_situation_report(o.limit(0), v)
    assert none.collect() == []


@pytest.mark.parametrize("report", [countries.weekly_situation_report, countries.fatality_by_vaccination_coverage])
def test_days_of_a_country_are_brought_together_once(spark, report):
    v = spark.createDataFrame([("A", JAN(4), 1)], schemas.VACCINATIONS)
    plan = report(outcomes(spark, series("A", [1])), v)._jdf.queryExecution().executedPlan().toString()
    # Reports and doses are summed up by country and day in one shuffle and never joined.
    assert sum("Exchange hashpartitioning" in line and "date#" in line for line in plan.splitlines()) == 1
    assert not any("Join [" in line and "date#" in line.split("Join [")[1] for line in plan.splitlines())


def test_running_doses_sort_no_days_again(spark):
    v = spark.createDataFrame([("A", JAN(4), 1)], schemas.VACCINATIONS)
    coverage = countries.fatality_by_vaccination_coverage(outcomes(spark, series("A", [1])), v)
    plan = coverage._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [" in line and "date#" in line for line in plan.splitlines()) == 1


def test_delay_of_planted_deaths_is_found(spark):
    rng = np.random.default_rng(1)
    cases = rng.integers(100, 1000, 80).tolist()
    deaths = [0] * 9 + [c // 10 for c in cases]
    late = series("Late", cases, deaths[:80])
    late[40] = (*late[40][:5], None, *late[40][6:])             # a day without a count
    o = outcomes(spark, late + series("Constant", [5] * 80, deaths[:80]) + series("Short", cases[:29], deaths[:29]))
    found = countries.case_to_death_delay(o).collect()
    assert [(row.location, row.delay_days) for row in found] == [("Late", 9)]
    assert found[0].correlation > 0.999 and found[0].death_pct == pytest.approx(10, abs=0.2)


def test_reproduction_number_of_steady_and_doubling_cases(spark):
    o = outcomes(spark, series("Steady", [50] * 40) + series("Growing", [2 ** (k // 2) for k in range(40)])
                 + series("Quiet", [3] + [0] * 39) + series("Gaps", [50, None, -4] * 12))
    found = {}
    for row in countries.reproduction_number_daily(o).orderBy("date").collect():
        found.setdefault(row.location, []).append(row.reproduction_number)
    assert all(values[:20] == [None] * 20 for values in found.values())
    assert found["Steady"][20:] == pytest.approx([1.0] * 20)
    assert min(found["Growing"][20:]) > 2
    # The pressure of the only cases ends 14 days later, the week of sums after 20.
    assert found["Quiet"][20] == 0 and found["Quiet"][21:] == [None] * 19
    assert all(0.5 < value < 1.5 for value in found["Gaps"][20:])


def test_weeks_compare_with_the_calendar_week_before(spark):
    rows = series("A", [10] * 7 + [15] * 7 + [0], start=D(2021, 1, 4))
    rows += [r for r in series("B", [7] * 15) if r[2] in (D(2021, 1, 4), D(2021, 1, 18))]     # no second week
    v = spark.createDataFrame([("a", D(2021, 1, 10), 30)], schemas.VACCINATIONS)
    found = countries.weekly_situation_report(outcomes(spark, rows), v).orderBy("location", "week_start").collect()
    assert_same_rows([tuple(row)[2:] for row in found], [
        (D(2021, 1, 4), 1000, 70, 0, 30, 7000.0, None), (D(2021, 1, 11), 1000, 105, 0, 0, 10500.0, 50.0),
        (D(2021, 1, 18), 1000, 0, 0, 0, 0.0, -100.0),
        (D(2021, 1, 4), 1000, 7, 0, 0, 700.0, None), (D(2021, 1, 11), 1000, None, None, 0, None, None),
        (D(2021, 1, 18), 1000, 7, 0, 0, 700.0, None)], "weeks")


def test_coverage_steps_are_exact(spark):
    people = 3_000_000_007 * 10
    o = outcomes(spark, series("A", [10, 20, 30, 40, 50], [1, 1, 1, 1, 1], population=people)
                 + series("Nobody", [1], population=0) + series("Unknown", [1], population=None))
    doses = [people // 5 - 1, 1, people, -2 * people, None]
    v = spark.createDataFrame([("A", D(2021, 1, 4 + k), n) for k, n in enumerate(doses)], schemas.VACCINATIONS)
    found = countries.fatality_by_vaccination_coverage(o, v).orderBy("coverage_from").collect()
    assert [tuple(row)[:4] for row in found] == [(-80, 2, 90, 2), (10, 1, 10, 1), (20, 1, 20, 1), (120, 1, 30, 1)]
    assert found[1].death_pct == 10.0


def test_planted_waves_are_told_apart(spark):
    hill = lambda top, days: [round(top * np.exp(-((k - days / 2) / (days / 6)) ** 2)) for k in range(days)]
    cases = [0] * 10 + hill(1000, 60) + [0] * 20 + hill(300, 50) + hill(600, 40)[:25]
    deaths = [0] * len(cases)
    deaths[75] = 7                                              # between two waves: counts to the first
    rows = series("A", cases, deaths) + series("None", [0] * 30) + series("Missing", [None] * 5)
    found = countries.epidemic_waves(outcomes(spark, rows)).orderBy("wave").collect()
    assert [row.wave for row in found] == [1, 2, 3] and {row.location for row in found} == {"A"}
    assert [(row.peak_date - D(2021, 1, 4)).days for row in found] == [40, 115, 160]
    assert [row.deaths for row in found] == [7, 0, 0] and sum(row.cases for row in found) == sum(cases)
    assert [row.ongoing for row in found] == [False, False, True]
    assert all(a.end_date < b.start_date for a, b in zip(found, found[1:]))


def test_small_dips_do_not_split_a_wave():
    level = np.array([1, 50, 100, 60, 100, 40, 4, 8, 3, 0, 0, 1, 0], float)
    assert split_waves(level, level > 0, 0.5, 0.05) == [(0, 2, 11, 13, False)]
    assert split_waves(np.array([9.0]), np.array([True]), 0.5, 0.05) == [(0, 0, 0, 1, True)]
