"""Backtested forecasts and nowcasts, with answers written out.

All names, counts and report lines are made up for the tests."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from epiframe import jobs
from epiframe.plans import outlook
from epiframe.sources import schemas
from tests.fixtures import D
from tests.test_countries import outcomes, series

MONDAY = D(2021, 1, 4)


def test_growth_of_the_last_week_fades(spark):
    weeks = [99] * 10 + [99, 199, 300, 350]
    days = [c for week in weeks for c in [week, 0, 0, 0, None, 0, 0]]
    rows = series("Grown", days + [5] * 3) + series("Short", days[:7 * 12])       # a part of a week does not count
    found = outlook.backtest_case_forecast(outcomes(spark, rows)).orderBy("origin_week", "horizon_weeks").collect()
    at = MONDAY + dt.timedelta(weeks=11)
    assert [tuple(row)[:5] for row in found] == [
        ("Grown", at, 1, 199, 300), ("Grown", at, 2, 199, 350), ("Grown", at + dt.timedelta(7), 1, 300, 350)]
    assert [row.forecast_cases for row in found] == pytest.approx(
        [199 * 2 ** 0.7, 199 * 2 ** (0.7 + 0.49), 300 * math.exp(0.7 * math.log(301 / 200))])


def test_corrections_and_missing_counts_still_get_a_forecast(spark):
    rows = series("Corrected", [-5] * 84 + [None] * 14)
    found = outlook.backtest_case_forecast(outcomes(spark, rows)).collect()
    assert sorted((row.last_cases, row.actual_cases, row.forecast_cases) for row in found) == [
        (-35, 0, 0), (-35, 0, 0), (0, 0, 0)]
    assert outlook.backtest_case_forecast(outcomes(spark, [])).count() == 0


def test_forecasts_beat_the_last_week_and_never_look_ahead(spark, data_dir):
    panel = spark.read.parquet(os.path.join(data_dir, "sf0.01", "outcomes.parquet"))
    error = lambda column: F.sum(F.abs(F.col(column) - F.col("actual_cases")))
    forecast, last = outlook.backtest_case_forecast(panel).agg(error("forecast_cases"), error("last_cases")).first()
    assert forecast < 0.95 * last

    end = D(2021, 8, 1)                                                          # a Sunday
    changed = panel.withColumn("new_cases", F.when(F.col("date") > end, 1_000_000).otherwise(F.col("new_cases")))
    until = lambda rows: {tuple(row) for row in outlook.backtest_case_forecast(rows).filter(F.col("origin_week") < end)
                          .select("location", "origin_week", "horizon_weeks", "forecast_cases").collect()}
    assert until(panel) == until(changed) != set()


def test_known_cases_are_scaled_by_earlier_delays(spark):
    def report(number, arrived, location, date, cases):
        return (number, dt.datetime.combine(arrived, dt.time(9)), "Asia", location, date, None, None, cases, None, None)
    jan = lambda day: D(2021, 1, day)
    reports = spark.createDataFrame([
        report(1, jan(1), "A", jan(1), 10), report(2, jan(2), "A", jan(1), 30),   # revised upwards a day later
        report(3, jan(3), "B", jan(1), 10), report(4, jan(9), "B", jan(1), 99),   # too late to count in the shares
        report(5, jan(5), "A", jan(5), 8), report(6, jan(5), "A", jan(5), 6),     # of one moment, the larger id
        report(7, jan(4), "A", jan(4), 30), report(8, jan(7), "A", jan(4), None), # withdrawn after the day asked for
        report(9, jan(5), None, jan(5), 1), report(10, jan(5), "A", None, 1)], schemas.OUTCOME_REPORTS)
    found = outlook.nowcast_global_cases(reports, jan(5), 3).orderBy("date").collect()
    # Of the first day's 40 cases 10 were known at once and 30 a day later.
    assert [tuple(row) for row in found] == [
        (jan(3), 0, 0.0, 0), (jan(4), 30, 40.0, 0), (jan(5), 6, 24.0, 6)]
    early = outlook.nowcast_global_cases(reports, D(2020, 1, 9), 2).collect()
    assert [tuple(row)[1:] for row in early] == [(0, None, 0), (0, None, 0)]
