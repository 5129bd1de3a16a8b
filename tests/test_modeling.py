"""Monotone fit, approximate summaries, forecast and outlier flags."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epiframe.operators.isotonic import pool_adjacent_violators
from epiframe.plans import modeling
from epiframe.sources import tables
from tests import fixtures

D = dt.date


def brute_force_isotonic(y, w):
    """Non-decreasing least-squares fit by the max-min formula
    f(i) = max over a <= i of min over b >= i of the weighted mean of a..b."""
    n = len(y)
    out = []
    for i in range(n):
        best = -math.inf
        for a in range(i + 1):
            low = math.inf
            for b in range(i, n):
                low = min(low, sum(y[a:b + 1]) / sum(w[a:b + 1]))
            best = max(best, low)
        out.append(best)
    return out


def test_pava_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(50):
        n = int(rng.integers(1, 12))
        w = rng.integers(1, 4, n).astype(float)
        y = rng.integers(-20, 20, n).astype(float) * w
        got = pool_adjacent_violators(y, w)
        want = brute_force_isotonic(list(y), list(w))
        assert np.allclose(got, want)


def test_monotone_case_totals_pools_dips_and_weighs_repeats(spark):
    rows = [("Asia", "Dip", D(2021, 1, d), 1, tc, 0, 0, 0)
            for d, tc in [(1, 10), (2, 20), (3, 14), (4, 30), (4, 30), (5, 40)]]
    rows.append(("Asia", "Dip", D(2021, 1, 6), 1, None, 0, 0, 0))
    got = {r.date.day: (r.observed_mean, r.fitted_total_cases)
           for r in modeling.monotone_case_totals(fixtures.outcomes(spark, rows)).collect()}
    assert got == {1: (10.0, 10.0), 2: (20.0, 17.0), 3: (14.0, 17.0), 4: (30.0, 30.0),
                   5: (40.0, 40.0)}


def test_monotone_on_odd_table_is_non_decreasing_and_keeps_the_mean(spark, data_dir):
    o = tables.read_outcomes(spark, os.path.join(data_dir, "odd"))
    fit = modeling.monotone_case_totals(o).toPandas().sort_values(["location", "date"])
    for _, g in fit.groupby("location"):
        assert (np.diff(g["fitted_total_cases"].to_numpy()) >= -1e-6).all()
    rows = (o.filter(F.col("location").isNotNull() & F.col("date").isNotNull()
                     & F.col("total_cases").isNotNull())
            .groupBy("location").agg(F.sum("total_cases").alias("s")).toPandas())
    day_w = (o.filter(F.col("location").isNotNull() & F.col("date").isNotNull()
                      & F.col("total_cases").isNotNull())
             .groupBy("location", "date").count().toPandas())
    merged = fit.merge(day_w, on=["location", "date"])
    fitted_sum = (merged["fitted_total_cases"] * merged["count"]).groupby(merged["location"]).sum()
    for loc, s in zip(rows["location"], rows["s"]):
        assert math.isclose(fitted_sum[loc], s, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    o = tables.read_outcomes(spark, os.path.join(data_dir, folder))
    got = {r.continent: r for r in modeling.approx_infection_pct_quantiles(o).collect()}
    rows = (o.filter((F.rtrim("continent") != "") & (F.col("population") > 0)
                     & F.col("total_cases").isNotNull())
            .groupBy(F.rtrim("continent").alias("continent"), "location")
            .agg(F.max(F.col("total_cases") / F.col("population") * 100).alias("v")).toPandas())
    for cont, g in rows.groupby("continent"):
        values = sorted(g["v"])
        n = len(values)
        r = got[cont]
        assert r.locations == n
        for p, q in [(0.1, r.q10), (0.5, r.q50), (0.9, r.q90)]:
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, q, rel_tol=1e-12)]
            assert any(abs(k - exact_rank) <= max(1, 0.01 * n) for k in ranks), (cont, p)


def test_approx_distinct_locations_within_five_percent(spark, data_dir):
    o = tables.read_outcomes(spark, os.path.join(data_dir, "odd"))
    got = modeling.approx_reporting_locations_daily(o)
    exact = (o.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
             .groupBy("date").agg(F.count_distinct("location").alias("exact"),
                                  F.count(F.lit(1)).alias("n")))
    both = got.join(exact, "date").collect()
    assert len(both) == got.count() == exact.count()
    for r in both:
        assert r.rows == r.n and r.locations >= 0
        assert abs(r.locations - r.exact) <= 0.05 * r.exact


def test_forecast_recovers_held_out_growth(spark):
    # Made-up series: exact 5% daily growth; the last 14 days are held out.
    start = D(2021, 1, 1)
    series = [("Asia", "Growth", start + dt.timedelta(days=i), 1, 0,
               int(round(100 * 1.05 ** i)), 0, 0) for i in range(60)]
    train, held = series[:46], series[46:]
    fc = modeling.case_trend_forecast(fixtures.outcomes(spark, train), horizon_days=14)
    pred = {r.forecast_date: r.forecast_new_cases for r in fc.collect()}
    assert len(pred) == 14
    errors = [abs(pred[r[2]] - r[5]) / r[5] for r in held]
    assert max(errors) < 0.05
    naive = [abs(train[-1][5] - r[5]) / r[5] for r in held]
    assert sum(errors) < sum(naive)


def test_anomalies_match_pandas(spark):
    # Made-up steady series with one spike and one correction.
    start = D(2021, 1, 1)
    values = [100 + (i % 5) for i in range(40)]
    values[30] = 1000
    values[35] = -50
    rows = [("Asia", "Steady", start + dt.timedelta(days=i), 1, 0, v, 0, 0)
            for i, v in enumerate(values)]
    got = modeling.anomalous_report_detection(fixtures.outcomes(spark, rows),
                                              fixtures.vaccinations(spark, []))
    flags = {(r.metric, r.date): r.reason for r in got.collect()}
    s = pd.Series(values, dtype="float64")
    mean = s.shift(1).rolling(28, min_periods=1).mean()
    std = s.shift(1).rolling(28, min_periods=2).std()
    points = s.shift(1).rolling(28, min_periods=0).count()
    want = {}
    for i, v in enumerate(values):
        score = (v - mean[i]) / max(0.0 if math.isnan(std[i]) else std[i], 1.0) \
            if not math.isnan(mean[i]) else math.nan
        if v < 0:
            want[("new_cases", start + dt.timedelta(days=i))] = "negative"
        elif points[i] >= 7 and score > 5:
            want[("new_cases", start + dt.timedelta(days=i))] = "spike"
        elif points[i] >= 7 and score < -5:
            want[("new_cases", start + dt.timedelta(days=i))] = "drop"
    assert flags == want
    assert flags[("new_cases", start + dt.timedelta(days=30))] == "spike"


def test_trailing_statistics_match_rolling_windows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for series in range(4):
        base = float(rng.integers(10, 10 ** 6))
        for i in range(int(rng.integers(1, 90))):
            rows.append((f"s{series}", D(2021, 1, 1) + dt.timedelta(days=i),
                         base + float(rng.normal(0, base / 10))))
    df = spark.createDataFrame(rows, "key string, date date, value double")
    got = modeling.trailing_mean_stddev(df, ["key"], "date", ["value"], 28).toPandas()
    for key, g in got.sort_values(["key", "date"]).groupby("key"):
        s = g["value"].reset_index(drop=True)
        mean = s.shift(1).rolling(28, min_periods=1).mean()
        std = s.shift(1).rolling(28, min_periods=2).std()
        count = s.shift(1).rolling(28, min_periods=0).count()
        assert np.allclose(g["value_mean"].to_numpy(dtype=float), mean, rtol=1e-9,
                           equal_nan=True)
        assert np.allclose(g["value_stddev"].to_numpy(dtype=float), std, rtol=1e-6,
                           atol=1e-6, equal_nan=True)
        assert (g["value_points"].to_numpy() == count.to_numpy()).all()


def test_forecast_follows_weekdays_and_recent_growth(spark):
    # Made-up noisy series: a long flat past, then growth, with quiet Sundays.
    rng, start = np.random.default_rng(2), D(2020, 6, 1)
    level = [200.0] * 150 + [200 * 1.02 ** i for i in range(94)]
    values = [v * (0.3 if (start + dt.timedelta(days=i)).weekday() == 6 else 1.1) * rng.normal(1, 0.05)
              for i, v in enumerate(level)]
    rows = [("Asia", "Weekly", start + dt.timedelta(days=i), 1, 0, int(v), 0, 0) for i, v in enumerate(values)]
    found = modeling.case_trend_forecast(fixtures.outcomes(spark, rows[:-14])).collect()
    assert {r.history_points for r in found} == {len(rows) - 14}
    predicted = {r.forecast_date: r.forecast_new_cases for r in found}
    errors = [abs(predicted[r[2]] - r[5]) / r[5] for r in rows[-14:]]
    naive = [abs(rows[-15][5] - r[5]) / r[5] for r in rows[-14:]]
    assert np.mean(errors) < 0.15 < np.mean(naive)
