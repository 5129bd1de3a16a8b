"""Smoothing, forecasting, outlier flags and approximate summaries.

All of these work on per-(location, day) aggregates, whose size per
location is bounded by the reporting span rather than by the number of
raw rows, so a location with very many rows is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import percent
from epiframe.functions.scope import continent_scope, trimmed
from epiframe.operators.isotonic import monotone_fit

KEYS = ["location", "date"]


def monotone_case_totals(outcomes: DataFrame) -> DataFrame:
    """Per location, the closest non-decreasing series to the reported
    cumulative cases: dips from downward corrections are pooled with their
    neighbours into a weighted mean.  Repeated rows of a day weigh more."""
    fit = monotone_fit(outcomes, "location", "date", "total_cases")
    return fit.withColumnRenamed("fitted", "fitted_total_cases")


def approx_infection_pct_quantiles(outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile, per continent, of each
    location's peak infection percentage.  ``percentile_approx`` keeps a
    mergeable quantile sketch per continent, so the continent's locations
    are never gathered in one place; the rank error is at most n/accuracy."""
    rows = outcomes.filter(continent_scope("named") & (F.col("population") > 0)
                           & F.col("total_cases").isNotNull())
    per_location = rows.groupBy(trimmed("continent").alias("continent"), "location").agg(
        F.max(percent("total_cases", "population")).alias("peak_pct"))
    qs = F.percentile_approx("peak_pct", [0.1, 0.5, 0.9], accuracy)
    agg = per_location.groupBy("continent").agg(F.count(F.lit(1)).alias("locations"),
                                                qs.alias("q"))
    return agg.select("continent", "locations", F.col("q")[0].alias("q10"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


def approx_reporting_locations_daily(outcomes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, the exact number of rows and an estimate (HyperLogLog++, 1%
    relative standard deviation by default) of the distinct locations."""
    rows = outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows"),
                                    F.approx_count_distinct("location", rsd).alias("locations"))


def daily_series(outcomes: DataFrame, value: str) -> DataFrame:
    """One value per (location, day): the mean over the day's rows, so
    exact repeats do not inflate it."""
    return (outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
            .groupBy(*KEYS).agg(F.avg(F.col(value).cast("double")).alias("value")))


def case_trend_forecast(outcomes: DataFrame, horizon_days: int = 14,
                        half_life_days: float = 14.0) -> DataFrame:
    """Forecast each location's daily new cases for the next
    ``horizon_days`` days after its last reported day.

    Fits log(1 + cases) = a + b * day by weighted least squares over the
    location's whole history; a day's weight halves every ``half_life_days``
    before the last one (negative corrections count as 0).  Each day of the
    week then has its own level, the weighted mean of what the trend leaves
    on that day.  All sums are built-in aggregates per location.  Output:
    location, last_date, forecast_date, horizon_days, forecast_new_cases,
    growth_rate (daily, from the slope), recent_mean (weighted mean of the
    daily cases) and history_points."""
    daily = daily_series(outcomes, "new_cases").filter(F.col("value").isNotNull())
    last = daily.groupBy("location").agg(F.max("date").alias("last_date"))
    cases = F.greatest(F.col("value"), F.lit(0.0))
    history = (daily.join(last, "location")
               .withColumn("x", F.datediff("date", "last_date").cast("double"))
               .withColumn("y", F.log1p(cases))
               .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life_days)))
    total = lambda column: F.sum(F.col("w") * column)
    x, y = F.col("x"), F.col("y")
    sums = history.groupBy("location", "last_date").agg(
        F.sum("w").alias("sw"), total(x).alias("sx"), total(y).alias("sy"), total(x * x).alias("sxx"),
        total(x * y).alias("sxy"), total(cases).alias("sc"), F.count(F.lit(1)).alias("history_points"))
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("history_points") > 1) & (spread > 0),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(0.0)
    fit = (sums.withColumn("slope", slope)
           .withColumn("level", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw"))
           .withColumn("recent_mean", F.col("sc") / F.col("sw"))
           .select("location", "last_date", "slope", "level", "recent_mean", "history_points"))
    rest = y - F.col("level") - F.col("slope") * x
    weekdays = (history.join(fit.select("location", "slope", "level"), "location")
                .groupBy("location", F.weekday("date").alias("weekday"))
                .agg((total(rest) / F.sum("w")).alias("weekday_level")))
    ahead = (fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_days"))
             .withColumn("forecast_date", F.date_add("last_date", F.col("horizon_days")))
             .withColumn("weekday", F.weekday("forecast_date"))
             .join(weekdays, ["location", "weekday"], "left"))
    forecast = F.expm1(F.col("level") + F.col("slope") * F.col("horizon_days")
                       + F.coalesce("weekday_level", F.lit(0.0)))
    return ahead.select(
        "location", "last_date", "forecast_date", F.col("horizon_days").cast("int").alias("horizon_days"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_new_cases"), F.expm1("slope").alias("growth_rate"),
        "recent_mean", "history_points")


def trailing_mean_stddev(df: DataFrame, partition: list[str], order: str, values: list[str],
                         rows: int) -> DataFrame:
    """For each column v of ``values`` add v_mean, v_stddev (sample) and
    v_points: the statistics of the non-NULL values of v in the ``rows``
    rows before each row of its partition.

    A sliding frame would recompute every window from scratch; instead the
    counts, sums and sums of squares are running totals (constant work per
    row, one sort for all columns) and a window's statistics are
    differences of two running totals.  Values are shifted by the series'
    first value before squaring, which keeps the sums small and the
    differences exact enough in double.
    """
    ordered = Window.partitionBy(*partition).orderBy(order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = []
    for v in values:
        shift = F.first(v, ignorenulls=True).over(running)
        x = F.col(v) - shift
        prefix += [shift.alias(f"__{v}_shift"),
                   F.count(v).over(running).alias(f"__{v}_c0"),
                   F.coalesce(F.sum(x).over(running), F.lit(0.0)).alias(f"__{v}_c1"),
                   F.coalesce(F.sum(x * x).over(running), F.lit(0.0)).alias(f"__{v}_c2")]
    with_prefix = df.select("*", *prefix)

    def trailing(c):
        return F.lag(c, 1, 0).over(ordered) - F.lag(c, rows + 1, 0).over(ordered)

    out = with_prefix.select("*", *[trailing(f"__{v}_c{i}").alias(f"__{v}_t{i}")
                                    for v in values for i in range(3)])
    helpers = []
    for v in values:
        n, s1, s2 = (F.col(f"__{v}_t{i}") for i in range(3))
        mean = F.when(n > 0, s1 / n + F.col(f"__{v}_shift"))
        var = F.when(n > 1, F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0)))
        out = (out.withColumn(f"{v}_mean", mean).withColumn(f"{v}_stddev", F.sqrt(var))
               .withColumn(f"{v}_points", n.cast("bigint")))
        helpers += [f"__{v}_shift"] + [f"__{v}_c{i}" for i in range(3)] + \
                   [f"__{v}_t{i}" for i in range(3)]
    return out.drop(*helpers)


def _flags(scored: DataFrame, metrics: list[str], threshold: float,
           min_points: int) -> DataFrame:
    """One row per (metric, location, date) value with its baseline, score
    and reason (NULL when the value is plausible)."""
    parts = []
    for m in metrics:
        scale = F.greatest(F.coalesce(F.col(f"{m}_stddev"), F.lit(0.0)), F.lit(1.0))
        parts.append(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                              F.col(f"{m}_mean").alias("baseline_mean"),
                              F.col(f"{m}_stddev").alias("baseline_stddev"),
                              F.col(f"{m}_points").alias("points"),
                              ((F.col(m) - F.col(f"{m}_mean")) / scale).alias("score")))
    long = scored.select("location", "date", F.explode(F.array(*parts)).alias("s")).select(
        "location", "date", "s.*").filter(F.col("value").isNotNull())
    enough = F.col("points") >= min_points
    reason = (F.when(F.col("value") < 0, F.lit("negative"))
              .when(enough & (F.col("score") > threshold), F.lit("spike"))
              .when(enough & (F.col("score") < -threshold), F.lit("drop")))
    return long.withColumn("reason", reason)


def anomalous_report_detection(outcomes: DataFrame, vaccinations: DataFrame,
                               baseline_days: int = 28, threshold: float = 5.0,
                               min_baseline_points: int = 7) -> DataFrame:
    """Flag daily reports that look implausible against the location's own
    recent history.

    Series: new_cases and new_deaths from outcomes (mean of a day's rows,
    so exact repeats do not inflate it) and summed doses from vaccinations.
    For every day the baseline is the previous ``baseline_days`` reported
    days of the same series (per-day values, bounded per location by the
    reporting span): their mean and standard deviation.
    score = (value - mean) / max(stddev, 1).  A day is flagged 'negative'
    when its value is below zero (a correction), and 'spike' or 'drop' when
    the score exceeds ``threshold`` in size and the baseline has at least
    ``min_baseline_points`` days.  Output: metric, location, date, value,
    baseline_mean, baseline_stddev, score, reason."""
    keyed = F.col("location").isNotNull() & F.col("date").isNotNull()
    daily = (outcomes.filter(keyed).groupBy(*KEYS)
             .agg(F.avg(F.col("new_cases").cast("double")).alias("new_cases"),
                  F.avg(F.col("new_deaths").cast("double")).alias("new_deaths")))
    doses = (vaccinations.filter(keyed).groupBy(*KEYS)
             .agg(F.sum(F.col("new_vaccinations").cast("double")).alias("new_vaccinations")))
    cases_deaths = _flags(trailing_mean_stddev(daily, ["location"], "date",
                                               ["new_cases", "new_deaths"], baseline_days),
                          ["new_cases", "new_deaths"], threshold, min_baseline_points)
    dose_flags = _flags(trailing_mean_stddev(doses.filter(F.col("new_vaccinations").isNotNull()),
                                             ["location"], "date", ["new_vaccinations"],
                                             baseline_days),
                        ["new_vaccinations"], threshold, min_baseline_points)
    return (cases_deaths.unionByName(dose_flags).filter(F.col("reason").isNotNull())
            .select("metric", "location", "date", "value", "baseline_mean", "baseline_stddev",
                    "score", "reason"))


def weekly_average_cases(outcomes: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of daily new cases and deaths per
    location, the usual smoothing of daily reports for dashboards.

    Daily values are the sums over a (location, date)'s rows (repeats count,
    NULLs skipped).  The average over calendar days d - days + 1 .. d
    divides by ``days``, so missing days count as zero; it is NULL when no
    day in the window has a value.  The window is a RANGE over day numbers
    on per-day sums, so a location holds at most one row per day."""
    daily = (outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
             .groupBy(*KEYS).agg(F.sum("new_cases").alias("new_cases"),
                                 F.sum("new_deaths").alias("new_deaths")))
    day_number = F.unix_date("date")
    w = Window.partitionBy("location").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "location", "date", "new_cases", "new_deaths",
        (F.sum(F.col("new_cases").cast("double")).over(w) / F.lit(float(days)))
        .alias("new_cases_avg"),
        (F.sum(F.col("new_deaths").cast("double")).over(w) / F.lit(float(days)))
        .alias("new_deaths_avg"))
