"""How cases went on, or will turn out once all reports are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import ratio
from epiframe.plans.countries import country_days

#: The day that a nowcast looks from unless told otherwise.
LAST_DELIVERY = dt.date(2023, 3, 26)


def backtest_case_forecast(outcomes: DataFrame, horizons: int = 4, history: int = 12,
                           damping: float = 0.7, most_growth: float = 1.0) -> DataFrame:
    """Per country, week and horizon in weeks: the cases of that week
    (``last_cases``), those ``horizon_weeks`` later, and their forecast.

    A week runs from Monday to Sunday and counts if the country's panel has
    all of it; forecasts start once there are ``history`` such weeks.  The
    forecast lets the last week's growth, in logarithms and at most
    ``most_growth`` either way, go on with a share of ``damping`` left in each
    following week.  It uses no row after its week, so it shows what a
    forecast made then would have been worth."""
    weeks = (country_days(outcomes)
             .groupBy("country", "location", F.date_trunc("week", "date").cast("date").alias("origin_week"))
             .agg(F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("new_cases"), F.lit(0)).alias("last_cases"))
             .filter("days = 7"))
    # A panel has every day from its first to its last, so full weeks adjoin.
    in_order = Window.partitionBy("country").orderBy("origin_week")
    later = F.array(*[F.lead("last_cases", k).over(in_order) for k in range(1, horizons + 1)])
    level = F.greatest("last_cases", F.lit(0)).cast("double")
    before = F.greatest(F.lag("last_cases").over(in_order), F.lit(0))
    growth = F.log((level + 1) / (before + 1))
    rows = (weeks.select("location", "origin_week", "last_cases", level.alias("level"), later.alias("later"),
                         F.least(F.greatest(growth, F.lit(-most_growth)), F.lit(most_growth)).alias("growth"),
                         F.row_number().over(in_order).alias("week"))
            .filter(F.col("week") >= history)
            .select("*", F.posexplode("later").alias("step", "actual_cases"))
            .filter(F.col("actual_cases").isNotNull())
            .withColumn("horizon_weeks", (F.col("step") + 1).cast("bigint")))
    passed_on = sum((F.when(F.col("horizon_weeks") >= k, damping ** k).otherwise(0.0)
                     for k in range(1, horizons + 1)), F.lit(0.0))
    return rows.select("location", "origin_week", "horizon_weeks", "last_cases", "actual_cases",
                       (F.col("level") * F.exp(F.col("growth") * passed_on)).alias("forecast_cases"))


def nowcast_global_cases(outcome_reports: DataFrame, as_of: dt.date = LAST_DELIVERY,
                         max_delay: int = 42) -> DataFrame:
    """Worldwide new cases of the ``max_delay`` days up to ``as_of``: those
    known by then, the estimate of what they will come to, and what the
    reports that have arrived since make of them.

    The estimate divides the known cases by the share that was known equally
    long after earlier days.  It is NULL where that share is 0 or unknown.

    Every report changes its day's sum by its difference from the location's
    report before it.  Sums of these changes per day and day of arrival, a
    small table whatever the number of reports, answer what was known when."""
    day = F.to_date("received_at")
    latest = (outcome_reports.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", "date", day.alias("arrived"))
              .agg(F.max(F.struct("received_at", "report_id", "new_cases"))["new_cases"].alias("new_cases")))
    cases = F.coalesce("new_cases", F.lit(0))
    before = F.lag(cases, 1, 0).over(Window.partitionBy("location", "date").orderBy("arrived"))
    changes = (latest.select("date", "arrived", (cases - before).alias("change"))
               .groupBy("date", "arrived").agg(F.sum("change").alias("change")))

    age = F.greatest(F.datediff("arrived", "date"), F.lit(0)).cast("bigint")
    settled = (changes.filter((F.col("date") <= F.lit(as_of - dt.timedelta(max_delay))) & (age <= max_delay))
               .groupBy(age.alias("age")).agg(F.sum("change").alias("added")))
    recent = changes.groupBy("date").agg(
        F.sum(F.when(F.col("arrived") <= F.lit(as_of), F.col("change"))).alias("known_cases"),
        F.sum("change").alias("final_cases"))
    # One row per age, so these windows hold max_delay + 1 rows.
    ages = outcome_reports.sparkSession.range(0, max_delay + 1, 1, 1).toDF("age")
    known_by = F.sum("added").over(Window.partitionBy(F.lit(0)).orderBy("age"))
    share = ratio(known_by, F.sum("added").over(Window.partitionBy(F.lit(0))))
    shares = (ages.join(settled, "age", "left").select("age", share.alias("share")).filter(F.col("age") < max_delay)
              .withColumn("date", F.date_sub(F.lit(as_of), F.col("age").cast("int"))))
    known = F.coalesce("known_cases", F.lit(0))
    return shares.join(recent, "date", "left").select(
        "date", known.alias("known_cases"), ratio(known, "share").alias("estimated_cases"),
        F.coalesce("final_cases", F.lit(0)).alias("final_cases"))
