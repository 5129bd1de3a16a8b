"""One clean row per country and calendar day, and reports built on it.

The panels spell a country in several ways, repeat reports, miss days and mix
countries with aggregates.  ``country_days`` settles all of that once; the
reports below take its rows, so they agree on what a country's day is.

Reports are first reduced to one row per country and day, with partial
aggregation before the shuffle.  Everything after that works on at most one
row per country and day, so a country with a large share of all rows is no
hot spot.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import percent, ratio
from epiframe.operators.waves import smoothed, split_waves

#: A country's own measures of a day, and those that carry on over days without one.
DAILY = ["new_cases", "new_deaths"]
STANDING = ["population", "total_cases", "total_deaths"]
PANEL = ["location", "continent", "date", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]


def same_name(column: str = "location") -> Column:
    """What spellings of one name share: no surrounding spaces, lower case."""
    return F.lower(F.trim(column))


def _commonest(column: str) -> Column:
    """Of a country's counted values, the one of ``column`` that most rows
    have; of equals, the first by code point.  Blank values don't count."""
    counts = (F.col("column") == column) & (F.col("value") != "")
    return F.min(F.when(counts, F.struct((-F.col("rows")).alias("order"), "value")))["value"].alias(column)


def country_names(outcomes: DataFrame) -> DataFrame:
    """``country`` (the shared name), location and continent of every name
    that has a continent on more than half of its rows."""
    spellings = (outcomes.filter(F.col("date").isNotNull() & (same_name() != ""))
                 .groupBy(same_name().alias("country"), "location", "continent")
                 .agg(F.count(F.lit(1)).alias("rows")))
    # Both columns' values are counted in one pass over the panel.
    values = (spellings.select("country", "rows", *[F.trim(c).alias(c) for c in ("location", "continent")])
              .unpivot(["country", "rows"], ["location", "continent"], "column", "value")
              .groupBy("country", "column", "value").agg(F.sum("rows").alias("rows")))
    rows_with = lambda condition: F.sum(F.when(condition, F.col("rows")))
    placed = (F.col("column") == "continent") & (F.col("value") != "")
    return (values.groupBy("country")
            .agg(_commonest("location"), _commonest("continent"),
                 rows_with(F.col("column") == "location").alias("rows"), rows_with(placed).alias("placed"))
            .filter(F.col("placed") * 2 > F.col("rows")).select("country", "location", "continent"))


def country_days(outcomes: DataFrame, doses: DataFrame | None = None) -> DataFrame:
    """One row per country and calendar day from its first to its last
    report: the PANEL columns, ``reported`` and the shared name ``country``.

    Of several reports for a day the largest non-NULL value counts.  Daily
    values are NULL where none was reported; population and totals carry on
    from the nearest earlier day that has one.

    Rows of ``doses`` (country, date, doses) add their sum per day and, as
    ``total_doses``, that of all days so far.  They are summed up together with
    the reports, so a country's days are brought together only once."""
    reports = outcomes.filter(F.col("date").isNotNull() & (same_name() != "")).select(
        same_name().alias("country"), "date", *DAILY, *STANDING)
    measures = [F.max(c).alias(c) for c in DAILY + STANDING]
    if doses is not None:
        reports = reports.withColumn("report", F.col("date")).unionByName(doses, allowMissingColumns=True)
        measures += [F.max("report").alias("report"), F.sum("doses").alias("doses")]
    days = reports.groupBy("country", "date").agg(*measures)
    in_order = Window.partitionBy("country").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily, added, has_report = DAILY, [], F.lit(True)
    standing = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in STANDING]
    if doses is not None:
        # Doses before a country's first report or after its last one add no days.
        all_days = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        days = days.withColumn("in_span", F.col("date").between(
            F.min("report").over(all_days), F.max("report").over(all_days))).filter("in_span")
        daily, added, has_report = [*DAILY, "doses"], ["doses", "total_doses"], F.col("report").isNotNull()
        standing.append(F.sum("doses").over(so_far).alias("total_doses"))
    until = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.col("date"))
    spans = days.select("country", "date", until.alias("until"), has_report.alias("has_report"), *daily, *standing)
    # Every day with a row also stands for the days without one behind it.
    filled = spans.withColumnRenamed("date", "day").withColumn("date", F.explode(F.sequence("day", "until")))
    own_day = F.col("date") == F.col("day")
    filled = filled.withColumns({"reported": own_day & F.col("has_report"),
                                 **{c: F.when(own_day, F.col(c)) for c in daily}})
    return filled.join(country_names(outcomes), "country").select("country", *PANEL, *added, "reported")


def _with_doses(outcomes: DataFrame, vaccinations: DataFrame) -> DataFrame:
    doses = vaccinations.filter(F.col("date").isNotNull() & (same_name() != "")).select(
        same_name().alias("country"), "date", F.col("new_vaccinations").cast("bigint").alias("doses"))
    return country_days(outcomes, doses).withColumns(
        {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("doses", "total_doses")})


def harmonized_country_panel(outcomes: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The country days with ``doses``, all doses reported for the day under
    any spelling of the country's name, 0 when there are none."""
    return _with_doses(outcomes, vaccinations).select(*PANEL, "doses", "reported")


def case_to_death_delay(outcomes: DataFrame, max_delay: int = 42, min_pairs: int = 30) -> DataFrame:
    """Per country, the delay in days at which deaths follow cases best, that
    correlation, and deaths per 100 cases at that delay.

    New cases of a day are paired with new deaths ``delay`` days later where
    both were reported.  A delay counts with ``min_pairs`` pairs in which
    neither side is constant; of equally good delays the shortest is taken.

    The panel has every day, so a delay is an offset in rows.  Each task sums
    over the delays of its own countries, and only sums are ever exchanged."""
    ahead = Window.partitionBy("country").orderBy("date")
    later = F.array(*[F.lead("new_deaths", k).over(ahead) for k in range(max_delay + 1)])
    pairs = (country_days(outcomes).select("country", "location", "new_cases", later.alias("later"))
             .filter(F.col("new_cases").isNotNull())
             .select("country", "location", "new_cases", F.posexplode("later").alias("delay_days", "deaths"))
             .filter(F.col("deaths").isNotNull()))
    varies = lambda column: F.max(column) > F.min(column)
    delays = (pairs.groupBy("country", "location", "delay_days")
              .agg(F.count(F.lit(1)).alias("pairs"), (varies("new_cases") & varies("deaths")).alias("varies"),
                   # corr itself fails on a constant side.
                   ratio(F.covar_pop("new_cases", "deaths"),
                         F.stddev_pop("new_cases") * F.stddev_pop("deaths")).alias("correlation"),
                   F.sum("deaths").alias("deaths"), F.sum("new_cases").alias("cases"))
              .filter((F.col("pairs") >= min_pairs) & F.col("varies")))
    best = delays.groupBy("country", "location").agg(F.max(F.struct(
        "correlation", (-F.col("delay_days")).alias("order"), "deaths", "cases")).alias("best"))
    return best.select("location", (-F.col("best.order")).cast("bigint").alias("delay_days"), "best.correlation",
                       percent("best.deaths", "best.cases").alias("death_pct"))


def reproduction_number_daily(outcomes: DataFrame, infectious_days: int = 14, scale: float = 2.5,
                              days: int = 7, warm_up: int = 20) -> DataFrame:
    """Per country and day, how many further people a case infects.

    Past cases infect with a weight of k * exp(-k / scale) after k days, 1 in
    total over ``infectious_days``.  The number is new cases over this
    pressure, both summed over ``days``; NULL without any pressure and in a
    country's first ``warm_up`` days.  Corrections below 0 and days without a
    count are taken as 0."""
    weights = [k * math.exp(-k / scale) for k in range(1, infectious_days + 1)]
    in_order = Window.partitionBy("country").orderBy("date")
    recent = in_order.rowsBetween(1 - days, Window.currentRow)
    cases = F.greatest(F.coalesce("new_cases", F.lit(0)), F.lit(0)).cast("double")
    pressure = sum((F.lit(w / sum(weights)) * F.lag("cases", k, 0.0).over(in_order)
                    for k, w in enumerate(weights, 1)), F.lit(0.0))
    rows = (country_days(outcomes).select("country", "location", "date", cases.alias("cases"))
            .select("country", "location", "date", "cases", pressure.alias("pressure"),
                    F.row_number().over(in_order).alias("day")))
    number = ratio(F.sum("cases").over(recent), F.sum("pressure").over(recent))
    return rows.select("location", "date", F.when(F.col("day") > warm_up, number).alias("reproduction_number"))


def weekly_situation_report(outcomes: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country and week from Monday to Sunday: new cases, deaths and
    doses, cases per 100,000 people, and the change in percent from the
    calendar week before (NULL unless that had cases)."""
    weeks = (_with_doses(outcomes, vaccinations)
             .groupBy("country", "location", "continent", F.date_trunc("week", "date").cast("date").alias("week_start"))
             .agg(F.max_by("population", "date").alias("population"),
                  *[F.sum(c).alias(c) for c in DAILY + ["doses"]]))
    week_before = Window.partitionBy("country").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    weeks = weeks.withColumn("previous", F.max("new_cases").over(week_before))
    change = F.when(F.col("previous") > 0, percent(F.col("new_cases") - F.col("previous"), "previous"))
    return weeks.select(
        "location", "continent", "week_start", "population", *DAILY, "doses",
        (ratio("new_cases", "population") * 100_000.0).alias("cases_per_100k"), change.alias("case_change_pct"))


def fatality_by_vaccination_coverage(outcomes: DataFrame, vaccinations: DataFrame, width: int = 10) -> DataFrame:
    """Pooled deaths per 100 cases of country days, by how many doses per 100
    people the country had given by then, in steps of ``width``.

    Steps are found in whole numbers, so a day with exactly 20 doses per 100
    people belongs to the step that starts at 20."""
    rows = _with_doses(outcomes, vaccinations).filter(F.col("population") != 0)
    exact = lambda column: column.cast("decimal(20,0)")
    sign = F.when(F.col("population") < 0, -1).otherwise(1)
    rows = rows.select(*DAILY, (exact(F.col("total_doses") * sign) * 100).alias("given"),
                       (exact(F.abs("population")) * width).alias("step"))
    # pmod is the distance to the next lower multiple, also below 0.
    whole = F.expr("(given - pmod(given, step)) div step")
    agg = rows.groupBy((whole * width).cast("bigint").alias("coverage_from")).agg(
        F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"))
    return agg.withColumn("death_pct", percent("total_deaths", "total_cases"))


def epidemic_waves(outcomes: DataFrame, drop: float = 0.5, least: float = 0.05) -> DataFrame:
    """The waves of each country's cases, numbered from 1.

    Waves are told apart by the level of cases, their centred 7-day average:
    between two waves it falls by ``drop`` of the earlier peak and then
    reaches 1 / (1 - drop) times the lowest level again, and both ways span at
    least ``least`` of the country's highest level.  Countries without cases
    have no wave.

    A wave runs from its first to its last day with cases (start_date,
    end_date) around the day of its highest level (peak_date, peak_level).
    Its cases and deaths include what was reported until the next wave
    starts, so a country's waves add up to all it reported since its first
    case.  ``ongoing`` marks a last wave that has not yet fallen by ``drop``."""

    def waves(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date").reset_index(drop=True)
        cases = days["new_cases"].clip(lower=0)
        level = smoothed(cases.to_numpy("float64", na_value=float("nan")))
        found = []
        for wave, (start, peak, end, stop, ongoing) in enumerate(
                split_waves(level, (cases > 0).to_numpy(bool, na_value=False), drop, least), 1):
            part = days.iloc[start:stop]
            found.append((days["location"][0], wave, *days["date"][[start, peak, end]], level[peak],
                          part["new_cases"].sum(), part["new_deaths"].sum(), ongoing))
        return pd.DataFrame(found, columns=names)

    schema = ("location string, wave int, start_date date, peak_date date, end_date date, peak_level double, "
              "cases bigint, deaths bigint, ongoing boolean")
    names = [field.split()[0] for field in schema.split(", ")]
    # Sums of whole numbers stay exact in pandas' nullable integers.
    return (country_days(outcomes).select("country", "location", "date", *DAILY)
            .groupBy("country").applyInPandas(lambda days: waves(days.astype(dict.fromkeys(DAILY, "Int64"))), schema))
