"""Fatality, infection and death rankings over the outcomes panel.

Every function takes the outcomes DataFrame and returns a lazy DataFrame.
Percentages are computed in double and guarded: a NULL operand or a zero
divisor gives NULL, never an error or infinity.  Rankings sort NULLs last
and break ties on their group keys so output order is repeatable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.numeric import percent, ratio
from epiframe.functions.scope import (EXCLUDED_AGGREGATES, continent_scope, name_matches,
                                      not_in_ignoring_case, trimmed)

DEFAULT_PATTERN = "%states%"


def _by_location_date(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("location").asc_nulls_first(), F.col("date").asc_nulls_first())


def country_rows(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Every column of the rows in scope, by location then date."""
    return _by_location_date(outcomes.filter(continent_scope(scope)))


def key_series(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """The six core columns of the rows in scope, by location then date."""
    cols = ["location", "date", "total_cases", "new_cases", "total_deaths", "population"]
    return _by_location_date(outcomes.filter(continent_scope(scope)).select(*cols))


def case_fatality_daily(outcomes: DataFrame, pattern: str = DEFAULT_PATTERN,
                        scope: str = "not_null") -> DataFrame:
    """Cumulative deaths per 100 cumulative cases, day by day, for locations
    whose name matches ``pattern`` ignoring case (matches may fall inside
    words)."""
    rows = outcomes.filter(continent_scope(scope) & name_matches(pattern))
    return _by_location_date(rows.select(
        "location", "date", "total_cases", "total_deaths",
        percent("total_deaths", "total_cases").alias("death_pct")))


def infection_rate_daily(outcomes: DataFrame, scope: str = "all") -> DataFrame:
    """Cumulative cases per 100 people for every row, aggregates included."""
    rows = outcomes.filter(continent_scope(scope))
    return _by_location_date(rows.select(
        "location", "date", "population", "total_cases",
        percent("total_cases", "population").alias("infection_pct")))


def peak_infection_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Highest case count (as double) and highest infection percentage per
    location and population.  Population is part of the key, so a location
    whose population was revised gets one row per value."""
    agg = (outcomes.filter(continent_scope(scope))
           .groupBy("location", "population")
           .agg(F.max(F.col("total_cases").cast("double")).alias("peak_cases"),
                F.max(percent("total_cases", "population")).alias("peak_infection_pct")))
    return agg.orderBy(F.col("peak_infection_pct").desc_nulls_last(), "location", "population")


def peak_death_pct_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Highest cumulative death count and deaths per 100 people per location
    and population."""
    agg = (outcomes.filter(continent_scope(scope))
           .groupBy("location", "population")
           .agg(F.max("total_deaths").alias("peak_deaths"),
                F.max(percent("total_deaths", "population")).alias("peak_death_pct")))
    return agg.orderBy(F.col("peak_death_pct").desc_nulls_last(), "location", "population")


def peak_deaths_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Highest cumulative death count per location (a maximum, not a sum)."""
    agg = (outcomes.filter(continent_scope(scope)).groupBy("location")
           .agg(F.max("total_deaths").alias("peak_deaths")))
    return agg.orderBy(F.col("peak_deaths").desc_nulls_last(), "location")


def peak_deaths_by_continent(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Highest cumulative death count of any single row per continent.

    Continents compare without trailing spaces, so '' and ' ' form one
    group and 'X ' joins 'X'.  This is the largest single location's count,
    not a continent total (see continent_death_totals for that)."""
    agg = (outcomes.filter(continent_scope(scope))
           .groupBy(trimmed("continent").alias("continent"))
           .agg(F.max("total_deaths").alias("peak_deaths")))
    return agg.orderBy(F.col("peak_deaths").desc_nulls_last(), "continent")


def _pooled_totals(df: DataFrame, keys: list) -> DataFrame:
    sums = [F.sum(F.col("new_cases").cast("double")).alias("total_cases"),
            F.sum(F.col("new_deaths").cast("double")).alias("total_deaths")]
    agg = df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)
    return agg.withColumn("death_pct", percent("total_deaths", "total_cases"))


def global_totals(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Summed daily cases and deaths and the pooled fatality percentage.

    One row, also for empty input.  With the default scope, aggregate rows
    whose continent is blank are counted on top of their countries; use
    ``scope='named'`` (extract_global_totals) for country-only totals."""
    return _pooled_totals(outcomes.filter(continent_scope(scope)), [])


def extract_global_totals(outcomes: DataFrame) -> DataFrame:
    """Dashboard extract: global totals over country rows only."""
    return global_totals(outcomes, scope="named")


def global_totals_daily(outcomes: DataFrame, scope: str = "named") -> DataFrame:
    """The global totals per reporting day (a NULL day is its own row)."""
    agg = _pooled_totals(outcomes.filter(continent_scope(scope)), ["date"])
    return agg.orderBy(F.col("date").asc_nulls_first())


def continent_totals(outcomes: DataFrame) -> DataFrame:
    """Summed daily cases and deaths and pooled fatality per continent, over
    country rows, continents compared without trailing spaces."""
    rows = outcomes.filter(continent_scope("named")).withColumn("continent", trimmed("continent"))
    agg = _pooled_totals(rows, ["continent"])
    return agg.orderBy(F.col("total_cases").desc_nulls_last(), "continent")


def fatality_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Summed daily cases and deaths and pooled fatality per location."""
    agg = _pooled_totals(outcomes.filter(continent_scope(scope)), ["location"])
    return agg.orderBy(F.col("death_pct").desc_nulls_last(), "location")


def continent_death_totals(outcomes: DataFrame) -> DataFrame:
    """Deaths per continent as the sum, over its locations, of each
    location's highest cumulative death count; with the location count.

    Summing daily deaths would double count aggregate rows; summing each
    location's peak of the cumulative series avoids that and ignores
    correction dips."""
    per_location = (outcomes.filter(continent_scope("named"))
                    .groupBy(trimmed("continent").alias("continent"), "location")
                    .agg(F.max("total_deaths").alias("peak")))
    agg = per_location.groupBy("continent").agg(
        F.count("location").alias("locations"), F.sum("peak").alias("total_deaths"))
    return agg.orderBy(F.col("total_deaths").desc_nulls_last(), "continent")


def _region_rows(outcomes: DataFrame, excluded) -> DataFrame:
    return outcomes.filter(continent_scope("blank") & not_in_ignoring_case("location", excluded))


def extract_region_deaths(outcomes: DataFrame, excluded=EXCLUDED_AGGREGATES) -> DataFrame:
    """Dashboard extract: summed daily deaths per aggregate location whose
    continent is blank, except World, European Union and International
    (compared ignoring case and trailing spaces)."""
    agg = (_region_rows(outcomes, excluded).groupBy("location")
           .agg(F.sum("new_deaths").alias("total_deaths")))
    return agg.orderBy(F.col("total_deaths").desc_nulls_last(), "location")


def region_deaths_daily(outcomes: DataFrame, excluded=EXCLUDED_AGGREGATES) -> DataFrame:
    """extract_region_deaths per day; summed over days it gives the extract."""
    agg = (_region_rows(outcomes, excluded).groupBy("location", "date")
           .agg(F.sum("new_deaths").alias("total_deaths")))
    return _by_location_date(agg)


def _peak_cases_and_ratio(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.max("total_cases").alias("peak_cases"),
        (F.max(ratio("total_cases", "population")) * F.lit(100.0)).alias("peak_infection_pct"))
    return agg.orderBy(F.col("peak_infection_pct").desc_nulls_last(), *keys)


def extract_peak_infection(outcomes: DataFrame) -> DataFrame:
    """Dashboard extract: highest case count and infection percentage per
    location and population, over every row."""
    return _peak_cases_and_ratio(outcomes, ["location", "population"])


def extract_infection_series(outcomes: DataFrame) -> DataFrame:
    """Dashboard extract: case count and infection percentage per location,
    population and day; repeated rows of a day merge into one."""
    return _peak_cases_and_ratio(outcomes, ["location", "population", "date"])


def location_filtered_report(outcomes: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The peak infection extract for locations matching ``pattern``,
    ignoring case; the filter runs before the aggregation."""
    return extract_peak_infection(outcomes.filter(name_matches(pattern)))


def name_filtered_reports(outcomes: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Continent death peaks and the totals, region and series extracts for
    locations matching ``pattern``, as one table told apart by ``report``;
    columns that a report lacks are NULL."""
    rows = outcomes.filter(name_matches(pattern))
    reports = {
        "peak_deaths_by_continent": (peak_deaths_by_continent(rows), {"deaths": "peak_deaths"}),
        "extract_global_totals": (extract_global_totals(rows), {
            "cases": "total_cases", "deaths": "total_deaths", "pct": "death_pct"}),
        "extract_region_deaths": (extract_region_deaths(rows), {"deaths": "total_deaths"}),
        "extract_infection_series": (extract_infection_series(rows), {
            "cases": "peak_cases", "pct": "peak_infection_pct"}),
    }
    types = {"continent": "string", "location": "string", "population": "bigint", "date": "date",
             "cases": "double", "deaths": "double", "pct": "double"}

    def shaped(report: str, df: DataFrame, names: dict) -> DataFrame:
        own = {column: names.get(column, column) for column in types}
        return df.select(F.lit(report).alias("report"), *[
            (F.col(own[c]) if own[c] in df.columns else F.lit(None)).cast(kind).alias(c)
            for c, kind in types.items()])

    return reduce(DataFrame.unionByName, [shaped(name, *report) for name, report in reports.items()])


def deaths_per_million_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Highest cumulative deaths per million people per location and population."""
    agg = (outcomes.filter(continent_scope(scope)).groupBy("location", "population")
           .agg((F.max(ratio("total_deaths", "population")) * F.lit(1e6)).alias("deaths_per_million")))
    return agg.orderBy(F.col("deaths_per_million").desc_nulls_last(), "location", "population")
