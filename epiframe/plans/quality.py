"""Data-quality audits of the panels.

The panels are delivered dirty: repeated and revised rows, blank and
padded continents, trailing spaces in names, negative corrections, gaps
and population revisions.  These audits make each defect visible so the
analyses' results can be read correctly.

Distinct counts are written as two grouping steps (first on the group and
the counted value, then on the group), so a large group is pre-aggregated
map-side instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.scope import continent_scope, trimmed

KEYS = ["location", "date"]


def duplicate_panel_keys(outcomes: DataFrame) -> DataFrame:
    """(location, date) keys that occur in more than one row, with the
    number of rows and of distinct whole rows (NULL equal to NULL).  One
    distinct row means exact repeats; more means conflicting revisions."""
    rows = outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    # Find repeated keys on the two key columns first (a narrow aggregate),
    # so only the few rows of repeated keys are shuffled whole.
    repeated = (rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select(*KEYS))
    candidates = rows.join(repeated, KEYS, "left_semi")
    per_row = candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    agg = per_row.groupBy(*KEYS).agg(F.sum("n").alias("rows"),
                                     F.count(F.lit(1)).alias("distinct_rows"))
    return agg.filter(F.col("rows") > 1)


def case_total_breaks(outcomes: DataFrame) -> DataFrame:
    """Days whose cumulative cases differ from the previous day's total plus
    the day's new cases.  Only days with exactly one row, next to a previous
    day with exactly one row, are judged.

    The panel is reduced to one row per (location, date) first (map-side
    partial aggregation); the previous key of a location then comes from a
    ``lag`` over those keys, at most one row per day of the series."""
    rows = outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    keys = (rows.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("n"), F.max("total_cases").alias("total_cases"),
                 F.max("new_cases").alias("new_cases")))
    w = Window.partitionBy("location").orderBy("date")
    prev = keys.select("*", F.lag("date").over(w).alias("prev_date"),
                       F.lag("n").over(w).alias("prev_n"),
                       F.lag("total_cases").over(w).alias("prev_total"))
    expected = F.col("prev_total") + F.col("new_cases")
    judged = prev.filter((F.col("n") == 1) & (F.col("prev_n") == 1)
                         & (F.col("prev_date") == F.date_sub("date", 1))
                         & F.col("total_cases").isNotNull() & F.col("prev_total").isNotNull()
                         & F.col("new_cases").isNotNull())
    return (judged.filter(F.col("total_cases") != expected)
            .select("location", "date", "total_cases", expected.alias("expected_total_cases")))


def continent_encoding(continent: str = "continent"):
    """Class of a continent value: null, empty, blank (spaces only), padded
    (other text starting or ending with a space) or named."""
    c = F.col(continent)
    return (F.when(c.isNull(), "null").when(c == "", "empty")
            .when(c.rlike(r"^ +\z"), "blank")
            .when(c.startswith(" ") | c.endswith(" "), "padded")
            .otherwise("named"))


def continent_encoding_audit(outcomes: DataFrame) -> DataFrame:
    """Rows and distinct locations per continent encoding class."""
    per_loc = (outcomes.groupBy(continent_encoding().alias("encoding"), "location")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_loc.groupBy("encoding").agg(F.sum("n").alias("rows"),
                                           F.count("location").alias("locations"))


def negative_corrections(outcomes: DataFrame) -> DataFrame:
    """Rows whose daily case or death count is negative (a downward
    correction); repeated rows stay repeated."""
    neg = (F.col("new_cases") < 0) | (F.col("new_deaths") < 0)
    return outcomes.filter(neg).select("location", "date", "new_cases", "new_deaths")


def _normalized_location(column: str = "location"):
    stripped = F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)


def location_spelling_variants(outcomes: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Location spellings, across both panels, that differ only by
    surrounding white space or letter case, with row counts per panel."""
    o = outcomes.filter(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("outcome_rows"))
    v = vaccinations.filter(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("vaccination_rows"))
    spellings = (o.join(v, "location", "full_outer")
                 .select("location", _normalized_location().alias("normalized_location"),
                         F.coalesce("outcome_rows", F.lit(0)).alias("outcome_rows"),
                         F.coalesce("vaccination_rows", F.lit(0)).alias("vaccination_rows")))
    shared = (spellings.groupBy("normalized_location").agg(F.count(F.lit(1)).alias("variants"))
              .filter(F.col("variants") > 1).select("normalized_location"))
    return (spellings.join(shared, "normalized_location", "left_semi")
            .select("normalized_location", "location", "outcome_rows", "vaccination_rows"))


def population_revisions(outcomes: DataFrame) -> DataFrame:
    """Locations with more than one population value, with the range."""
    per_value = (outcomes.filter(F.col("location").isNotNull() & F.col("population").isNotNull())
                 .groupBy("location", "population").agg(F.count(F.lit(1)).alias("n")))
    agg = per_value.groupBy("location").agg(
        F.count(F.lit(1)).alias("populations"), F.min("population").alias("min_population"),
        F.max("population").alias("max_population"))
    return agg.filter(F.col("populations") > 1)


def reporting_gaps(outcomes: DataFrame) -> DataFrame:
    """Per location: first and last reported day, distinct days reported and
    calendar days in between without a row."""
    days = (outcomes.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")))
    agg = days.groupBy("location").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"))
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return agg.withColumn("missing_days", (span - F.col("reported_days")).cast("bigint"))


def latest_status_by_country(outcomes: DataFrame, scope: str = "not_null") -> DataFrame:
    """Per location, its latest reported day with the population and
    cumulative counts of that day (the largest value among that day's rows;
    earlier days never fill a gap)."""
    per_day = (outcomes.filter(continent_scope(scope) & F.col("date").isNotNull())
               .groupBy(*KEYS)
               .agg(F.max("population").alias("population"),
                    F.max("total_cases").alias("total_cases"),
                    F.max("total_deaths").alias("total_deaths")))
    # Dates are unique per location here, so max_by picks that day's values;
    # with fixed-width values it stays a hash aggregate.
    return per_day.groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.max_by("population", "date").alias("population"),
        F.max_by("total_cases", "date").alias("total_cases"),
        F.max_by("total_deaths", "date").alias("total_deaths"))


def aggregate_consistency(outcomes: DataFrame) -> DataFrame:
    """Per region and day, the aggregate row's reported new cases against
    the sum over the region's member countries.

    Country rows have a named continent; their region is the continent
    without trailing spaces, and every country also belongs to World.
    Aggregate rows (continent NULL or blank) report a region when their
    location equals the region's name exactly.
    """
    country = F.coalesce(continent_scope("named"), F.lit(False))
    regions = F.when(country, F.array_distinct(F.array(trimmed("continent"), F.lit("World")))) \
        .otherwise(F.array("location"))
    rows = (outcomes.filter(F.col("date").isNotNull())
            .select("date", "new_cases", country.alias("country"), F.explode(regions).alias("region"))
            .filter(F.col("region").isNotNull()))
    sums = rows.groupBy("region", "date").agg(
        F.sum(F.when(~F.col("country"), F.col("new_cases"))).alias("reported_new_cases"),
        F.sum(F.when(F.col("country"), F.col("new_cases"))).alias("summed_new_cases"),
        F.max("country").alias("has_members"))
    # At most one row per day is left of each region here.
    known = F.max("has_members").over(Window.partitionBy("region")) | (F.col("region") == "World")
    return sums.withColumn("known", known).filter("known").select(
        "region", "date", "reported_new_cases", "summed_new_cases",
        (F.col("reported_new_cases") - F.col("summed_new_cases")).alias("difference"))
