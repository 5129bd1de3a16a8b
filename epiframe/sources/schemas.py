"""Schemas of the two typed panels and the two raw text feeds."""

from pyspark.sql import types as T

# Daily cases and deaths, one intended row per location and day.
OUTCOMES = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
])

# Doses by location and day, one row per delivered dose report.
VACCINATIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("new_vaccinations", T.LongType()),
])

OUTCOME_COUNTS = ["population", "total_cases", "new_cases", "total_deaths", "new_deaths"]
VACCINATION_COUNTS = ["new_vaccinations"]

# Raw report feeds: every field as delivered, as text.
OUTCOME_FEED = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in OUTCOME_COUNTS],
])

VACCINATION_FEED = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("new_vaccinations", T.StringType()),
])

# Typed rows produced by feed ingestion.
OUTCOME_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *OUTCOMES.fields,
])

VACCINATION_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *VACCINATIONS.fields,
])

# Lines that ingestion refuses, with the first offending column and its text.
REJECTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("column", T.StringType()),
    T.StructField("value", T.StringType()),
])
