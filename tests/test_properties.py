"""Relations that must hold between analyses, checked on the table copy
with extra nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.plans import exploration as ex
from epiframe.plans import quality
from epiframe.sources import tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    return tables.read_outcomes(spark, d), tables.read_vaccinations(spark, d)


def test_global_totals_equal_extract_without_blank_continents(odd):
    o, _ = odd
    no_blank = o.filter(F.col("continent").isNull() | (F.rtrim("continent") != ""))
    assert_same_rows(ex.global_totals(no_blank).collect(),
                     ex.extract_global_totals(no_blank).collect(), "totals")


def test_peak_infection_equals_extract_without_null_continents(odd):
    o, _ = odd
    named = o.filter(F.col("continent").isNotNull())
    a = ex.peak_infection_by_country(named).select(
        "location", "population", F.col("peak_cases").cast("bigint"), "peak_infection_pct")
    assert_same_rows(a.collect(), ex.extract_peak_infection(named).collect(), "peaks")


def test_series_maximum_over_days_equals_peak_extract(odd):
    o, _ = odd
    series = ex.extract_infection_series(o).groupBy("location", "population").agg(
        F.max("peak_cases").alias("peak_cases"),
        F.max("peak_infection_pct").alias("peak_infection_pct"))
    assert_same_rows(series.collect(), ex.extract_peak_infection(o).collect(), "series")


def test_region_deaths_daily_sums_to_extract(odd):
    o, _ = odd
    summed = ex.region_deaths_daily(o).groupBy("location").agg(
        F.sum("total_deaths").alias("total_deaths"))
    assert_same_rows(summed.collect(), ex.extract_region_deaths(o).collect(), "regions")


def test_continent_death_totals_bound_continent_peaks(odd):
    o, _ = odd
    totals = {r.continent: r.total_deaths for r in ex.continent_death_totals(o).collect()}
    named = o.filter(F.rtrim("continent") != "")
    for r in ex.peak_deaths_by_continent(named).collect():
        if r.peak_deaths is not None:
            assert totals[r.continent] >= r.peak_deaths


def test_duplicate_keys_agree_with_reporting_gaps(odd):
    o, _ = odd
    dups = quality.duplicate_panel_keys(o)
    keyed = o.filter(F.col("location").isNotNull() & F.col("date").isNotNull())
    assert dups.agg(F.sum(F.col("rows") - 1)).collect()[0][0] == \
        keyed.count() - keyed.select("location", "date").distinct().count()
    gaps = quality.reporting_gaps(o).agg(F.sum("reported_days")).collect()[0][0]
    assert gaps == keyed.select("location", "date").distinct().count()
