"""Entry points: one function per analysis, taking (spark, tables_dir).

``tables_dir`` is a folder holding the tables as ``<name>.parquet``
(outcomes, vaccinations, outcome_feed, vaccination_feed).  Each function
reads what it needs and returns the result as a DataFrame; jobs that store
tables, snapshots or stream state write them under the shared folder named
by ``spark.checkpoint.dir`` (see ``epiframe.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe import session
from epiframe.operators import staging
from epiframe.plans import countries, dashboard, exploration, feeds, modeling, outlook, quality, suite, vaccination
from epiframe.sources import feeds as feed_io
from epiframe.sources import tables, text_panels
from epiframe.streaming import aggregates
from epiframe.streaming import ingest as stream_ingest
from epiframe.streaming import vaccination as stream_vaccination


def _o(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_outcomes(spark, tables_dir)


def _v(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_vaccinations(spark, tables_dir)


def _ref(tables_dir: str, name: str) -> str:
    """A table as SQL names it."""
    return f"parquet.`{tables.table_path(tables_dir, name)}`"


# --- the exploration analyses -------------------------------------------

def country_rows(spark, tables_dir):
    """Country-scope rows, every column, by location and date."""
    return exploration.country_rows(_o(spark, tables_dir))


def key_series(spark, tables_dir):
    """The six core columns of country-scope rows."""
    return exploration.key_series(_o(spark, tables_dir))


def case_fatality_daily(spark, tables_dir, pattern=exploration.DEFAULT_PATTERN):
    """Daily deaths per 100 cases for locations matching a name pattern."""
    return exploration.case_fatality_daily(_o(spark, tables_dir), pattern)


def infection_rate_daily(spark, tables_dir):
    """Daily cases per 100 people, every row."""
    return exploration.infection_rate_daily(_o(spark, tables_dir))


def peak_infection_by_country(spark, tables_dir):
    """Highest cases and infection percentage per location and population."""
    return exploration.peak_infection_by_country(_o(spark, tables_dir))


def peak_deaths_by_country(spark, tables_dir):
    """Highest cumulative deaths per location."""
    return exploration.peak_deaths_by_country(_o(spark, tables_dir))


def peak_deaths_by_continent(spark, tables_dir):
    """Highest single-row cumulative deaths per continent."""
    return exploration.peak_deaths_by_continent(_o(spark, tables_dir))


def global_totals(spark, tables_dir):
    """Total cases, deaths and pooled fatality, continent not NULL."""
    return exploration.global_totals(_o(spark, tables_dir))


def global_totals_daily(spark, tables_dir):
    """Country totals and pooled fatality per day."""
    return exploration.global_totals_daily(_o(spark, tables_dir))


def location_filtered_report(spark, tables_dir, pattern=exploration.DEFAULT_PATTERN):
    """Peak infection extract for locations matching a name pattern."""
    return exploration.location_filtered_report(_o(spark, tables_dir), pattern)


def vaccination_progress(spark, tables_dir):
    """Running doses per location and doses per 100 people."""
    return vaccination.vaccination_progress(_o(spark, tables_dir), _v(spark, tables_dir))


def vaccination_progress_staged(spark, tables_dir):
    """Running doses stored as a typed snapshot table and read back."""
    location = session.run_folder(spark, "staging", vaccination.STAGING_TABLE)
    return vaccination.vaccination_progress_staged(
        _o(spark, tables_dir), _v(spark, tables_dir), location)


def vaccination_progress_view(spark, tables_dir):
    """Running doses published as a view over the two tables."""
    return vaccination.vaccination_progress_view(
        spark, _ref(tables_dir, tables.OUTCOMES), _ref(tables_dir, tables.VACCINATIONS), persistent=True)


def extract_global_totals(spark, tables_dir):
    """Dashboard extract: country-only global totals."""
    return exploration.extract_global_totals(_o(spark, tables_dir))


def extract_region_deaths(spark, tables_dir):
    """Dashboard extract: summed deaths per regional aggregate."""
    return exploration.extract_region_deaths(_o(spark, tables_dir))


def extract_peak_infection(spark, tables_dir):
    """Dashboard extract: peak infection per location and population."""
    return exploration.extract_peak_infection(_o(spark, tables_dir))


def extract_infection_series(spark, tables_dir):
    """Dashboard extract: infection per location, population and day."""
    return exploration.extract_infection_series(_o(spark, tables_dir))


# --- further analyses ---------------------------------------------------

def vaccination_summary_by_country(spark, tables_dir):
    """Total doses and peak doses per 100 people per location."""
    return vaccination.vaccination_summary_by_country(_o(spark, tables_dir), _v(spark, tables_dir))


def unmatched_vaccination_reports(spark, tables_dir):
    """Dose rows that never enter the running count, per location."""
    return vaccination.unmatched_vaccination_reports(_o(spark, tables_dir), _v(spark, tables_dir))


def peak_death_pct_by_country(spark, tables_dir):
    """Highest deaths per 100 people per location and population."""
    return exploration.peak_death_pct_by_country(_o(spark, tables_dir))


def continent_death_totals(spark, tables_dir):
    """Sum of location death peaks per continent."""
    return exploration.continent_death_totals(_o(spark, tables_dir))


def continent_totals(spark, tables_dir):
    """Summed cases, deaths and pooled fatality per continent."""
    return exploration.continent_totals(_o(spark, tables_dir))


def fatality_by_country(spark, tables_dir):
    """Summed cases, deaths and pooled fatality per location."""
    return exploration.fatality_by_country(_o(spark, tables_dir))


def region_deaths_daily(spark, tables_dir):
    """Daily summed deaths per regional aggregate."""
    return exploration.region_deaths_daily(_o(spark, tables_dir))


def latest_status_by_country(spark, tables_dir):
    """Latest reported day per location with its counts."""
    return quality.latest_status_by_country(_o(spark, tables_dir))


def aggregate_consistency(spark, tables_dir):
    """Aggregate rows against the sum of their member countries."""
    return quality.aggregate_consistency(_o(spark, tables_dir))


def duplicate_panel_keys(spark, tables_dir):
    """Repeated (location, date) keys of the outcomes panel."""
    return quality.duplicate_panel_keys(_o(spark, tables_dir))


def case_total_breaks(spark, tables_dir):
    """Days where cumulative cases break from yesterday plus new cases."""
    return quality.case_total_breaks(_o(spark, tables_dir))


def continent_encoding_audit(spark, tables_dir):
    """Rows and locations per continent encoding."""
    return quality.continent_encoding_audit(_o(spark, tables_dir))


def negative_corrections(spark, tables_dir):
    """Rows with negative daily counts."""
    return quality.negative_corrections(_o(spark, tables_dir))


def location_spelling_variants(spark, tables_dir):
    """Location spellings differing only by case or surrounding spaces."""
    return quality.location_spelling_variants(_o(spark, tables_dir), _v(spark, tables_dir))


def population_revisions(spark, tables_dir):
    """Locations whose population changes."""
    return quality.population_revisions(_o(spark, tables_dir))


def reporting_gaps(spark, tables_dir):
    """First and last day and missing days per location."""
    return quality.reporting_gaps(_o(spark, tables_dir))


# --- report feeds -------------------------------------------------------

def _of(spark, tables_dir):
    return tables.read_outcome_feed(spark, tables_dir)


def _vf(spark, tables_dir):
    return tables.read_vaccination_feed(spark, tables_dir)


def _ingest(spark, feed, kind):
    base = session.run_folder(spark, "ingest", kind.name)
    return feed_io.load_feed(feed, kind, f"{base}/typed", f"{base}/quarantine")


def ingest_outcome_feed(spark, tables_dir):
    """Typed case reports, invalid lines quarantined beside them."""
    return _ingest(spark, _of(spark, tables_dir), feed_io.OUTCOME_FEED)[0]


def ingest_vaccination_feed(spark, tables_dir):
    """Typed dose reports, invalid lines quarantined beside them."""
    return _ingest(spark, _vf(spark, tables_dir), feed_io.VACCINATION_FEED)[0]


def feed_rejects(spark, tables_dir):
    """Quarantined lines of both feeds."""
    return feeds.feed_rejects(_of(spark, tables_dir), _vf(spark, tables_dir))


def feed_revisions(spark, tables_dir):
    """Case report keys delivered more than once."""
    reports = feeds.valid_reports(_of(spark, tables_dir), feed_io.OUTCOME_FEED)
    return feeds.feed_revisions(reports)


def feed_lateness_profile(spark, tables_dir):
    """Report lines by lateness in days, per feed."""
    return feeds.feed_lateness_profile(_of(spark, tables_dir), _vf(spark, tables_dir))


def _publish(spark, df, name):
    """Write a merged panel to a fresh folder and switch table ``name`` to it."""
    return staging.publish_table(df, name, session.run_folder(spark, "panels", name))


def upsert_outcome_reports(spark, tables_dir):
    """Outcomes panel with the latest valid case reports merged in."""
    reports, _ = _ingest(spark, _of(spark, tables_dir), feed_io.OUTCOME_FEED)
    merged = feeds.upsert_outcome_reports(_o(spark, tables_dir), reports)
    return _publish(spark, merged, "outcomes_merged")


def upsert_vaccination_reports(spark, tables_dir):
    """Dose table with the latest valid dose reports merged in."""
    reports, _ = _ingest(spark, _vf(spark, tables_dir), feed_io.VACCINATION_FEED)
    merged = feeds.upsert_vaccination_reports(_v(spark, tables_dir), reports)
    return _publish(spark, merged, "vaccinations_merged")


def vaccination_progress_raw_text(spark, tables_dir):
    """The staged running-dose job run on the text feeds directly."""
    location = session.run_folder(spark, "staging", vaccination.STAGING_TABLE + "_raw")
    return vaccination.vaccination_progress_raw_text(
        _of(spark, tables_dir), _vf(spark, tables_dir), location)


# --- smoothing, forecasts, outliers and approximate summaries -------------

def monotone_case_totals(spark, tables_dir):
    """Closest non-decreasing cumulative case series per location."""
    return modeling.monotone_case_totals(_o(spark, tables_dir))


def approx_infection_pct_quantiles(spark, tables_dir):
    """Approximate quantiles of location peak infection per continent."""
    return modeling.approx_infection_pct_quantiles(_o(spark, tables_dir))


def approx_reporting_locations_daily(spark, tables_dir):
    """Rows and approximate distinct reporting locations per day."""
    return modeling.approx_reporting_locations_daily(_o(spark, tables_dir))


def case_trend_forecast(spark, tables_dir):
    """Two-week forecast of daily new cases per location."""
    return modeling.case_trend_forecast(_o(spark, tables_dir))


def anomalous_report_detection(spark, tables_dir):
    """Daily reports that are implausible against the location's history."""
    return modeling.anomalous_report_detection(_o(spark, tables_dir), _v(spark, tables_dir))


# --- all analyses together, and extract publishing -----------------------

def run_all_analyses(spark, tables_dir):
    """Row count of every exploration analysis over one snapshot."""
    return suite.run_all_analyses(
        spark, _o(spark, tables_dir), _v(spark, tables_dir), session.run_folder(spark, "analyses"),
        _ref(tables_dir, tables.OUTCOMES), _ref(tables_dir, tables.VACCINATIONS))


def export_extracts(spark, tables_dir, out_dir=None):
    """Write the dashboard extracts as Parquet and CSV; rows per extract."""
    out_dir = out_dir or session.stable_folder(spark, "extracts")
    return suite.export_extracts(_o(spark, tables_dir), out_dir)


# --- streaming jobs -------------------------------------------------------
# Each runs its stream over everything present (available-now trigger), waits
# for it, and returns the maintained result.  With a state_dir the job goes on
# where its last run stopped, reading new files only, and its result is the
# catalog view <result>_live.  Without one every run is a new job.

def _state(spark, state_dir, result):
    """The job's folder and the name of its live result."""
    if state_dir:
        return f"{state_dir.rstrip('/')}/{result}", f"{result}_live"
    base = session.run_folder(spark, "streams", result)
    return base, f"{result}_live_{base.rsplit('/', 1)[-1]}"


def _maintained(spark, tables_dir, analysis, state_dir):
    base, name = _state(spark, state_dir, analysis)
    query = aggregates.start_maintained_result(
        spark, analysis, tables.table_glob(tables_dir, tables.OUTCOMES),
        f"{base}/result", f"{base}/checkpoint", name=name)
    query.awaitTermination()
    return spark.table(name)


def stream_global_totals(spark, tables_dir, state_dir=None):
    """Country totals and pooled fatality kept current over a stream."""
    return _maintained(spark, tables_dir, "global_totals", state_dir)


def stream_region_deaths(spark, tables_dir, state_dir=None):
    """Summed deaths per regional aggregate kept current over a stream."""
    return _maintained(spark, tables_dir, "region_deaths", state_dir)


def stream_peak_infection(spark, tables_dir, state_dir=None):
    """Peak infection per location and population kept current."""
    return _maintained(spark, tables_dir, "peak_infection", state_dir)


def stream_peak_deaths_by_continent(spark, tables_dir, state_dir=None):
    """Highest single-row deaths per continent kept current."""
    return _maintained(spark, tables_dir, "peak_deaths_by_continent", state_dir)


def _stream_ingest(spark, tables_dir, feed, state_dir):
    base, _ = _state(spark, state_dir, feed)
    query = stream_ingest.start_feed_ingestion(
        spark, feed, tables.table_glob(tables_dir, feed), f"{base}/typed",
        f"{base}/quarantine", f"{base}/checkpoint")
    query.awaitTermination()
    return f"{base}/typed"


def stream_ingest_outcome_feed(spark, tables_dir, state_dir=None):
    """Case reports loaded continuously, invalid lines quarantined."""
    typed = _stream_ingest(spark, tables_dir, "outcome_feed", state_dir)
    return stream_ingest.read_ingested(spark, "outcome_feed", typed)


def stream_ingest_vaccination_feed(spark, tables_dir, state_dir=None):
    """Dose reports loaded continuously, invalid lines quarantined."""
    typed = _stream_ingest(spark, tables_dir, "vaccination_feed", state_dir)
    return stream_ingest.read_ingested(spark, "vaccination_feed", typed)


def stream_upsert_outcome_reports(spark, tables_dir, state_dir=None):
    """Outcomes panel merged with case reports as they stream in, read
    through the live panel view."""
    base, name = _state(spark, state_dir, "outcomes")
    query = stream_ingest.start_panel_upsert(
        spark, tables.table_glob(tables_dir, "outcome_feed"), _ref(tables_dir, tables.OUTCOMES), base,
        f"{base}/checkpoint", f"{name}_reports", name)
    query.awaitTermination()
    return spark.table(name)


def stream_vaccination_progress(spark, tables_dir, state_dir=None):
    """Running doses kept current while both panels stream in."""
    base, name = _state(spark, state_dir, "vaccination_progress")
    query = stream_vaccination.start_vaccination_progress(
        spark, tables.table_glob(tables_dir, tables.OUTCOMES),
        tables.table_glob(tables_dir, tables.VACCINATIONS), f"{base}/store",
        f"{base}/checkpoint", name)
    query.awaitTermination()
    return stream_vaccination.read_vaccination_progress(spark, name)


def name_filtered_reports(spark, tables_dir, pattern=exploration.DEFAULT_PATTERN):
    """Death peaks, totals, region deaths and infection series by name pattern."""
    return exploration.name_filtered_reports(_o(spark, tables_dir), pattern)


def deaths_per_million_by_country(spark, tables_dir):
    """Highest deaths per million people per location and population."""
    return exploration.deaths_per_million_by_country(_o(spark, tables_dir))


def weekly_average_cases(spark, tables_dir):
    """Trailing 7-day average of daily cases and deaths per location."""
    return modeling.weekly_average_cases(_o(spark, tables_dir))


# --- countries, cleaned and day by day ------------------------------------

def harmonized_country_panel(spark, tables_dir):
    """One clean row per country and calendar day with cases, deaths and doses."""
    return countries.harmonized_country_panel(_o(spark, tables_dir), _v(spark, tables_dir))


def case_to_death_delay(spark, tables_dir, max_delay=42):
    """How many days each country's deaths trail its cases."""
    return countries.case_to_death_delay(_o(spark, tables_dir), max_delay)


def reproduction_number_daily(spark, tables_dir):
    """How many further people each case infects, per country and day."""
    return countries.reproduction_number_daily(_o(spark, tables_dir))


def weekly_situation_report(spark, tables_dir):
    """Cases, deaths and doses per country and week, with the change in cases."""
    return countries.weekly_situation_report(_o(spark, tables_dir), _v(spark, tables_dir))


def fatality_by_vaccination_coverage(spark, tables_dir):
    """Pooled fatality of country days by doses given per 100 people."""
    return countries.fatality_by_vaccination_coverage(_o(spark, tables_dir), _v(spark, tables_dir))


def epidemic_waves(spark, tables_dir):
    """Each country's waves with start, peak, end, cases and deaths."""
    return countries.epidemic_waves(_o(spark, tables_dir))


def vaccination_coverage_by_continent(spark, tables_dir):
    """Running doses per 100 people of each continent, day by day."""
    return vaccination.vaccination_coverage_by_continent(_o(spark, tables_dir), _v(spark, tables_dir))


def backtest_case_forecast(spark, tables_dir):
    """Weekly case forecasts from every past week, beside what came."""
    return outlook.backtest_case_forecast(_o(spark, tables_dir))


def nowcast_global_cases(spark, tables_dir, as_of=outlook.LAST_DELIVERY, max_delay=42):
    """What recent days' cases will come to once all reports are in."""
    reports = feeds.valid_reports(_of(spark, tables_dir), feed_io.OUTCOME_FEED)
    return outlook.nowcast_global_cases(reports, as_of, max_delay)


# --- text panels in, dashboard views out ----------------------------------

def ingest_text_panel(spark, text_dir, panel="outcomes", date_format="yyyy-MM-dd"):
    """Loads delimited text files of outcomes or vaccinations into table <panel>_loaded."""
    return text_panels.load_text_panel(spark, text_dir, panel, f"{panel}_loaded",
                                       session.run_folder(spark, "panels", f"{panel}_loaded"), date_format)


def publish_dashboard_views(spark, tables_dir):
    """Publishes the dashboard extracts and running doses as lasting views."""
    session.limit_tasks(spark)
    return dashboard.publish_dashboard_views(
        spark, _ref(tables_dir, tables.OUTCOMES), _ref(tables_dir, tables.VACCINATIONS))
