"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``case_reports.parquet``, ``vaccination_reports.parquet`` and
``country_ref.parquet``, and returns the job's result as a DataFrame. Jobs
that store tables write them under a fresh folder in the session's
checkpoint location and return a scan of what they wrote.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import streaming
from .plans import analytics, current, dashboard, forecast, history, names, nowcast, quality, refresh, reports, spread, surveillance, waves
from .plans.cleaning import clean_cases as _clean_cases
from .plans.cleaning import clean_vaccinations as _clean_vaccinations
from .plans.cleaning import rejected_case_rows as _rejected_case_rows
from .plans.cleaning import rejected_vaccination_rows as _rejected_vaccination_rows
from .session import fresh_folder
from .sources import materialize, read_inputs, stream_source, table_path
from .streaming import daily

FILTER_EXAMPLE = {"continent": "Asia", "date_range": ("2021-01-01", "2021-12-31")}


def _raw(spark, d):
    return read_inputs(spark, d)


def _reported(rows, periods):
    """Raw rows dated in one of the (start, end) periods. Valid dates sort as text, so the scan can skip files."""
    within = [F.col("date").between(*period) for period in periods]
    return rows.where(reduce(or_, within)) if within else rows


def _cases(spark, d, *periods):
    return _clean_cases(_reported(_raw(spark, d)["case_reports"], periods))


def _stored_cases(spark, d, *columns):
    """These columns of the clean cases, stored for jobs that read them several times."""
    return materialize(_cases(spark, d).select(*columns), f"{fresh_folder(spark, 'cases')}/clean_cases")


def _series_cases(spark, d):
    return _stored_cases(spark, d, "country", "province_state", "report_date", "confirmed")


def _vax(spark, d, *periods):
    return _clean_vaccinations(_reported(_raw(spark, d)["vaccination_reports"], periods))


def _dim(spark, d):
    return _raw(spark, d)["country_ref"]


def _coverage(spark, d):
    return analytics.vaccination_coverage(_vax(spark, d), _dim(spark, d))


def _state(spark, d):
    raw = _raw(spark, d)["case_reports"]
    # Stored, so that Spark knows how few they are when it plans the join.
    dates = materialize(current.latest_report_dates(raw), f"{fresh_folder(spark, 'current')}/latest_dates")
    return current.latest_country_state(_clean_cases(current.rows_of_dates(raw, dates)))


# -- loading, audits and cleaning --------------------------------------------

def load_case_files(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Stage the delivered files of ``case_files.parquet``, over what ``out_dir`` held before if it is named."""
    files = spark.read.parquet(table_path(d, "case_files"))
    return refresh.load_case_files(files, out_dir or fresh_folder(spark, "case-files"))


def table_row_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.table_row_counts(_raw(spark, d))


def missing_value_profile(spark: SparkSession, d: str) -> DataFrame:
    return quality.missing_value_profile(_raw(spark, d)["case_reports"])


def non_numeric_rows(spark: SparkSession, d: str) -> DataFrame:
    return quality.non_numeric_rows(_raw(spark, d)["case_reports"])


def non_numeric_rows_strict(spark: SparkSession, d: str) -> DataFrame:
    return quality.non_numeric_rows(_raw(spark, d)["case_reports"], strict=True)


def date_format_profile(spark: SparkSession, d: str) -> DataFrame:
    return quality.date_format_profile(_raw(spark, d)["case_reports"])


def impossible_value_rows(spark: SparkSession, d: str) -> DataFrame:
    return quality.impossible_value_rows(_raw(spark, d)["case_reports"])


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, d)["case_reports"])


def audit_case_feed(spark: SparkSession, d: str) -> DataFrame:
    return quality.write_case_audit(_raw(spark, d)["case_reports"], fresh_folder(spark, "audit"))


def clean_cases(spark: SparkSession, d: str) -> DataFrame:
    return refresh.store_clean_cases(_raw(spark, d)["case_reports"], fresh_folder(spark, "clean-cases"))


def case_version_history(spark: SparkSession, d: str) -> DataFrame:
    return history.case_version_history(_raw(spark, d)["case_reports"])


def clean_cases_numeric_order(spark: SparkSession, d: str) -> DataFrame:
    return _clean_cases(_raw(spark, d)["case_reports"], numeric_order=True)


def clean_vaccinations(spark: SparkSession, d: str) -> DataFrame:
    return refresh.store_clean_vaccinations(_raw(spark, d)["vaccination_reports"],
                                            fresh_folder(spark, "clean-vaccinations"))


def load_country_reference(spark: SparkSession, d: str) -> DataFrame:
    return refresh.store_country_reference(_dim(spark, d), fresh_folder(spark, "country-ref"))


def rejected_case_rows(spark: SparkSession, d: str) -> DataFrame:
    return _rejected_case_rows(_raw(spark, d)["case_reports"])


def rejected_vaccination_rows(spark: SparkSession, d: str) -> DataFrame:
    return _rejected_vaccination_rows(_raw(spark, d)["vaccination_reports"])


def stage_row_counts(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)["case_reports"]
    return quality.stage_row_counts(raw, _clean_cases(raw))


def impossible_row_count(spark: SparkSession, d: str) -> DataFrame:
    return quality.impossible_row_count(_cases(spark, d))


def date_span(spark: SparkSession, d: str) -> DataFrame:
    return quality.date_span(_cases(spark, d))


def country_count(spark: SparkSession, d: str) -> DataFrame:
    return quality.country_count(_cases(spark, d))


def approx_countries_affected(spark: SparkSession, d: str) -> DataFrame:
    return quality.approx_countries_affected(_cases(spark, d))


def preview_rows(spark: SparkSession, d: str) -> DataFrame:
    return quality.preview_rows(_cases(spark, d))


def validate_clean_cases(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)["case_reports"]
    return quality.validate_clean_cases(raw, _clean_cases(raw))


# -- analyses ----------------------------------------------------------------

def global_totals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.global_totals(_cases(spark, d))


def monthly_trend(spark: SparkSession, d: str) -> DataFrame:
    return analytics.monthly_trend(_cases(spark, d))


def peak_months(spark: SparkSession, d: str) -> DataFrame:
    return analytics.peak_months(_cases(spark, d))


def top_countries(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_countries(_cases(spark, d))


def highest_fatality(spark: SparkSession, d: str) -> DataFrame:
    return analytics.highest_fatality(_cases(spark, d))


def per_capita_ranking(spark: SparkSession, d: str) -> DataFrame:
    return analytics.per_capita_ranking(_cases(spark, d))


def growth_momentum(spark: SparkSession, d: str) -> DataFrame:
    return analytics.growth_momentum(_cases(spark, d, *[period[1:] for period in analytics.DEFAULT_PERIODS]))


def vaccination_coverage(spark: SparkSession, d: str) -> DataFrame:
    return _coverage(spark, d)


def coverage_vs_fatality(spark: SparkSession, d: str) -> DataFrame:
    return analytics.coverage_vs_fatality(_cases(spark, d), _coverage(spark, d))


def rollout_speed(spark: SparkSession, d: str) -> DataFrame:
    return analytics.rollout_speed(_vax(spark, d), _dim(spark, d))


def continent_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.continent_summary(_cases(spark, d))


def income_group_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.income_group_summary(_cases(spark, d), _dim(spark, d))


def healthcare_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return analytics.healthcare_outcomes(_cases(spark, d), _dim(spark, d))


def weekly_trend(spark: SparkSession, d: str) -> DataFrame:
    return surveillance.weekly_trend(_stored_cases(
        spark, d, "country", "province_state", "report_date", "continent", "new_cases", "new_deaths"))


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    return surveillance.reporting_gaps(_cases(spark, d))


def global_running_totals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.global_running_totals(_cases(spark, d))


def country_series(spark: SparkSession, d: str) -> DataFrame:
    return analytics.country_series(_cases(spark, d))


def vaccination_case_timeline(spark: SparkSession, d: str) -> DataFrame:
    return analytics.vaccination_case_timeline(_cases(spark, d), _vax(spark, d), _dim(spark, d))


def vaccination_case_as_of(spark: SparkSession, d: str) -> DataFrame:
    return analytics.vaccination_case_as_of(_cases(spark, d), _vax(spark, d), _dim(spark, d))


def fatality_by_vaccination_level(spark: SparkSession, d: str) -> DataFrame:
    days = materialize(dashboard.daily_levels(_cases(spark, d)), f"{fresh_folder(spark, 'fatality-levels')}/days")  # read several times
    return dashboard.fatality_by_vaccination_level(days, _vax(spark, d), _dim(spark, d))


# -- current figures ---------------------------------------------------------

def latest_country_state(spark: SparkSession, d: str) -> DataFrame:
    return _state(spark, d)


def global_totals_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.global_totals_latest(_state(spark, d))


def top_countries_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.top_countries_latest(_state(spark, d))


def highest_fatality_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.highest_fatality_latest(_state(spark, d))


def per_capita_ranking_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.per_capita_ranking_latest(_state(spark, d))


def coverage_vs_fatality_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.coverage_vs_fatality_latest(_state(spark, d), _coverage(spark, d))


def continent_summary_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.continent_summary_latest(_state(spark, d))


def income_group_summary_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.income_group_summary_latest(_state(spark, d), _dim(spark, d))


def healthcare_outcomes_latest(spark: SparkSession, d: str) -> DataFrame:
    return current.healthcare_outcomes_latest(_state(spark, d), _dim(spark, d))


def country_snapshot_latest(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_snapshot_latest(_state(spark, d), _coverage(spark, d), _dim(spark, d))


def healthcare_scatter_latest(spark: SparkSession, d: str) -> DataFrame:
    dim = _dim(spark, d)
    return reports.healthcare_scatter(current.healthcare_outcomes_latest(_state(spark, d), dim),
                                      _coverage(spark, d), dim)


# -- reporting views and dashboard -------------------------------------------

def country_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_snapshot(_cases(spark, d), _coverage(spark, d), _dim(spark, d))


def country_snapshot_known_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_snapshot(_cases(spark, d), _coverage(spark, d), _dim(spark, d), missing_coverage=None)


def global_timeseries(spark: SparkSession, d: str) -> DataFrame:
    return reports.global_timeseries(_cases(spark, d))


def country_timeseries(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_timeseries(_cases(spark, d))


def vaccination_progress(spark: SparkSession, d: str) -> DataFrame:
    return reports.vaccination_progress(_vax(spark, d), _dim(spark, d))


def healthcare_scatter(spark: SparkSession, d: str) -> DataFrame:
    return reports.healthcare_scatter_from_cases(_cases(spark, d), _coverage(spark, d), _dim(spark, d))


def healthcare_scatter_known_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.healthcare_scatter_from_cases(_cases(spark, d), _coverage(spark, d), _dim(spark, d),
                                                 missing_coverage=None)


def kpi_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.kpi_summary(country_snapshot(spark, d))


def kpi_summary_known_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.kpi_summary(country_snapshot_known_coverage(spark, d))


def filtered_country_snapshot(spark: SparkSession, d: str) -> DataFrame:
    dim = _dim(spark, d)
    period = FILTER_EXAMPLE["date_range"]
    cases = dashboard.apply_filters(_cases(spark, d, period), dim, "report_date", **FILTER_EXAMPLE)
    vax = dashboard.apply_filters(_vax(spark, d, period), dim, "vax_date", **FILTER_EXAMPLE)
    return reports.country_snapshot(cases, analytics.vaccination_coverage(vax, dim), dim)


def filtered_global_timeseries(spark: SparkSession, d: str) -> DataFrame:
    cases = dashboard.apply_filters(_cases(spark, d, FILTER_EXAMPLE["date_range"]), _dim(spark, d), "report_date",
                                    **FILTER_EXAMPLE)
    return reports.global_timeseries(cases)


def cross_filter_timeseries(spark: SparkSession, d: str) -> DataFrame:
    cases = materialize(_cases(spark, d), f"{fresh_folder(spark, 'cross-filter')}/clean_cases")  # read twice
    selection = analytics.top_countries(cases).select("country")
    return dashboard.cross_filter(reports.country_timeseries(cases), selection).orderBy(
        "country", "report_date", "continent")


def coverage_benchmark(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.coverage_benchmark(_coverage(spark, d))


def coverage_fatality_correlation(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.coverage_fatality_correlation(coverage_vs_fatality(spark, d))


def healthcare_mortality_correlation(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.healthcare_mortality_correlation(healthcare_outcomes(spark, d))


def outcome_rank_correlations(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.outcome_rank_correlations(healthcare_scatter_known_coverage(spark, d))


def fatality_spread(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """The spread per period, from daily summaries stored in ``store``, over what it held before if it is named."""
    daily = materialize(spread.daily_fatality(_cases(spark, d), _dim(spark, d)), f"{store or fresh_folder(spark, 'fatality')}/daily")
    return spread.fatality_spread_by_period(daily)


def drill_down_summary(spark: SparkSession, d: str) -> DataFrame:
    months = materialize(dashboard.monthly_places(_cases(spark, d)), f"{fresh_folder(spark, 'drill-down')}/months")  # read several times
    return dashboard.drill_down_summary(months, _dim(spark, d))


def epidemic_waves(spark: SparkSession, d: str) -> DataFrame:
    return waves.epidemic_waves(drill_down_summary(spark, d))


def nowcast_new_cases(spark: SparkSession, d: str) -> DataFrame:
    return nowcast.nowcast_new_cases(_raw(spark, d)["case_reports"])


def series_breaks(spark: SparkSession, d: str) -> DataFrame:
    return surveillance.series_breaks(_cases(spark, d))


def unmatched_countries(spark: SparkSession, d: str) -> DataFrame:
    return surveillance.unmatched_countries(_cases(spark, d), _vax(spark, d), _dim(spark, d))


def similar_place_names(spark: SparkSession, d: str) -> DataFrame:
    places = _cases(spark, d).select("report_date", "country", "province_state")
    folder = fresh_folder(spark, "place-names")
    places = materialize(names.reported_dates(places), f"{folder}/places")  # both are read several times
    found = materialize(names.place_names(places, _vax(spark, d), _dim(spark, d)), f"{folder}/names")
    return names.similar_place_names(found, places)


def case_forecast(spark: SparkSession, d: str) -> DataFrame:
    return forecast.case_forecast(_series_cases(spark, d))


def forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    return forecast.forecast_backtest(_series_cases(spark, d))


def trained_case_forecast(spark: SparkSession, d: str) -> DataFrame:
    points = materialize(forecast.training_points(_series_cases(spark, d)), f"{fresh_folder(spark, 'forecast')}/points")
    return forecast.trained_case_forecast(points)


def publish_dashboard_extracts(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Publish the views from one stored clean table, over what ``out_dir`` held before if it is named."""
    out_dir = out_dir or fresh_folder(spark, "extracts")
    cases = materialize(_cases(spark, d), f"{out_dir}/clean_cases")
    return refresh.publish_dashboard_extracts(spark, cases, _vax(spark, d), _dim(spark, d), out_dir)


def refresh_all(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    return refresh.refresh_all(spark, d, out_dir or fresh_folder(spark, "refresh"))


# -- incremental batches and streams -----------------------------------------

def upsert_case_batches(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """The clean case table of ``store`` after an upsert; a new store unless one is named."""
    store = store or fresh_folder(spark, "case-store")
    daily.upsert_case_batches(spark, _raw(spark, d)["case_reports"], store)
    return daily.stored_clean_cases(spark, store)


def upsert_vaccination_batches(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    """The clean vaccination table of ``store`` after an upsert; a new store unless one is named."""
    store = store or fresh_folder(spark, "vax-store")
    daily.upsert_vaccination_batches(spark, _raw(spark, d)["vaccination_reports"], store)
    return daily.stored_clean_vaccinations(spark, store)


# Streams resume in the ``store`` they are given and take what has arrived since; without one they start a new store.

def _case_stream(spark, d, store, *summaries):
    store = store or fresh_folder(spark, "case-stream")
    streaming.run_to_end(streaming.cases.stream_cases(spark, stream_source(d, "case_reports"), store, summaries))
    return store


def _latest_vax_stream(spark, d, store):
    store = store or fresh_folder(spark, "vax-stream")
    streaming.run_to_end(streaming.vaccinations.stream_latest_vaccinations(
        spark, stream_source(d, "vaccination_reports"), store))
    return store


def stream_clean_cases(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    return streaming.cases.stored_clean_cases(spark, _case_stream(spark, d, store))


def stream_global_timeseries(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    return streaming.cases.stored_global_timeseries(spark, _case_stream(spark, d, store, "global_daily"))


def stream_global_running_totals(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    return streaming.cases.stored_global_running_totals(spark, _case_stream(spark, d, store, "global_daily"))


def stream_latest_country_state(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    return streaming.cases.stored_latest_country_state(spark, _case_stream(spark, d, store, "country_day"))


def stream_clean_vaccinations(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    store = store or fresh_folder(spark, "vax-stream")
    streaming.run_to_end(*streaming.vaccinations.stream_vaccinations(
        spark, stream_source(d, "vaccination_reports"), store))
    return streaming.vaccinations.stored_clean_vaccinations(spark, store)


def stream_vaccination_coverage(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    return streaming.vaccinations.stored_vaccination_coverage(spark, _latest_vax_stream(spark, d, store), _dim(spark, d))


def stream_country_snapshot(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    store = store or fresh_folder(spark, "snapshot-stream")
    return streaming.stored_country_snapshot(
        spark, _case_stream(spark, d, f"{store}/cases", "peaks_day"), _latest_vax_stream(spark, d, f"{store}/vaccinations"),
        _dim(spark, d))


def stream_silence_alerts(spark: SparkSession, d: str, store: str | None = None) -> DataFrame:
    store = store or fresh_folder(spark, "silence-stream")
    streaming.run_to_end(streaming.silence.stream_silence(spark, stream_source(d, "case_reports"), store))
    return streaming.silence.stored_silence_alerts(spark, store)
