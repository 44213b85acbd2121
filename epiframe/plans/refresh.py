"""Stored jobs: clean tables, audits, published views and the full refresh.

Each job writes its tables under an output folder, replacing an earlier run,
and returns a scan of what it wrote. Clean tables are materialised once, and
every analysis and view of a refresh reads the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import union_labelled
from ..sources import check_unique_key, csv_records, export_csv, materialize, read_inputs, register_views
from . import analytics, quality, reports
from .cleaning import (clean_vaccinations, kept_raw_rows, regroup_cases, rejected_vaccination_rows, rejection_reason,
                       typed_case_rows)


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def load_case_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the all-text staging table of delivered case files; return the stored table.

    Records without exactly one field per column go to ``rejected_case_records``
    as delivered, with their file's name. ``case_file_counts`` holds the numbers
    of loaded and rejected records.
    """
    columns = [c for c in schemas.CASE_RAW_COLUMNS if c != "ingested_at"]
    records = csv_records(files.select("file_name", "content"))
    complete = F.size("fields") == len(columns)
    staged = materialize(records.filter(complete).select(
        "file_name", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]),
        _path(out_dir, "staged_case_reports"))
    rejected = materialize(records.filter(~complete).select("file_name", "record"),
                           _path(out_dir, "rejected_case_records"))
    counts = {"loaded": staged, "rejected": rejected}
    materialize(union_labelled({k: t.agg(F.count(F.lit(1)).alias("records")) for k, t in counts.items()}, "outcome"),
                _path(out_dir, "case_file_counts"))
    return staged


def store_clean_cases(cases_raw: DataFrame, out_dir: str, numeric_order: bool = False) -> DataFrame:
    """Write the clean case table and its quarantine; return the stored table.

    Quarantined rows carry their reason: ``bad_date`` rows are left out of
    the clean table, ``bad_count`` rows are kept with a NULL count.
    """
    kept = materialize(kept_raw_rows(cases_raw, numeric_order), _path(out_dir, "kept_case_rows"))
    materialize(kept.withColumn("reason", rejection_reason()).filter("reason is not null"),
                _path(out_dir, "rejected_case_rows"))
    return materialize(regroup_cases(typed_case_rows(kept)), _path(out_dir, "clean_cases"))


def store_clean_vaccinations(vax_raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean vaccination table and its quarantine; return the table."""
    materialize(rejected_vaccination_rows(vax_raw), _path(out_dir, "rejected_vaccination_rows"))
    return materialize(clean_vaccinations(vax_raw), _path(out_dir, "clean_vaccinations"))


def store_country_reference(countries: DataFrame, out_dir: str) -> DataFrame:
    """Check the dimension key, then write it; nothing is written on failure."""
    return materialize(check_unique_key(countries, "country"), _path(out_dir, "country_ref"))


VIEW_ORDER = {
    "vw_country_snapshot": ["total_confirmed", "country"],
    "vw_global_timeseries": ["report_date"],
    "vw_country_timeseries": ["country", "report_date", "continent"],
    "vw_vaccination_progress": ["country", "vax_date"],
    "vw_healthcare_scatter": ["deaths_per_million", "country"],
}
_DESC = {"total_confirmed", "deaths_per_million"}


def dashboard_views(cases: DataFrame, vax: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    """The five reporting views, by name."""
    coverage = analytics.vaccination_coverage(vax, countries)
    return {
        "vw_country_snapshot": reports.country_snapshot(cases, coverage, countries),
        "vw_global_timeseries": reports.global_timeseries(cases),
        "vw_country_timeseries": reports.country_timeseries(cases),
        "vw_vaccination_progress": reports.vaccination_progress(vax, countries),
        "vw_healthcare_scatter": reports.healthcare_scatter_from_cases(cases, coverage, countries),
    }


def publish_dashboard_extracts(spark: SparkSession, cases: DataFrame, vax: DataFrame, countries: DataFrame,
                               out_dir: str) -> DataFrame:
    """Register the five views and export each as an ordered CSV with a header.

    Returns ``view, path, row_count``, counted from the written files.
    """
    views = dashboard_views(cases, vax, countries)
    register_views(spark, views)
    counts = {}
    for name, df in views.items():
        path = _path(out_dir, name)
        order = [F.col(c).desc_nulls_last() if c in _DESC else F.col(c).asc_nulls_last() for c in VIEW_ORDER[name]]
        export_csv(df, path, order)
        counts[name] = (spark.read.option("header", True).csv(path)
                        .agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(path).alias("path"), "row_count"))
    return union_labelled(counts, "view")


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """From the three raw inputs to audits, clean tables, validation and extracts.

    Returns ``step, table, rows`` for every table written, counted from the
    stored copies.
    """
    inputs = read_inputs(spark, tables_dir)
    cases_raw, vax_raw = inputs["case_reports"], inputs["vaccination_reports"]
    countries = store_country_reference(inputs["country_ref"], out_dir)
    quality.write_case_audit(cases_raw, _path(out_dir, "audit"))
    materialize(quality.missing_value_profile(cases_raw), _path(out_dir, "audit/missing_value_profile"))
    materialize(quality.date_format_profile(cases_raw), _path(out_dir, "audit/date_format_profile"))
    cases = store_clean_cases(cases_raw, out_dir)
    vax = store_clean_vaccinations(vax_raw, out_dir)
    materialize(quality.validate_clean_cases(cases_raw, cases), _path(out_dir, "validate_clean_cases"))
    publish_dashboard_extracts(spark, cases, vax, countries, _path(out_dir, "extracts"))
    written = {
        "load": ["country_ref"],
        "audit": ["audit/audit_case_feed", "audit/non_numeric_rows", "audit/impossible_value_rows",
                  "audit/duplicate_keys", "audit/missing_value_profile", "audit/date_format_profile"],
        "clean": ["clean_cases", "rejected_case_rows", "clean_vaccinations", "rejected_vaccination_rows"],
        "validate": ["validate_clean_cases"],
    }
    parts = []
    for step, tables in written.items():
        for t in tables:
            parts.append(spark.read.parquet(_path(out_dir, t)).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(step).alias("step"), F.lit(t).alias("table"), "rows"))
    for name in VIEW_ORDER:
        parts.append(spark.read.option("header", True).csv(_path(out_dir, f"extracts/{name}"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("publish").alias("step"), F.lit(f"extracts/{name}").alias("table"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
