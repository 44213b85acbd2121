"""Physical plans of the jobs: no pair-producing joins, no Python rows, pruned scans.

Only plans are built here (nothing is executed), so every job that is a pure
query is checked; jobs that store tables or run streams are left out.
"""

import inspect

import pytest

from epiframe import entrypoints

STORING = {"publish_dashboard_extracts", "refresh_all", "upsert_case_batches", "upsert_vaccination_batches"}
PLAN_JOBS = sorted(name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
                   if not name.startswith("_") and fn.__module__ == entrypoints.__name__
                   and name not in STORING and not name.startswith("stream_"))

# Operators that emit all pairs of two inputs, or evaluate rows in Python.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    from conftest import data_dir
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_pair_joins_or_python_rows(spark, tables, name):
    plan = _plan(getattr(entrypoints, name)(spark, tables))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_audits_read_only_their_columns(spark, tables):
    plan = _plan(entrypoints.non_numeric_rows(spark, tables))
    read = [ln for ln in plan.splitlines() if "ReadSchema" in ln or "FileScan" in ln]
    assert read
    assert all("population" not in ln and "ingested_at" not in ln for ln in read), read


def test_dedupe_collapses_repeated_keys_before_the_shuffle(spark, tables):
    from epiframe.plans.cleaning import clean_cases
    from epiframe.sources import read_inputs
    plan = _plan(clean_cases(read_inputs(spark, tables)["case_reports"]))
    # The partial group limit runs below the exchange, the final one above it.
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_dedupe_sorts_and_moves_few_columns(spark, tables):
    from epiframe.plans.cleaning import clean_cases
    from epiframe.sources import read_inputs
    plan = _plan(clean_cases(read_inputs(spark, tables)["case_reports"]))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert limits and all("others" in line and "population" not in line and "ingested_at" not in line for line in limits)


def test_similar_names_clean_the_cases_once(spark, tables):
    assert "WindowGroupLimit" not in _plan(entrypoints.similar_place_names(spark, tables))


def test_similar_names_meet_with_one_row_of_dates_each(spark, tables):
    plan = _plan(entrypoints.similar_place_names(spark, tables))
    assert "array_intersect" in plan and "report_date" not in plan


@pytest.mark.parametrize("name", ["fatality_by_vaccination_level", "drill_down_summary", "epidemic_waves", "weekly_trend", "case_forecast",
                                  "forecast_backtest", "trained_case_forecast"])
def test_jobs_on_both_levels_clean_the_cases_once(spark, tables, name):
    assert "WindowGroupLimit" not in _plan(getattr(entrypoints, name)(spark, tables))


def test_grouped_jobs_aggregate_partially(spark, tables):
    for name in ["top_countries", "latest_country_state", "global_timeseries", "weekly_trend"]:
        plan = _plan(getattr(entrypoints, name)(spark, tables))
        assert "partial_" in plan, name


@pytest.mark.parametrize("name", ["growth_momentum", "filtered_global_timeseries", "filtered_country_snapshot"])
def test_date_ranges_reach_the_scans(spark, tables, name):
    plan = _plan(getattr(entrypoints, name)(spark, tables))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "case_reports" in line]
    assert scans and all("GreaterThanOrEqual(date,20" in line for line in scans)


def test_current_figures_clean_only_rows_of_the_latest_dates(spark, tables):
    plan = _plan(entrypoints.latest_country_state(spark, tables))
    assert "LeftSemi" in plan.split("WindowGroupLimit")[-1] and "SortMergeJoin" not in plan
