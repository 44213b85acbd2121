"""Versions of clean case rows against cleaning anew what had arrived by each day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epiframe import schemas
from epiframe.functions import utc_day
from epiframe.plans.cleaning import clean_cases
from epiframe.plans.history import case_version_history, current_on

COLUMNS = [*schemas.CLEAN_CASE_KEY, *schemas.COUNT_COLUMNS]
START = dt.datetime(2021, 1, 1, 22)


def _rows(df):
    return sorted(map(repr, map(tuple, df.select(*COLUMNS).collect())))


@pytest.fixture(scope="module")
def reports(make_cases):
    """Made-up reports that are revised, repeated, moved between continents and spelled in several ways."""
    rng = random.Random(3)
    return make_cases([{
        "date": rng.choice(["2021-01-01", "2021-01-02", "not a date"]), "country": rng.choice(["X", " X", "Y", None]),
        "province_state": rng.choice([None, "", "All", "P"]), "confirmed": rng.choice(["5", "50", "7", None, "n/a"]),
        "new_cases": rng.choice(["1", "2", "junk"]), "population": rng.choice(["100", "200", None]),
        "continent": rng.choice(["Asia", "Asia", "Europe"]),
        "ingested_at": START + dt.timedelta(hours=rng.randrange(24 * 12))} for _ in range(250)])


def test_versions_rebuild_the_clean_table_of_every_day(reports):
    history = case_version_history(reports).cache()
    for n in range(14):
        day = START.date() + dt.timedelta(days=n)
        assert _rows(history.where(current_on(day))) == _rows(clean_cases(reports.where(utc_day("ingested_at") <= day))), day
    assert _rows(history.where("valid_to is null")) == _rows(clean_cases(reports))


def test_versions_are_as_long_as_possible(reports):
    """No version overlaps another of its key, and none starts where an equal one ends."""
    seen = {}
    for r in case_version_history(reports).orderBy("valid_from").collect():
        before = seen.get(r[:4])
        if before:
            assert before.valid_to and before.valid_to < r.valid_from
            assert before[4:10] != r[4:10] or before.valid_to + dt.timedelta(days=1) < r.valid_from
        seen[r[:4]] = r


def test_a_key_that_returns_starts_anew(make_cases):
    def at(day, confirmed, continent):
        return {"confirmed": confirmed, "continent": continent, "ingested_at": START + dt.timedelta(days=day)}

    found = case_version_history(make_cases([at(0, "3", "Asia"), at(1, "3", "Asia"), at(2, "4", "Europe"), at(5, "5", "Asia")]))
    first = START.date()
    assert [(r.continent, r.confirmed, (r.valid_from - first).days, r.valid_to and (r.valid_to - first).days)
            for r in found.orderBy("valid_from").collect()] == [("Asia", 3, 0, 1), ("Europe", 4, 2, 4), ("Asia", 5, 5, None)]


def test_no_reports_and_no_arrival_time(make_cases, reports):
    assert case_version_history(reports.where("false")).count() == 0
    undated = make_cases([{}]).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    assert [r.valid_to for r in case_version_history(undated).collect()] == [None]


def test_history_shuffles_the_feed_once(spark, make_cases):
    plan = case_version_history(make_cases([{"country": "X"}, {"country": " X"}]))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1
