"""The as-of join against a search through all rows."""

import datetime as dt
import random

from epiframe.operators import as_of_join

START = dt.date(2020, 11, 1)


def _day(rng, null_share=0.1):
    return None if rng.random() < null_share else START + dt.timedelta(days=rng.randrange(900))


def test_every_row_meets_the_latest_earlier_ones(spark):
    rng = random.Random(5)
    keys = ["a"] * 12 + ["b", "b", "c", None]  # one key has most rows
    left = [(rng.choice(keys), _day(rng), i) for i in range(300)] + [("a", START, 300), ("a", START, 300)]
    right = [(rng.choice(keys), _day(rng), i) for i in range(60)]
    right += [(k, t, v + 100) for k, t, v in right[::4]]  # several rows at one time
    got = as_of_join(spark.createDataFrame(left, "k string, at date, l int"), spark.createDataFrame(right, "k string, seen date, r int"),
                     "k", "at", "seen")
    assert got.columns == ["k", "at", "l", "seen", "r"]

    expected = []
    for k, at, l in left:
        times = [t for k2, t, _ in right if None not in (k, at, t) and k2 == k and t <= at]
        expected += [(k, at, l, t, r) for k2, t, r in right if times and k2 == k and t == max(times)] or [(k, at, l, None, None)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_empty_sides(spark):
    left = spark.createDataFrame([("a", START, 1)], "k string, at date, l int")
    right = spark.createDataFrame([("a", START, 2)], "k string, seen date, r int")
    assert [tuple(r) for r in as_of_join(left, right.where("false"), "k", "at", "seen").collect()] == [("a", START, 1, None, None)]
    assert as_of_join(left.where("false"), right, "k", "at", "seen").count() == 0


def test_vaccinations_keep_unknown_figures_of_the_latest_report(make_cases, make_vax, make_countries):
    from epiframe.plans.analytics import vaccination_case_as_of
    from epiframe.plans.cleaning import clean_cases, clean_vaccinations

    cases = clean_cases(make_cases([
        {"date": "2021-01-01", "new_cases": "7"}, {"date": "2021-03-01", "new_cases": "n/a"},
        {"date": "2021-03-05", "province_state": "P", "new_cases": "9"}]))
    vax = clean_vaccinations(make_vax([{"date": "2020-12-31"}, {"date": "2021-02-10"}, {"date": "2021-03-09"}]))
    found = vaccination_case_as_of(cases, vax, make_countries([("X", "Asia", "High", 100, 50.0)])).orderBy("report_date")
    assert [(r.case_date, r.new_cases) for r in found.collect()] == [
        (None, None), (dt.date(2021, 1, 1), 7), (dt.date(2021, 3, 1), None)]
