"""Cleaning rules on small hand-built feeds, including odd rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from epiframe.plans.cleaning import (PLACE_AND_DATE, clean_cases, clean_vaccinations, rejected_case_rows,
                                     rejected_vaccination_rows)
from epiframe.plans.quality import duplicate_keys


def test_dedupe_keeps_largest_confirmed_text(make_cases):
    raw = make_cases([{"confirmed": "9"}, {"confirmed": "100"}, {"confirmed": None}])
    assert [r.confirmed for r in clean_cases(raw).collect()] == [9]
    assert [r.confirmed for r in clean_cases(raw, numeric_order=True).collect()] == [100]


def test_numeric_order_ranks_junk_below_numbers(make_cases):
    raw = make_cases([{"confirmed": "n/a"}, {"confirmed": "3"}])
    assert [r.confirmed for r in clean_cases(raw, numeric_order=True).collect()] == [3]
    assert [r.confirmed for r in clean_cases(raw).collect()] == [None]


def test_untrimmed_keys_survive_then_regroup(make_cases):
    raw = make_cases([{"country": "X", "confirmed": "10"}, {"country": " X", "confirmed": "20"}])
    rows = clean_cases(raw).collect()
    assert [(r.country, r.confirmed) for r in rows] == [("X", 30)]
    assert duplicate_keys(raw).count() == 0


def test_province_blank_forms(make_cases):
    raw = make_cases([{"date": "2021-01-01", "province_state": None}, {"date": "2021-01-02", "province_state": ""},
                      {"date": "2021-01-03", "province_state": " "}])
    got = sorted((str(r.report_date), r.province_state) for r in clean_cases(raw).collect())
    assert got == [("2021-01-01", "All"), ("2021-01-02", "All"), ("2021-01-03", "")]


def test_bad_dates_dropped_and_quarantined(make_cases):
    bad = ["1/22/20", "2020/01/22", "2020-02-30", None]
    raw = make_cases([{"date": d} for d in bad] + [{"date": "2021-05-05"}])
    assert clean_cases(raw).count() == 1
    reasons = sorted((r.date or "", r.reason) for r in rejected_case_rows(raw).collect())
    assert reasons == sorted((d or "", "bad_date") for d in bad)


def test_junk_count_is_null_and_flagged(make_cases):
    raw = make_cases([{"deaths": "12abc"}])
    row = clean_cases(raw).first()
    assert row.deaths is None and row.case_fatality_rate is None and row.active_estimated == 0
    assert [r.reason for r in rejected_case_rows(raw).collect()] == ["bad_count"]


def test_derived_rates(make_cases):
    raw = make_cases([{"confirmed": "444", "deaths": "17", "recovered": "28", "population": "1439000000"}])
    r = clean_cases(raw).first()
    assert (r.case_fatality_rate, r.recovery_rate) == (Decimal("3.8288"), Decimal("6.3063"))
    assert (r.cases_per_million, r.deaths_per_million, r.active_estimated) == (Decimal("0.31"), Decimal("0.01"), 399)


def test_zero_denominators_give_zero(make_cases):
    r = clean_cases(make_cases([{"confirmed": "0", "deaths": "0", "population": "0"}])).first()
    assert (r.case_fatality_rate, r.cases_per_million) == (Decimal("0.0000"), Decimal("0.00"))


def test_active_floor(make_cases):
    r = clean_cases(make_cases([{"confirmed": "10", "deaths": "6", "recovered": "6"}])).first()
    assert r.active_estimated == 0


def test_provinces_stay_separate(make_cases):
    raw = make_cases([{"province_state": "A", "confirmed": "10"}, {"province_state": "B", "confirmed": "20"}])
    assert sorted(r.confirmed for r in clean_cases(raw).collect()) == [10, 20]


def test_vaccination_cleaning(make_vax):
    raw = make_vax([{"total_vaccinations": "2190000000", "country": " Y "}, {"date": "2021-02-30"},
                    {"people_vaccinated": "n/a"}, {"vaccines_used": None}, {}])
    clean = clean_vaccinations(raw).collect()
    assert len(clean) == 4 and rejected_vaccination_rows(raw).count() == 1
    assert clean[0].total_vaccinations == 2_190_000_000 and clean[0].country == "Y"
    assert sorted([r.people_vaccinated for r in clean], key=lambda v: (v is None, v)) == [6, 6, 6, None]
    assert sum(1 for r in clean if r.vaccines_used is None) == 1


def test_clean_is_independent_of_partitioning(spark, sf001):
    from epiframe.sources import read_inputs
    raw = read_inputs(spark, sf001)["case_reports"]
    a = sorted(map(tuple, clean_cases(raw.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, clean_cases(raw.repartition(13)).collect()), key=str)
    assert a == b


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cleaning_shuffles_the_feed_once(spark, make_cases):
    """All spellings of a place meet in one partition, so regrouping moves no rows again."""
    raw = make_cases([{"country": "X", "confirmed": "5"}, {"country": " X", "confirmed": "7"}, {"country": "X", "confirmed": "4"},
                      {"country": "X", "province_state": "", "confirmed": "1"}, {"country": "X", "date": "2021-01-02"}])
    clean = clean_cases(raw, together=PLACE_AND_DATE)
    assert _shuffles(clean) == 1
    assert max(r.confirmed for r in clean.collect()) == 13


def test_clean_rows_of_a_date_lie_together_if_asked(spark, make_cases):
    raw = make_cases([{"country": f"C{i}", "date": f"2021-01-0{i % 5 + 1}"} for i in range(40)])
    clean = clean_cases(raw, together=["report_date"])
    assert _shuffles(clean) == 1
    assert clean.select("report_date", F.spark_partition_id()).distinct().count() == 5
