"""Quantiles and distinct counts from stored daily summaries against the rows themselves."""

from collections import defaultdict

from conftest import data_dir
from epiframe import entrypoints as jobs
from epiframe.plans.spread import daily_fatality, fatality_spread
from pyspark.sql import functions as F


def check(rows, median, p90, places):
    rates = [float(r.case_fatality_rate) for r in rows]
    for value, share in ((median, 0.5), (p90, 0.9)):
        assert sum(v <= value for v in rates) >= (share - 0.01) * len(rates)
        assert sum(v >= value for v in rates) >= (0.99 - share) * len(rates)
    exact = len({(r.country, r.province_state) for r in rows})
    assert abs(places - exact) <= 0.05 * exact


def test_periods_and_any_range(spark):
    tables = data_dir("sf0.01")
    cases, countries = jobs.clean_cases(spark, tables), jobs.load_country_reference(spark, tables)
    income = {r.country: r.income_group for r in countries.collect()}
    groups, months = defaultdict(list), defaultdict(list)
    for r in cases.where("country is not null and case_fatality_rate is not null").collect():
        group = income.get(r.country) or "Unknown"
        groups[group].append(r)
        months[group, r.report_date.replace(day=1)].append(r)
    found = jobs.fatality_spread(spark, tables).collect()
    for r in found:
        rows = {"all": groups.get(r.income_group), "month": months.get((r.income_group, r.period_start))}.get(r.period_level)
        if r.period_level != "year":
            assert r.case_rows == len(rows)
            check(rows, r.median_cfr, r.p90_cfr, r.places)
    assert {r.income_group for r in found} == set(groups) and len(found) > len(months)

    daily = daily_fatality(cases, countries).where(F.col("report_date").between("2021-02-03", "2021-11-20"))
    for r in fatality_spread(daily).collect():
        check([x for x in groups[r.income_group] if "2021-02-03" <= str(x.report_date) <= "2021-11-20"], r.median_cfr, r.p90_cfr, r.places)
    assert fatality_spread(daily.where("false")).count() == 0


def test_rank_correlations_share_ranks_of_ties(spark):
    import pandas as pd
    from epiframe.plans.dashboard import FACTORS, OUTCOMES, outcome_rank_correlations

    rows = [(float(i % 4), float(i * i % 7), None, 5.0, float("nan") if i % 3 else float(i), float(i % 5), float(-i), float(i % 2)) for i in range(40)]
    scatter = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FACTORS + OUTCOMES))
    table = pd.DataFrame(rows, columns=FACTORS + OUTCOMES, dtype=float)
    found = {(r.factor, r.outcome): (r.n, r.rank_correlation) for r in outcome_rank_correlations(scatter).collect()}
    assert len(found) == 15
    for (f, o), (n, value) in found.items():
        both = table[[f, o]].dropna()
        constant = both.nunique().min() < 2 if len(both) else True
        assert n == len(both) and (value is None if constant else abs(value - both.rank().corr().iloc[0, 1]) < 1e-9)
