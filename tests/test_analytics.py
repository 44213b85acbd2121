"""Semantics of the analyses and views on small feeds built by the tests."""

from decimal import Decimal

from epiframe.plans import analytics, current, dashboard, reports
from epiframe.plans.cleaning import clean_cases, clean_vaccinations


def test_global_totals_skips_country_with_only_provinces_on_latest_date(make_cases):
    raw = make_cases([{"date": "2021-01-01", "confirmed": "10"},
                      {"date": "2021-01-02", "province_state": "P", "confirmed": "12"},
                      {"country": "Y", "date": "2021-01-01", "confirmed": "5"}])
    cases = clean_cases(raw)
    r = analytics.global_totals(cases).first()
    assert (r.countries_affected, r.global_confirmed) == (1, 5)
    s = current.global_totals_latest(current.latest_country_state(cases)).first()
    assert (s.countries_affected, s.global_confirmed) == (2, 17)


def test_latest_state_prefers_national_rows(make_cases):
    raw = make_cases([{"province_state": "A", "confirmed": "10"}, {"province_state": "B", "confirmed": "20"},
                      {"country": "Y", "province_state": None, "confirmed": "7"},
                      {"country": "Y", "province_state": "Q", "confirmed": "3"}])
    state = {r.country: r.confirmed for r in current.latest_country_state(clean_cases(raw)).collect()}
    assert state == {"X": 30, "Y": 7}


def test_top_countries_peak_basis(make_cases):
    raw = make_cases([{"province_state": "A", "confirmed": "10"}, {"province_state": "B", "confirmed": "20"}])
    assert analytics.top_countries(clean_cases(raw)).first().total_confirmed == 20
    assert current.top_countries_latest(current.latest_country_state(clean_cases(raw))).first().total_confirmed == 30


def test_rows_of_the_latest_dates_give_the_same_state(make_cases):
    raw = make_cases([{"country": c, "date": d, "province_state": p, "confirmed": n} for c, d, p, n in [
        ("A", "2021-01-01", None, "9"), (" A", "2021-01-02", None, "5"), ("A ", "2021-01-02", None, "6"), ("A", "2021-01-02", None, "7"),
        ("A", "2021-01-02", None, "70"), ("A", "2021-02-30", None, "8"), ("A", "20210301", None, "8"), ("B", "2021-01-01", "P", "1"),
        ("B", "2021-01-01", "Q", "junk"), ("C", "never", None, "1"), (None, "2021-05-01", None, "1"), ("", "2021-01-03", None, "2")]])
    few = current.rows_of_dates(raw, current.latest_report_dates(raw))
    assert few.count() == 7
    rows = [sorted(map(str, current.latest_country_state(clean_cases(r)).collect())) for r in (raw, few)]
    assert len(rows[0]) == 3 and rows[0] == rows[1]


def test_continent_total_is_largest_row(make_cases):
    raw = make_cases([{"country": "A", "confirmed": "10"}, {"country": "B", "confirmed": "20"}])
    r = analytics.continent_summary(clean_cases(raw)).first()
    assert (r.countries, r.total_confirmed) == (2, 20)


def test_income_group_sums_distinct_values(make_cases, make_countries):
    raw = make_cases([{"country": "A", "date": "2021-01-01", "confirmed": "10"},
                      {"country": "A", "date": "2021-01-02", "confirmed": "20"},
                      {"country": "B", "date": "2021-01-01", "confirmed": "20"}])
    dim = make_countries([("A", "Asia", "High", 100, 50.0), ("B", "Asia", "High", 100, 60.0)])
    cases = clean_cases(raw)
    r = analytics.income_group_summary(cases, dim).first()
    assert (r.countries, r.total_confirmed, r.avg_healthcare_index) == (2, 30, 53.3)
    r2 = current.income_group_summary_latest(current.latest_country_state(cases), dim).first()
    assert (r2.total_confirmed, r2.avg_healthcare_index) == (40, 55.0)


def test_global_timeseries_sums_flows_and_max_stocks(make_cases):
    raw = make_cases([{"province_state": "A", "confirmed": "10", "new_cases": "3"},
                      {"province_state": "B", "confirmed": "20", "new_cases": "4"}])
    r = reports.global_timeseries(clean_cases(raw)).first()
    assert (r.daily_new_cases, r.total_confirmed) == (7, 20)


def test_running_totals(make_cases):
    raw = make_cases([{"date": "2021-01-01", "new_cases": "477"}, {"date": "2021-01-02", "new_cases": "112"},
                      {"date": "2021-01-03", "new_cases": "7040"}])
    got = [r.cumulative_cases for r in analytics.global_running_totals(clean_cases(raw)).collect()]
    assert got == [477, 589, 7629]


def test_peak_months_keeps_ties(make_cases):
    raw = make_cases([{"date": f"2021-0{m}-01", "new_cases": str(v)} for m, v in [(1, 9), (2, 8), (3, 7), (4, 7)]])
    assert analytics.peak_months(clean_cases(raw)).count() == 4


def test_rollout_speed(make_vax, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0), ("Z", "Asia", "High", 100, 50.0)])
    raw = make_vax([{"date": "2021-01-01", "people_vaccinated": "10"},
                    {"date": "2021-06-01", "people_vaccinated": "52"},
                    {"date": "2021-07-01", "people_vaccinated": "40"},
                    {"country": "Z", "date": "2021-01-01", "people_vaccinated": "5"}])
    rows = analytics.rollout_speed(clean_vaccinations(raw), dim).collect()
    assert [(r.country, r.days_to_50pct) for r in rows] == [("X", 151), ("Z", None)]


def test_coverage_keeps_ties_on_latest_date_and_defaults(make_cases, make_vax, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0), ("Y", "Asia", "High", 100, 50.0)])
    vax = clean_vaccinations(make_vax([{"date": "2021-02-01"}, {"date": "2021-02-01"}, {"date": "2021-01-01"}]))
    cov = analytics.vaccination_coverage(vax, dim)
    assert cov.count() == 2
    cases = clean_cases(make_cases([{}, {"country": "Y"}]))
    snap = reports.country_snapshot(cases, cov, dim).collect()
    assert sorted((r.country, r.fully_vaccinated_pct) for r in snap) == \
        [("X", Decimal("4.0")), ("X", Decimal("4.0")), ("Y", Decimal("0.0"))]
    known = reports.country_snapshot(cases, cov, dim, missing_coverage=None).collect()
    assert {r.country: r.fully_vaccinated_pct for r in known}["Y"] is None
    scatter = reports.healthcare_scatter_from_cases(cases, cov, dim).collect()
    assert len(scatter) == 2
    assert analytics.coverage_vs_fatality(cases, cov).count() == 2


def test_unknown_country_absent_from_snapshot_present_in_ranking(make_cases, make_vax, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0)])
    cases = clean_cases(make_cases([{}, {"country": "Nowhere"}]))
    cov = analytics.vaccination_coverage(clean_vaccinations(make_vax([{}])), dim)
    assert {r.country for r in analytics.top_countries(cases).collect()} == {"X", "Nowhere"}
    assert {r.country for r in reports.country_snapshot(cases, cov, dim).collect()} == {"X"}


def test_fact_and_dimension_continents(make_cases, make_vax, make_countries):
    dim = make_countries([("X", "Europe", "High", 100, 50.0)])
    cases = clean_cases(make_cases([{"continent": "Asia"}]))
    cov = analytics.vaccination_coverage(clean_vaccinations(make_vax([{}])), dim)
    assert reports.country_snapshot(cases, cov, dim).first().continent == "Asia"
    assert reports.healthcare_scatter_from_cases(cases, cov, dim).first().continent == "Europe"


def test_growth_momentum_periods(make_cases):
    raw = make_cases([{"date": "2022-02-01", "new_cases": "100"}, {"date": "2022-05-01", "new_cases": "150"},
                      {"country": "Y", "date": "2022-05-01", "new_cases": "10"}])
    rows = analytics.growth_momentum(clean_cases(raw)).collect()
    assert [(r.country, r.q1_2022, r.q2_2022, r.change, r.pct_change) for r in rows] == \
        [("X", 100, 150, 50, Decimal("50.0"))]


def test_timeline_keeps_unmatched_vaccination_rows(make_cases, make_vax, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0)])
    cases = clean_cases(make_cases([{"date": "2021-01-01"}]))
    vax = clean_vaccinations(make_vax([{"date": "2021-01-01"}, {"date": "2021-01-02"}]))
    rows = analytics.vaccination_case_timeline(cases, vax, dim).collect()
    assert [(str(r.report_date), r.new_cases) for r in rows] == [("2021-01-01", 1), ("2021-01-02", None)]


def test_kpi_and_benchmark(make_cases, make_vax, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0), ("Y", "Asia", "High", 300, 50.0)])
    cases = clean_cases(make_cases([{"confirmed": "100", "deaths": "3"}, {"country": "Y", "confirmed": "100"}]))
    cov = analytics.vaccination_coverage(clean_vaccinations(make_vax([{"people_fully_vaccinated": "70"}])), dim)
    kpi = reports.kpi_summary(reports.country_snapshot(cases, cov, dim)).first()
    assert (kpi.total_cases, kpi.vaccination_pct, kpi.cfr_pct) == (200, Decimal("17.5"), Decimal("2.000"))
    known = reports.kpi_summary(reports.country_snapshot(cases, cov, dim, missing_coverage=None)).first()
    assert known.vaccination_pct == Decimal("70.0")
    b = dashboard.coverage_benchmark(cov).first()
    assert (b.gap_pct, b.meets_target) == (Decimal("0.0"), True)


def test_correlation_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 1.0)], "x double, y double")
    r = dashboard.correlation(df, "x", "y").first()
    assert (r.n, r.correlation) == (2, None)
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0)], "x double, y double")
    assert abs(dashboard.correlation(df2, "x", "y").first().correlation - 0.9819805060619657) < 1e-12


def test_filters_restrict_by_dimension_values(make_cases, make_countries):
    dim = make_countries([("X", "Asia", "High", 100, 50.0), ("Y", "Europe", "Low", 100, 50.0)])
    cases = clean_cases(make_cases([{"date": "2021-03-01"}, {"country": "Y", "date": "2021-03-01"},
                                    {"date": "2022-03-01"}]))
    f = dashboard.apply_filters(cases, dim, "report_date", continent="Asia", date_range=("2021-01-01", "2021-12-31"))
    assert [(r.country, str(r.report_date)) for r in f.collect()] == [("X", "2021-03-01")]
    assert dashboard.apply_filters(cases, dim, "report_date").count() == 3
    sel = cases.sparkSession.createDataFrame([("Y",)], "country string")
    assert {r.country for r in dashboard.cross_filter(cases, sel).collect()} == {"Y"}
