"""Odd values in feeds, files and joins, with results worked out by hand."""

import csv
import datetime as dt
from pathlib import Path

import pytest

from epiframe import schemas
from epiframe.plans import dashboard, forecast, quality, refresh, reports, surveillance
from epiframe.plans.cleaning import clean_cases, clean_vaccinations, rejected_case_rows
from epiframe.sources.sinks import export_csv, materialize
from epiframe.sources.tables import KeyViolation, check_unique_key, read_staging_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_newline_is_not_part_of_a_number(make_cases):
    raw = make_cases([{"confirmed": "12\n"}, {"country": "Y", "confirmed": "12"}])
    assert [r.confirmed for r in quality.non_numeric_rows(raw, strict=True).collect()] == ["12\n"]
    assert dict((r.country, r.confirmed) for r in clean_cases(raw).collect()) == {"X": None, "Y": 12}


def test_integers_beyond_64_bits_are_numbers(make_cases):
    long = "9" * 20
    raw = make_cases([{"confirmed": "5", "deaths": "1"}, {"confirmed": long, "deaths": "1"},
                      {"country": "Y", "confirmed": "5", "deaths": long}])
    assert [r.deaths for r in quality.impossible_value_rows(raw).collect()] == [long]
    kept = {r.country: r.confirmed for r in clean_cases(raw, numeric_order=True).collect()}
    assert kept == {"X": None, "Y": 5}  # the largest row is kept; its count doesn't fit the column
    assert rejected_case_rows(raw).count() == 0


def test_coverage_is_zero_without_a_report_and_unknown_with_junk(make_cases, make_vax, make_countries):
    from epiframe.plans.analytics import vaccination_coverage
    countries = make_countries([(c, "Asia", "High", 100, 50.0) for c in "ABC"])
    vax = clean_vaccinations(make_vax([{"country": "A", "people_fully_vaccinated": "n/a"},
                                       {"country": "B", "people_fully_vaccinated": "40"}]))
    found = reports.country_snapshot(clean_cases(make_cases([{"country": c} for c in "ABC"])),
                                     vaccination_coverage(vax, countries), countries)
    shares = {r.country: r.fully_vaccinated_pct for r in found.collect()}
    assert shares["A"] is None and shares["B"] == 40 and shares["C"] == 0


def test_csv_extract_is_in_numeric_order(spark, tmp_path):
    for single in (True, False):
        df = spark.sql("select cast(v as decimal(28,2)) v from values ('98.26'), ('93766.25'), ('7467.38') t(v)")
        path = tmp_path / str(single)
        export_csv(df, str(path), ["v"], single_file=single)
        lines = [r[0] for f in sorted(path.glob("*.csv")) for r in list(csv.reader(open(f)))[1:]]
        assert lines == ["98.26", "7467.38", "93766.25"]


def test_stored_tables_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    materialize(spark.range(3).selectExpr("id", "id % 3 as part"), path, ["part"])
    assert _rows(materialize(spark.range(1).selectExpr("id", "id % 3 as part"), path, ["part"])) == [(0, 0)]


def test_refresh_twice_leaves_one_table(make_cases, tmp_path):
    raw = make_cases([{"date": "2021-01-01"}, {"date": "bad"}])
    first = _rows(refresh.store_clean_cases(raw, str(tmp_path)))
    assert _rows(refresh.store_clean_cases(raw, str(tmp_path))) == first and len(first) == 1


def test_csv_feed_keeps_quoted_text_and_fails_on_broken_lines(spark, tmp_path):
    names = [f.name for f in schemas.VACCINATION_REPORTS.fields[:-1]]
    schema = schemas.VACCINATION_REPORTS[:len(names)]
    Path(tmp_path / "good.csv").write_text(",".join(names) + '\n2021-01-01,"Korea, ""South""",1,,3,4,5, a; b \n')
    row = read_staging_csv(spark, str(tmp_path / "good.csv"), schema).first()
    assert (row.country, row.people_vaccinated, row.vaccines_used) == ('Korea, "South"', None, " a; b ")
    Path(tmp_path / "bad.csv").write_text(",".join(names) + "\n2021-01-01,X,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_staging_csv(spark, str(tmp_path / "bad.csv"), schema).collect()


@pytest.mark.parametrize("keys", [["A", "A"], ["A", None]])
def test_dimension_keys_must_be_present_and_unique(spark, keys):
    with pytest.raises(KeyViolation):
        check_unique_key(spark.createDataFrame([(k,) for k in keys], "country string"), "country")


def test_forecast_series_carries_provinces_forward(make_cases):
    raw = make_cases([{"date": "2021-01-01", "province_state": "P", "confirmed": "10"},
                      {"date": "2021-01-02", "province_state": "Q", "confirmed": "5"},
                      {"date": "2021-01-03", "province_state": "P", "confirmed": "12"},
                      {"country": "N", "date": "2021-01-01", "confirmed": "100"},
                      {"country": "N", "date": "2021-01-02", "province_state": "P", "confirmed": "1"}])
    assert [r[::2] for r in _rows(forecast.confirmed_series(clean_cases(raw)))] == [("N", 100), ("X", 10), ("X", 15), ("X", 17)]


def test_series_breaks(make_cases):
    raw = make_cases([{"date": f"2021-01-0{i}", "confirmed": c, "new_cases": n}
                      for i, c, n in [(1, "10", "3"), (2, "12", "2"), (3, "11", "-1"), (4, "15", "1")]])
    found = [(r.report_date.day, r.change, r.fell, r.mismatch) for r in surveillance.series_breaks(clean_cases(raw)).collect()]
    assert sorted(found) == [(3, -1, True, False), (4, 4, False, True)]


def test_unmatched_countries_name_the_likely_one(make_cases, make_vax, make_countries):
    found = surveillance.unmatched_countries(
        clean_cases(make_cases([{"country": "NEW  land", "new_cases": "4"}, {"country": "New Land"}])),
        clean_vaccinations(make_vax([{"country": "Nowhere"}])), make_countries([("New Land", "Asia", "High", 1, 1.0)]))
    assert _rows(found) == [("NEW  land", 1, 0, 4, "New Land"), ("Nowhere", 0, 1, 0, None)]


def test_drill_down_levels_add_up(make_cases, make_countries):
    raw = make_cases([{"country": "A", "date": "2021-01-05", "new_cases": "5"},
                      {"country": "A", "date": "2021-01-05", "province_state": "P", "new_cases": "3"},
                      {"country": "B", "date": "2021-02-05", "province_state": "P", "new_cases": "2"}])
    found = dashboard.drill_down_summary(clean_cases(raw), make_countries([("A", "Asia", "High", 1, 1.0)])).collect()
    got = {(r.place_level, r.continent, r.country, r.province_state, r.period_level, r.period_start): r.new_cases for r in found}
    assert got["world", None, None, None, "all", None] == 7
    assert got["continent", "Asia", None, None, "year", dt.date(2021, 1, 1)] == 5
    assert got["country", "Unknown", "B", None, "month", dt.date(2021, 2, 1)] == 2
    assert got["province", "Asia", "A", "P", "all", None] == 3 and len(found) == len(got)


def test_reduced_rows_give_the_same_levels(make_cases, make_vax, make_countries):
    cases = clean_cases(make_cases([
        {"country": c, "province_state": p, "date": d, "new_cases": n, "new_deaths": "1", "continent": k}
        for c, p, d, n, k in [
            ("A", None, "2021-01-01", "5", "Asia"), ("A", " ", "2021-01-01", "7", "Asia"), ("A", "P", "2021-01-01", "90", "Asia"),
            ("A", "P", "2021-02-01", "90", "Asia"), ("A", "All", "2021-02-03", "junk", "Asia"), ("A", "All", "2021-02-03", "8", "Europe"),
            ("B", "P", "2021-01-01", "3", "Asia"), ("B", "Q", "2021-01-20", "4", "Asia"), ("B", "Q", "2021-01-21", "junk", "Asia"),
            (None, "P", "2021-01-01", "6", "Asia"), ("C", None, "2021-01-01", "9", None)]]))
    vax = clean_vaccinations(make_vax([{"country": c, "date": "2021-01-10", "people_fully_vaccinated": "40"} for c in "AB"]))
    countries = make_countries([("A", "Asia", "High", 100, 1.0), ("B", "Asia", "Low", 100, 1.0)])
    levels = _rows(dashboard.fatality_by_vaccination_level(cases, vax, countries))
    assert len(levels) == 4 and _rows(dashboard.fatality_by_vaccination_level(dashboard.daily_levels(cases), vax, countries)) == levels
    summary = _rows(dashboard.drill_down_summary(cases, countries))
    assert summary and _rows(dashboard.drill_down_summary(dashboard.monthly_places(cases), countries)) == summary
