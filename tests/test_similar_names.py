"""Similar names against all pairs, on names made up for the test and on the feeds."""

import re
import unicodedata
from itertools import combinations

from conftest import data_dir
from epiframe import entrypoints as jobs
from epiframe.plans.cleaning import clean_cases, clean_vaccinations
from epiframe.plans.names import close_names, place_names, reported_dates, similar_place_names


def form(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", plain).strip()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(names):
    found = set()
    for (la, ca, x), (lb, cb, y) in combinations(sorted(names, key=lambda n: (n[0], n[1] or "", n[2].encode())), 2):
        if (la, ca) == (lb, cb) and abs(len(form(x)) - len(form(y))) <= 2:
            n = edits(form(x), form(y))
            if n <= 2 and 2 * n < min(len(form(x)), len(form(y))):
                found.add((la, ca, x, y, n))
    return found


def test_all_close_pairs_are_found(spark):
    words = ["Vendal", "vendál", " Vendal ", "Vendla", "Vandel", "Endal", "Vendalia", "Vend al", "VENDAL", "Vendalx y", "ab", "AB", "a", "á", "b", "abc",
             "abd", "abcde", "abxye", "aabcde", "é", "  ", "Long " + "x" * 120, "long " + "x" * 118, "Lonk " + "x" * 119, "日本国", "日本州", "Vendal"]
    names = {("country", None, w) for w in words} | {("province", c, w) for c in ("A", "B") for w in words[::2]}
    got = close_names(spark.createDataFrame(sorted(names, key=str), "level string, country string, name string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(names)


def test_names_of_the_feeds(spark):
    tables = data_dir("odd")
    cases = jobs.clean_cases(spark, tables)
    dates = {}
    for r in cases.select("country", "province_state", "report_date").distinct().collect():
        dates.setdefault(("country", None, r.country), set()).add(r.report_date)
        if r.province_state != "All" and r.country is not None:
            dates.setdefault(("province", r.country, r.province_state), set()).add(r.report_date)
    names = set(dates) | {("country", None, r.country) for t in (jobs.clean_vaccinations, jobs.load_country_reference)
                          for r in t(spark, tables).select("country").distinct().collect()}
    want = {(*p, len(dates.get((p[0], p[1], p[2]), set()) & dates.get((p[0], p[1], p[3]), set())))
            for p in expected({n for n in names if n[2]})}
    assert {tuple(r) for r in jobs.similar_place_names(spark, tables).collect()} == want and want


def test_shared_dates_of_odd_rows(spark, make_cases, make_vax, make_countries):
    """A date counts once however many provinces and continents report it; names without case reports share none. All names are made up."""
    day = "2021-01-0{}".format
    cases = clean_cases(make_cases([
        *[{"country": "Vendalia", "province_state": p, "date": day(n), "continent": c} for n in (1, 2, 3) for p, c in (("Norland", "Asia"), (" Norland", None), ("Sorrel", "Asia"))],
        *[{"country": "Vendalia", "province_state": "Norlund", "date": day(n)} for n in (3, 3, 4)],
        *[{"country": "Vendelia", "date": day(n)} for n in (2, 3, 5)], {"country": "Vendelia", "date": "3/1/2021"},
        *[{"country": None, "province_state": p} for p in ("Norland", "Norlund")], {"country": "", "province_state": " "}]))
    places = reported_dates(cases)
    names = place_names(places, clean_vaccinations(make_vax([{"country": "Vendaria"}, {"country": None}])), make_countries([("Vendelia", "Asia", "High", 1, 50.0)]))
    got = {tuple(r) for r in similar_place_names(names, places).collect()}
    assert got == {("country", None, "Vendalia", "Vendelia", 1, 2), ("country", None, "Vendalia", "Vendaria", 1, 0),
                   ("country", None, "Vendaria", "Vendelia", 2, 0), ("province", "Vendalia", "Norland", "Norlund", 1, 1)}
