"""Weekly trend and reporting gaps on small feeds built by the tests."""

import datetime as dt

from epiframe.plans.cleaning import clean_cases
from epiframe.plans.surveillance import reporting_gaps, weekly_trend


def test_weekly_trend_counts_national_rows_once(make_cases):
    # 2021-01-04 is a Monday; 2021-01-10 is the Sunday of the same week.
    raw = make_cases([
        {"country": "A", "date": "2021-01-04", "new_cases": "5"},
        {"country": "A", "date": "2021-01-04", "province_state": "P", "new_cases": "3"},
        {"country": "B", "date": "2021-01-10", "province_state": "P", "new_cases": "2"},
        {"country": "B", "date": "2021-01-10", "province_state": "Q", "new_cases": "4"},
        {"country": "B", "date": "2021-01-11", "new_cases": "7", "new_deaths": "1"},
        {"country": "D", "date": "2021-01-10", "province_state": "P", "new_cases": "2"},
        {"country": "D", "date": "2021-01-10", "province_state": "Q", "new_cases": "4"},
        {"country": "C", "date": "2021-01-05", "continent": "Europe", "new_cases": ""},
    ])
    # B's national figure covers what its provinces sent before; D only has provinces.
    rows = [tuple(r) for r in weekly_trend(clean_cases(raw)).collect()]
    assert rows == [
        ("Asia", dt.date(2021, 1, 4), 2, 11, 0),
        ("Asia", dt.date(2021, 1, 11), 1, 7, 1),
        ("Europe", dt.date(2021, 1, 4), 1, 0, 0),
    ]


def test_reporting_gaps_between_reports_only(make_cases):
    raw = make_cases([
        {"country": "A", "date": "2021-01-01"},
        {"country": "A", "date": "2021-01-02"},
        {"country": "A", "date": "2021-01-06", "province_state": "P"},
        {"country": "A", "date": "2021-01-08"},
        {"country": "A", "date": "2021-01-08"},
        {"country": "B", "date": "2021-02-01"},
        {"country": "C", "date": "2021-03-01"},
        {"country": "C", "date": "2021-03-31"},
        {"country": "C", "date": "not a date"},
    ])
    got = [tuple(r) for r in reporting_gaps(clean_cases(raw)).collect()]
    assert got == [
        ("A", dt.date(2021, 1, 3), dt.date(2021, 1, 5), 3),
        ("A", dt.date(2021, 1, 7), dt.date(2021, 1, 7), 1),
        ("C", dt.date(2021, 3, 2), dt.date(2021, 3, 30), 29),
    ]
    longer = [tuple(r) for r in reporting_gaps(clean_cases(raw), min_missing_days=3).collect()]
    assert [r[0] for r in longer] == ["A", "C"]
