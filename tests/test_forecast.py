"""Case forecasts checked against a brute-force least-squares fit and held-out days."""

import datetime as dt

import numpy as np

from epiframe.plans.cleaning import clean_cases
from epiframe.plans.forecast import case_forecast, forecast_backtest, trained_case_forecast, training_points

START = dt.date(2021, 3, 1)


def _day(i: int) -> str:
    return (START + dt.timedelta(days=i)).isoformat()


def _series():
    """Made-up daily cumulative counts: a noisy national line, a province-only
    country, a shrinking (revised-down) series and a single-report country."""
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    a = [int(1000 + 37 * i + rng.integers(-20, 20)) for i in range(40)]
    truth["A"] = a
    rows += [{"country": "A", "date": _day(i), "confirmed": str(v)} for i, v in enumerate(a)]
    # Country B reports only provinces; its daily figure is their sum, and day 5 is missing.
    b = {}
    for i in range(30):
        if i == 5:
            continue
        p, q = 100 + 3 * i, 50 + 2 * i
        rows += [{"country": "B", "province_state": "P", "date": _day(i), "confirmed": str(p)},
                 {"country": "B", "province_state": "Q", "date": _day(i), "confirmed": str(q)}]
        b[i] = p + q
    truth["B"] = b
    c = [500 - 4 * i for i in range(20)]
    truth["C"] = c
    rows += [{"country": "C", "date": _day(i), "confirmed": str(v)} for i, v in enumerate(c)]
    rows.append({"country": "D", "date": _day(3), "confirmed": "42"})
    return rows, truth


def _brute(points: dict[int, int], window: int):
    last_day = max(points)
    xs = [d - last_day for d in sorted(points) if last_day - d <= window]
    ys = [points[d + last_day] for d in xs]
    slope = float(np.polyfit(xs, ys, 1)[0]) if len(xs) >= 2 else 0.0
    return last_day, points[last_day], len(xs), max(slope, 0.0)


def test_forecast_matches_brute_force_fit(make_cases):
    rows, truth = _series()
    got = {(r.country, r.horizon_days): r for r in case_forecast(clean_cases(make_cases(rows))).collect()}
    series = {"A": dict(enumerate(truth["A"])), "B": truth["B"], "C": dict(enumerate(truth["C"])), "D": {3: 42}}
    assert {k[0] for k in got} == set(series)
    for country, points in series.items():
        last_day, last_value, n, slope = _brute(points, 28)
        for h in (7, 14, 28):
            r = got[(country, h)]
            assert r.last_report_date == START + dt.timedelta(days=last_day)
            assert r.last_confirmed == last_value
            assert r.fit_points == n
            assert abs(r.daily_trend - slope) < 1e-6
            assert r.forecast_date == START + dt.timedelta(days=last_day + h)
            assert r.forecast_confirmed == last_value + round(slope * h)
            assert r.forecast_confirmed >= last_value


def test_forecast_of_exact_line_hits_held_out_day(make_cases):
    line = [200 + 15 * i for i in range(50)]
    rows = [{"country": "E", "date": _day(i), "confirmed": str(v)} for i, v in enumerate(line[:43])]
    r = [x for x in case_forecast(clean_cases(make_cases(rows)), horizons=(7,)).collect()][0]
    assert r.forecast_date == START + dt.timedelta(days=49)
    assert r.forecast_confirmed == line[49]


def test_backtest_matches_forecasts_of_cut_series(make_cases):
    rows, truth = _series()
    got = {(r.country, r.horizon_days): r for r in forecast_backtest(clean_cases(make_cases(rows))).collect()}
    want = {}
    for country, points in {"A": dict(enumerate(truth["A"])), "B": truth["B"], "C": dict(enumerate(truth["C"]))}.items():
        for origin in points:
            _, last, n, slope = _brute({d: v for d, v in points.items() if d <= origin}, 28)
            for h in (7, 14, 28):
                if n > 1 and origin + h in points:
                    actual = points[origin + h]
                    want.setdefault((country, h), []).append((abs(last + round(slope * h) - actual), abs(last - actual)))
    assert got.keys() == want.keys()
    for key, misses in want.items():
        assert got[key].forecasts == len(misses)
        # The brute-force fit may round a projection that ends in one half the other way.
        assert abs(got[key].mean_abs_error - np.mean([m for m, _ in misses])) <= 0.2
        assert got[key].no_change_error == np.mean([m for _, m in misses])


def test_trained_forecast_matches_brute_force_least_squares(make_cases):
    """Made-up countries that grow steadily, with a wrong total now and then, which misleads a straight line."""
    rng = np.random.default_rng(11)
    series = {c: {i: int((1000 + (40 + 10 * k) * i) * rng.choice([1, 3], p=[0.93, 0.07])) for i in range(160) if rng.random() > 0.1}
              for k, c in enumerate("ABC")} | {"D": {3: 42}}
    rows = [{"country": c, "date": _day(i), "confirmed": str(v)} for c, s in series.items() for i, v in s.items()]
    points = training_points(clean_cases(make_cases(rows))).cache()
    got = {(r.country, r.horizon_days): r for r in trained_case_forecast(points, test_days=60).collect()}
    assert len(got) == 12
    split = max(max(s) for s in series.values()) - 60

    def level(s, first, last):
        return np.median([v for d, v in s.items() if first <= d <= last] or [np.nan])

    def features(s, day):
        growth = level(s, day - 28, day) - level(s, day - 55, day - 28)
        return level(s, day - 13, day) - s[day], 0.0 if np.isnan(growth) else growth

    for h in (7, 14, 28):
        known = [(*features(s, d), s[d + h] - s[d]) for s in series.values() for d in s if d + h in s and d + h <= split]
        *x, change = np.array(known).T
        weights = np.linalg.lstsq(np.array(x).T, change, rcond=None)[0]
        for c, s in series.items():
            r, last = got[c, h], max(s)
            expected = {d: max(0, s[d] + weights @ features(s, d)) for d in s}
            assert r.last_date == START + dt.timedelta(days=last) and abs(r.forecast_confirmed - expected[last]) < 1e-3
            misses = [abs(expected[d] - s[d + h]) for d in s if d > split and d + h in s]
            assert r.tests == len(misses)
            assert r.model_error is None if not misses else abs(r.model_error - np.mean(misses)) < 1e-3
    assert sum(r.tests * r.model_error for r in got.values() if r.tests) < sum(r.tests * r.line_error for r in got.values() if r.tests)


def test_trained_forecast_of_flat_series_and_of_none(make_cases):
    """Series that determine no weights keep their level."""
    flat = clean_cases(make_cases([{"country": "F", "date": _day(i), "confirmed": "70"} for i in range(300)]))
    found = trained_case_forecast(training_points(flat)).collect()
    assert [(r.forecast_confirmed, r.model_error, r.line_error) for r in found] == [(70.0, 0.0, 0.0)] * 3
    assert trained_case_forecast(training_points(flat.where("false"))).count() == 0
