"""Waves against a direct reading of their definition, on random and real series."""

import datetime as dt
import random
from collections import defaultdict

from conftest import data_dir
from epiframe import entrypoints as jobs
from epiframe.plans.waves import PLACE, epidemic_waves


def waves(series):
    """(start, peak, end, peak cases, all cases) of each wave of [(month, cases)]."""
    def falls(peak, others, stops):
        low = None
        for _, n in others:
            if stops(n):
                return low is not None and 2 * low <= peak
            low = n if low is None else min(low, n)
        return True

    peaks = [i for i, (_, n) in enumerate(series)
             if n > 0 and falls(n, series[:i][::-1], lambda m: m >= n) and falls(n, series[i + 1:], lambda m: m > n)]
    starts = [0] + [min(range(a + 1, b), key=lambda i: (series[i][1], i)) for a, b in zip(peaks, peaks[1:])]
    ends = [s - 1 for s in starts[1:]] + [len(series) - 1]
    return [(series[s][0], series[p][0], series[e][0], series[p][1], sum(n for _, n in series[s:e + 1]))
            for s, p, e in zip(starts, peaks, ends)]


def check(summary):
    series, found = defaultdict(list), defaultdict(list)
    for r in summary.where("period_level = 'month' and new_cases is not null").orderBy("period_start").collect():
        series[tuple(r[c] for c in PLACE)].append((r.period_start, r.new_cases))
    for r in epidemic_waves(summary).orderBy("wave").collect():
        found[tuple(r[c] for c in PLACE)].append(tuple(r)[len(PLACE):])
    assert dict(found) == {place: [(i + 1, *w) for i, w in enumerate(waves(s))] for place, s in series.items() if waves(s)}
    return found


def test_random_series(spark):
    rng = random.Random(2)
    rows = []
    for place in range(150):
        for month in sorted(rng.sample(range(30), rng.randrange(1, 14))):
            start = dt.date(2020 + month // 12, month % 12 + 1, 1)
            rows.append(("country", "A", "R", f"c{place}", None, "month", start, rng.choice([None, -1, 0, 1, 2, 3, 4, 6, 9]), 0))
    summary = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PLACE) + ", period_level string, period_start date, new_cases long, new_deaths long")
    assert max(map(len, check(summary).values())) > 2
    assert epidemic_waves(summary.where("false")).count() == 0


def test_all_places_of_the_feed(spark):
    assert check(jobs.drill_down_summary(spark, data_dir("sf0.01")).cache())
