"""Finds the waves of an epidemic in monthly series of new cases.

A month is a wave's peak if no month around it is higher until new cases have
fallen to half of it. A place has one value per month, so its series is one short
array, and array functions find the peaks without moving rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["place_level", "continent", "region", "country", "province_state"]

_INDEXES = "sequence(0, size(cases) - 1)"
# A drop to half lies before the last month as high or higher, and before the next higher one, where there are such months.
# Most months are ruled out by their neighbours, before the longer search.
_PEAKS = f"""filter({_INDEXES}, i -> cases[i] > 0
    and coalesce(get(cases, i - 1) < cases[i], true) and coalesce(get(cases, i + 1) <= cases[i], true)
    and coalesce(2 * array_min(slice(cases, array_max(filter({_INDEXES}, j -> j < i and cases[j] >= cases[i])) + 2,
                 i - 1 - array_max(filter({_INDEXES}, j -> j < i and cases[j] >= cases[i])))) <= cases[i],
                 not exists({_INDEXES}, j -> j < i and cases[j] >= cases[i]))
    and coalesce(2 * array_min(slice(cases, i + 2,
                 array_min(filter({_INDEXES}, j -> j > i and cases[j] > cases[i])) - i - 1)) <= cases[i],
                 not exists({_INDEXES}, j -> j > i and cases[j] > cases[i])))"""
# The lowest month between two peaks, the first of equals, starts the later wave.
_STARTS = """transform(peaks, (peak, w) -> if(w = 0, 0,
    peaks[w - 1] + cast(array_position(slice(cases, peaks[w - 1] + 2, peak - peaks[w - 1] - 1),
                                       array_min(slice(cases, peaks[w - 1] + 2, peak - peaks[w - 1] - 1))) as int)))"""
_WAVES = """transform(peaks, (peak, w) -> named_struct(
    'wave', w + 1, 'start_month', months[starts[w]], 'peak_month', months[peak],
    'end_month', months[coalesce(get(starts, w + 1), size(months)) - 1], 'peak_new_cases', cases[peak],
    'new_cases', aggregate(slice(cases, starts[w] + 1, coalesce(get(starts, w + 1), size(months)) - starts[w]), 0L, (a, b) -> a + b)))"""


def epidemic_waves(summary: DataFrame) -> DataFrame:
    """Waves of every place in a drill-down summary: first, peak and last month, and new cases at the peak and in all.

    Months without a figure are skipped. Each month of a place with waves lies in exactly one.
    """
    months = summary.where("period_level = 'month' and new_cases is not null")
    series = months.groupBy(*PLACE).agg(F.array_sort(F.collect_list(F.struct("period_start", "new_cases"))).alias("series"))
    return (series.select(*PLACE, F.col("series.period_start").alias("months"), F.col("series.new_cases").alias("cases"))
            .withColumn("peaks", F.expr(_PEAKS)).withColumn("starts", F.expr(_STARTS))
            .select(*PLACE, F.inline(F.expr(_WAVES))))
