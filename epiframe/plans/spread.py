"""Typical and extreme fatality rates for any date range, from small summaries stored per day.

A day's summary holds a quantile sketch of its rates and a distinct-count sketch
of its places. Sketches merge without loss of their error bounds, so a question about years of reports
reads a few hundred rows and never the reports themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILE_SIZE = 1600  # ranks are off by about 0.2% at most
PLACES_SIZE = 14  # 2 ** 14 registers: the number of places is off by under 1% as a rule


def daily_fatality(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """One summary per income group and report date, to be stored: number of rows and sketches of rates and places."""
    groups = countries.select("country", F.coalesce("income_group", F.lit("Unknown")).alias("income_group"))
    rated = cases.where("country is not null and case_fatality_rate is not null").join(groups, "country", "left")
    # Lengths keep a pair of names apart from any other pair with the same letters.
    place = F.concat_ws(":", F.length("country"), "country", "province_state")
    return rated.groupBy(F.coalesce("income_group", F.lit("Unknown")).alias("income_group"), "report_date").agg(
        F.count("*").alias("case_rows"), F.kll_sketch_agg_double(F.col("case_fatality_rate").cast("double"), QUANTILE_SIZE).alias("rates"),
        F.hll_sketch_agg(place, PLACES_SIZE).alias("places"))


def fatality_spread(daily: DataFrame, *periods: str | Column) -> DataFrame:
    """Median and 90th percentile of the fatality rate, rows and places per income group and given period columns.

    ``daily`` are stored summaries, filtered to any range of days.
    """
    merged = daily.groupBy("income_group", *periods).agg(
        F.sum("case_rows").alias("case_rows"), F.kll_merge_agg_double("rates", QUANTILE_SIZE).alias("rates"),
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))
    quantiles = [F.kll_sketch_get_quantile_double("rates", F.lit(q)).alias(name) for name, q in (("median_cfr", 0.5), ("p90_cfr", 0.9))]
    return merged.select(*[c for c in merged.columns if c not in ("rates", "places")], *quantiles, "places")


def fatality_spread_by_period(daily: DataFrame) -> DataFrame:
    """The spread over all time and in each year and month."""
    starts = {"all": F.lit(None).cast("date"), "year": F.trunc("report_date", "year"), "month": F.trunc("report_date", "month")}
    periods = F.inline(F.array(*[F.struct(F.lit(level).alias("period_level"), start.alias("period_start")) for level, start in starts.items()]))
    found = fatality_spread(daily.select("*", periods), "period_level", "period_start")
    return found.select("income_group", "period_level", "period_start", "case_rows", "median_cfr", "p90_cfr", "places")
