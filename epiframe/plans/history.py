"""Every version of the clean case rows, with the days on which it was current.

Reports are revised for months. With the versions stored, the clean table of any past
day is a filter (``current_on``), and it can be told what a decision was based on.

A raw row counts from its arrival until a better one for the same place and date
replaces it. Only such changes are followed: the table is never cleaned once per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import is_iso_date, utc_day
from ..operators import dedupe_keep_best
from .cleaning import RAW_KEY, pack_ties, packed_order, typed_case_rows, typed_key, unpack_ties

_COUNTS = [c for c in schemas.COUNT_COLUMNS if c != "population"]
_ALWAYS = dt.date(1970, 1, 1)  # arrival of rows that lack one


def kept_periods(cases_raw: DataFrame) -> DataFrame:
    """Typed raw rows that cleaning would have kept on some day, from ``since`` up to the day before ``until`` (NULL: still).

    Of each day's arrivals for a raw key only the best is compared with those of other days. Rows are shuffled
    by typed date and place, so that all spellings of a place stay together for the steps that follow.
    """
    shared = list(typed_key().values())
    order = packed_order("ingested_at")
    dated = cases_raw.where(is_iso_date("date")).withColumn("since", F.coalesce(utc_day("ingested_at"), F.lit(_ALWAYS)))
    arrived = pack_ties(dated, "ingested_at", "since").repartition(*shared)
    best = dedupe_keep_best(arrived, [*RAW_KEY, *shared, "since"], order)
    place = Window.partitionBy(*RAW_KEY, *shared)
    ranked = best.withColumn("rank", F.row_number().over(place.orderBy(*order))).drop("ingested_at")
    leading = ranked.withColumn("leader", F.min("rank").over(place.orderBy("since"))).where("rank = leader")
    periods = leading.withColumn("until", F.lead("since").over(place.orderBy("since")))
    return typed_case_rows(unpack_ties(periods), keep=["since", "until"])


def case_version_history(cases_raw: DataFrame) -> DataFrame:
    """One row per clean key and unbroken run of days with the same counts and population.

    ``valid_to`` is NULL for rows that are still current. A key that leaves the table, as when its
    continent is corrected, ends its run and starts a new one if it returns. Rows without an arrival time
    count as known since 1970.
    """
    key = schemas.CLEAN_CASE_KEY
    same_key = Window.partitionBy(*key)
    # A clean key can join several raw spellings; its sums may change whenever one of them does.
    changes = F.array_sort(F.array_union(F.collect_set("since").over(same_key), F.collect_set("until").over(same_key)))
    periods = kept_periods(cases_raw).withColumn("changes", changes)
    steps = F.transform("changes", lambda day, i: F.struct(day.alias("day"), F.get("changes", i + 1).alias("next_day")))
    within = F.filter(steps, lambda s: (s.day >= F.col("since")) & F.coalesce(s.day < F.col("until"), F.lit(True)))
    states = periods.select(*key, *schemas.COUNT_COLUMNS, F.inline(within)).groupBy(*key, "day", "next_day").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.max("population").alias("population"))

    in_time = same_key.orderBy("day")
    values = F.struct(*schemas.COUNT_COLUMNS)
    goes_on = (F.lag("next_day").over(in_time) == F.col("day")) & values.eqNullSafe(F.lag(values).over(in_time))
    runs = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy(*key, "run", *schemas.COUNT_COLUMNS).agg(
        F.min("day").alias("valid_from"), F.date_sub(F.max_by("next_day", "day"), 1).alias("valid_to")).drop("run")


def current_on(day: dt.date | Column) -> Column:
    """Condition for the versions that made up the clean table at the end of a UTC day."""
    return (F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") >= day, F.lit(True))
