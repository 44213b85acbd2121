"""Joins each row to the latest earlier rows of the other side, without a range join.

Dates are matched first, on their own: both sides are reduced to their distinct
keys and times, and a running maximum over each key's times gives every left time
the latest right one. Each period has its own window, so a key's history never
gathers in one task, and passes its last time on to later periods. Equality joins then
bring the rows back, which Spark can split for keys that hold many of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_year(time: Column) -> Column:
    return F.date_trunc("year", time)


def latest_times(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str, matched: str,
                 period: Callable[[Column], Column] = by_year) -> DataFrame:
    """``(*by, left_time, matched)``: for each key and time on the left, the right side's latest time up to it.

    ``period`` cuts the time line into pieces that keep its order. Null keys and times, and those without a
    match, are left out.
    """
    def times(rows: DataFrame, time: str, known: Column) -> DataFrame:
        return rows.select(*by, F.col(time).alias("_time"), known.alias("_known")).dropna(subset=[*by, "_time"])

    none = F.lit(None).cast(right.schema[right_time].dataType)
    points = times(left, left_time, none).unionByName(times(right, right_time, F.col(right_time))).groupBy(*by, "_time").agg(
        F.max("_known").alias("_known")).withColumn("_period", period(F.col("_time")))
    before = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(*by, "_period").agg(F.max("_known").alias("_last")).select(
        *by, "_period", F.max("_last").over(before).alias("_carried"))
    so_far = F.max("_known").over(Window.partitionBy(*by, "_period").orderBy("_time"))
    found = points.withColumn("_within", so_far).join(carried, [*by, "_period"])
    return found.select(*by, F.col("_time").alias(left_time), F.coalesce("_within", "_carried").alias(matched)).where(
        F.col(matched).isNotNull())


def as_of_join(left: DataFrame, right: DataFrame, by: str | Sequence[str], left_time: str, right_time: str,
               period: Callable[[Column], Column] = by_year) -> DataFrame:
    """Every left row beside the right rows of its key with the latest ``right_time`` not after ``left_time``.

    Several right rows at that time give one row each; left rows without a match stay once, with nulls.
    Other column names must differ between the sides.
    """
    by = [by] if isinstance(by, str) else list(by)
    times = latest_times(left, right, by, left_time, right_time, "_matched", period)
    return (left.join(times, [*by, left_time], "left")
            .join(right.withColumnRenamed(right_time, "_matched"), [*by, "_matched"], "left")
            .select(*left.columns, F.col("_matched").alias(right_time), *[c for c in right.columns if c not in (*by, right_time)]))
