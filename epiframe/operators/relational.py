"""Reusable relational operators over DataFrames, taking column names.

Each operator is a thin, declarative composition of DataFrame calls so that
Catalyst can push filters and prune columns through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import _col

NATIONAL = "All"


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [_col(c) for c in cols]


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# -- projections and filters -------------------------------------------------

def national_rows(df: DataFrame, col: str = "province_state", include_null: bool = False) -> DataFrame:
    """Rows of a national series: province ``'All'`` (or NULL when asked)."""
    c = F.col(col)
    cond = c == NATIONAL
    if include_null:
        cond = cond | c.isNull()
    return df.filter(cond)


_OPS = {"<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__", "==": "__eq__", "!=": "__ne__"}


# -- joins -------------------------------------------------------------------

def join_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str] = "country",
                   how: str = "inner") -> DataFrame:
    """Equi-join facts to a dimension; unmatched facts vanish for an inner join.

    No broadcast hint is forced: the dimension grows with the data, so Spark
    broadcasts it only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
    real size at run time) and otherwise falls back to a sort-merge join.
    """
    return fact.join(dim, on=_names(key), how=how)


def latest_per_key(df: DataFrame, keys, date: str) -> DataFrame:
    """Every row on each key's latest date; NULL keys and dates never match.

    The latest date is a partial aggregate (combined before the shuffle), then
    an equi-join on (keys, date) brings back all rows of that date, so a key
    with very many rows is never sorted inside one task.
    """
    keys = _names(keys)
    latest = (df.filter(F.col(date).isNotNull())
              .groupBy(*keys).agg(F.max(date).alias(date)))
    return df.join(latest, on=keys + [date], how="inner")


def left_join_default(left: DataFrame, right: DataFrame, key, defaults: Mapping[str, object]) -> DataFrame:
    """Left join; the listed right-side columns take a default on unmatched rows.

    A NULL that a matched row brings along stays NULL.
    """
    joined = left.join(right.withColumn("_matched", F.lit(True)), on=_names(key), how="left")
    return joined.withColumns({c: F.when(F.col("_matched"), F.col(c)).otherwise(F.lit(v).cast(joined.schema[c].dataType))
                               for c, v in defaults.items()}).drop("_matched")


# -- aggregations ------------------------------------------------------------

def groups_having(df: DataFrame, keys, min_count: int = 2, alias: str = "n") -> DataFrame:
    """Groups with at least ``min_count`` rows, with their size."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias)).filter(F.col(alias) >= min_count)


def max_then_sum(df: DataFrame, inner_keys, outer_keys, cols, flows=()) -> DataFrame:
    """Maximum of each stock per inner key, then sums across the inner keys.

    Flows are summed at both levels. Both steps are partial aggregates.
    """
    inner = df.groupBy(*_cols(inner_keys)).agg(
        *[F.max(c).alias(c) for c in _names(cols)], *[F.sum(c).alias(c) for c in _names(flows)])
    return inner.groupBy(*_cols(outer_keys)).agg(
        *[F.sum(c).alias(c) for c in list(_names(flows)) + list(_names(cols))])


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sample Pearson correlation over rows where both sides are known.

    One row ``n, correlation``; correlation is NULL when n < 2 or a side is
    constant.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
              .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.when((F.count(F.lit(1)) >= 2) & (F.stddev_samp("x") > 0) & (F.stddev_samp("y") > 0),
               F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")))
         .alias("correlation"))


# -- windows -----------------------------------------------------------------

def dedupe_keep_best(df: DataFrame, keys, order_by: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys group together), the first in ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies of one key collapse map-side.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_ranks_per_group(df: DataFrame, keys, metric: str, n: int = 3, rank_col: str = "rank") -> DataFrame:
    """Ranks with gaps within each group and keeps rank <= n (ties may add rows)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("long")).filter(F.col(rank_col) <= n)


def running_total(df: DataFrame, order: str, cols: Mapping[str, str]) -> DataFrame:
    """Cumulative sums over an already reduced series (one row per ``order``).

    ``cols`` maps output name to source column. The window is unpartitioned, so
    the input must be bounded, such as one row per date.
    """
    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(src).over(w) for out, src in cols.items()})


# -- sorts, limits and set operations ----------------------------------------

def union_labelled(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """``UNION ALL`` of the frames, each tagged with its label."""
    out = None
    for label, frame in frames.items():
        tagged = frame.select(F.lit(label).alias(label_col), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out
