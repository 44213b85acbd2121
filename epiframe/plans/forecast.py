"""Per-country case forecasts from the reported series.

For each country, a least-squares line is fitted to its cumulative confirmed
cases over the trailing window before its last report (``regr_slope`` is an
ordinary grouped aggregate, combined per task before the shuffle), and
projected from the last reported value to the requested horizons. A country's
series is its national one if it has any national row; otherwise each province
keeps its last value until its next report, and the provinces are summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators import NATIONAL
from .current import one_level

WINDOW_DAYS = 28
HORIZONS = (7, 14, 28)
TEST_DAYS = 180  # the latest days, which the trained model doesn't learn from
FORECAST_COLUMNS = ["country", "last_report_date", "last_confirmed", "fit_points", "daily_trend",
                    "horizon_days", "forecast_date", "forecast_confirmed"]


def confirmed_series(cases: DataFrame) -> DataFrame:
    """``(country, report_date, confirmed)``: one cumulative series per country, without jumps between levels.

    Changes since each place's last report are summed per date and accumulated,
    which equals the sum of all places' last values. Windows hold one row per date.
    """
    places = (one_level(cases).filter(F.col("confirmed").isNotNull())
              .withColumn("place", F.when(F.col("province_state") == "", NATIONAL).otherwise(F.col("province_state")))
              .groupBy("country", "place", "report_date").agg(F.max("confirmed").alias("confirmed")))
    before = F.lag("confirmed", 1, 0).over(Window.partitionBy("country", "place").orderBy("report_date"))
    changes = places.withColumn("change", F.col("confirmed") - before).groupBy("country", "report_date").agg(
        F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("country").orderBy("report_date"))
    return changes.select("country", "report_date", so_far.alias("confirmed"))


def _trend(slope: str) -> Column:
    return F.greatest(F.coalesce(F.col(slope), F.lit(0.0)), F.lit(0.0))


def _projected(last: str, trend: str, days: str) -> Column:
    return F.col(last) + F.round(F.col(trend) * F.col(days)).cast("long")


def case_forecast(cases: DataFrame, window_days: int = WINDOW_DAYS, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Projected cumulative confirmed cases per country and horizon.

    The trend never goes below zero, so a projection never falls under the
    last reported value. Countries with fewer than two points in the window
    are projected flat.
    """
    days = confirmed_series(cases)
    last = days.groupBy("country").agg(
        F.max_by("confirmed", "report_date").alias("last_confirmed"),
        F.max("report_date").alias("last_report_date"))
    x = F.datediff("report_date", "last_report_date").cast("double")
    fit = (days.join(last, "country", "inner")
           .filter(F.datediff("last_report_date", "report_date") <= window_days)
           .groupBy("country", "last_report_date", "last_confirmed")
           .agg(F.count(F.lit(1)).alias("fit_points"),
                F.regr_slope(F.col("confirmed").cast("double"), x).alias("slope")))
    h = F.explode(F.array(*[F.lit(int(v)) for v in horizons])).alias("horizon_days")
    return (fit.select("*", _trend("slope").alias("daily_trend"), h)
            .select("country", "last_report_date", "last_confirmed", "fit_points", "daily_trend",
                    F.col("horizon_days").cast("long").alias("horizon_days"),
                    F.date_add("last_report_date", F.col("horizon_days")).alias("forecast_date"),
                    _projected("last_confirmed", "daily_trend", "horizon_days").alias("forecast_confirmed"))
            .orderBy(F.col("country").asc_nulls_last(), "horizon_days"))


def _by_day() -> WindowSpec:
    return Window.partitionBy("country").orderBy("day")


def forecast_origins(cases: DataFrame, window_days: int = WINDOW_DAYS, horizons: Sequence[int] = HORIZONS,
                     **features: Column) -> DataFrame:
    """Every point of every series with the trend up to it and, in ``later``, the value (or NULL) at each horizon.

    ``features`` are further columns, computed from the columns ``country``, ``day`` and ``confirmed``.
    """
    series = confirmed_series(cases).withColumn("day", F.unix_date("report_date"))
    trailing = _by_day().rangeBetween(-window_days, 0)
    later = [F.struct(F.lit(int(h)).alias("horizon_days"),
                      F.max("confirmed").over(_by_day().rangeBetween(int(h), int(h))).alias("value")) for h in horizons]
    slope = F.regr_slope(F.col("confirmed").cast("double"), F.col("day").cast("double")).over(trailing)
    return series.select(
        "country", "day", "confirmed", F.count(F.lit(1)).over(trailing).alias("fit_points"), slope.alias("slope"),
        F.array(*later).alias("later"), *[c.alias(name) for name, c in features.items()],
    ).withColumn("daily_trend", _trend("slope")).drop("slope")


def forecast_backtest(cases: DataFrame, window_days: int = WINDOW_DAYS,
                      horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """How far past forecasts would have missed, per country and horizon, against assuming no change.

    Every point of a series is forecast from as if the series ended there, and
    compared with the value exactly ``horizon_days`` later. Points with no other
    one in their window, or without a value on that day, are left out. All of it
    reads one window partition per country, which holds one row per date.
    """
    compared = (forecast_origins(cases, window_days, horizons).filter("fit_points > 1")
                .select("country", "confirmed", "daily_trend", F.inline("later")).filter("value is not null"))
    miss = F.abs(_projected("confirmed", "daily_trend", "horizon_days") - F.col("value"))
    return compared.groupBy("country", "horizon_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(miss).alias("mean_abs_error"),
        F.avg(F.abs(F.col("confirmed") - F.col("value"))).alias("no_change_error"))


def training_points(cases: DataFrame) -> DataFrame:
    """Forecast origins with what the trained model knows of each: ``reversion`` and ``growth``.

    Reported totals jump up and down, so levels are medians. ``reversion`` leads from the last value
    back to the level of the last two weeks; ``growth`` is the change of level over four weeks.
    """
    def level(first: int, last: int) -> Column:
        # median() takes no window frame; a frame holds one value per day at most.
        values = F.array_sort(F.collect_list("confirmed").over(_by_day().rangeBetween(first, last)))
        n = F.size(values)
        return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2

    return forecast_origins(cases, reversion=level(-13, 0) - F.col("confirmed"),
                            growth=F.coalesce(level(-28, 0) - level(-55, -28), F.lit(0.0)))


def _least_squares() -> tuple[Column, Column]:
    """Aggregates: the weights of ``reversion`` and ``growth`` that best explain ``change``.

    Where the points don't determine them, the level is taken as it is and grows on at its pace.
    """
    def total(a: str, b: str) -> Column:
        return F.sum(F.col(a) * F.col(b))

    rr, gg, rg = total("reversion", "reversion"), total("growth", "growth"), total("reversion", "growth")
    rc, gc = total("reversion", "change"), total("growth", "change")
    spread = rr * gg - rg * rg
    determined = spread > 1e-9 * rr * gg
    return (F.coalesce(F.when(determined, (rc * gg - gc * rg) / spread), F.lit(1.0)),
            F.coalesce(F.when(determined, (gc * rr - rc * rg) / spread), F.first("horizon_days") / 28))


def trained_case_forecast(points: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecasts by one model for all countries, and its mean error beside that of the straight line.

    ``points`` are stored ``training_points``, which are read three times. The model has two weights per horizon,
    fitted by least squares to values up to ``test_days`` before the last date of any series.
    Both forecasts are tested from every later point with another one in its window and a value at the horizon.
    """
    split = points.agg(F.max("day") - test_days).scalar()
    ahead = points.select("country", "day", "confirmed", "fit_points", "daily_trend", "reversion", "growth", F.inline("later"))
    known = ahead.filter(F.col("value").isNotNull() & (F.col("day") + F.col("horizon_days") <= split))
    reversion, growth = _least_squares()
    weights = known.withColumn("change", (F.col("value") - F.col("confirmed")).cast("double")).groupBy("horizon_days").agg(
        reversion.alias("w_reversion"), growth.alias("w_growth"))

    expected = (F.col("confirmed") + F.coalesce("w_reversion", F.lit(1.0)) * F.col("reversion")
                + F.coalesce("w_growth", F.col("horizon_days") / 28) * F.col("growth"))
    forecasts = ahead.join(weights, "horizon_days", "left").withColumn("expected", F.greatest(expected, F.lit(0.0)))
    tested = F.col("value").isNotNull() & (F.col("fit_points") > 1) & (F.col("day") > split)
    line = _projected("confirmed", "daily_trend", "horizon_days")
    return forecasts.withColumn("tested", tested).groupBy("country", "horizon_days").agg(
        F.date_from_unix_date(F.max("day")).alias("last_date"), F.max_by("expected", "day").alias("forecast_confirmed"),
        F.count_if("tested").alias("tests"),
        F.avg(F.when(F.col("tested"), F.abs(F.col("expected") - F.col("value")))).alias("model_error"),
        F.avg(F.when(F.col("tested"), F.abs(line - F.col("value")))).alias("line_error"))
