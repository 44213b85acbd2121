"""Estimates what the latest days of new cases will come to once late reports are in.

Many reports arrive days after their date, and some replace earlier ones. From days
that have settled it is known how much of the final figure was there after one,
two or more days; the same factors complete the latest days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_iso_date, to_count, to_iso_date, utc_day
from ..operators import dedupe_keep_best
from .cleaning import RAW_KEY, dedupe_order

DAYS = range(1, 8)  # since the report date, for which there are estimates
SETTLED = 28  # days after which a figure counts as final


def known_by_delay(cases_raw: DataFrame) -> DataFrame:
    """``(report_date, known)``: new cases known each of ``DAYS`` and ``SETTLED`` days after the date, by number of days.

    Repeated reports of a place and date are cleaned as if only those received by then
    existed. Of each place and date only the best report per delay is compared again.
    """
    delays = [*DAYS, SETTLED]
    date = to_iso_date("date")
    late = F.datediff(utc_day("ingested_at"), date)
    first = F.coalesce(*[F.when(late <= n, n) for n in delays])
    reports = cases_raw.where(is_iso_date("date")).withColumn("delay", first).where("delay is not null")
    best = dedupe_keep_best(reports, [*RAW_KEY, "delay"], dedupe_order())
    rank = F.row_number().over(Window.partitionBy(*RAW_KEY).orderBy(*dedupe_order()))
    ranked = best.select(*RAW_KEY, "delay", date.alias("report_date"), to_count("new_cases").alias("new_cases"), rank.alias("rank"))
    places = ranked.groupBy(*RAW_KEY, "report_date").agg(*[
        F.min_by("new_cases", F.when(F.col("delay") <= n, F.col("rank"))).alias(str(n)) for n in delays])
    return places.groupBy("report_date").agg(F.create_map(*[
        part for n in delays for part in (F.lit(n), F.coalesce(F.sum(str(n)), F.lit(0).cast("long")))]).alias("known"))


def nowcast_new_cases(cases_raw: DataFrame) -> DataFrame:
    """New cases of each report date as known 1 to 7 days later, the estimate made then, and the settled figure.

    An estimate uses only what was received by its day: the figure known so far, times the
    settled figures of all days that had settled by then over what was known of those after as many days.
    """
    last_day = cases_raw.agg(F.max(utc_day("ingested_at"))).scalar()
    dates = cases_raw.where(is_iso_date("date")).select(to_iso_date("date").alias("report_date")).distinct()
    # One row per date from here on.
    days = dates.join(known_by_delay(cases_raw), "report_date", "left").withColumn("day", F.unix_date("report_date"))

    def known(n: int):
        return F.coalesce(F.col("known")[n], F.lit(0).cast("long"))

    def estimate(n: int):
        settled_by_then = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, n - SETTLED)
        factor = F.try_divide(F.sum(known(SETTLED)).over(settled_by_then).cast("double"), F.sum(known(n)).over(settled_by_then))
        return F.struct(F.lit(n).alias("days_since"), known(n).alias("reported_cases"), (known(n) * factor).alias("nowcast_cases"))

    estimates = days.select("report_date", known(SETTLED).alias("settled"), F.array(*map(estimate, DAYS)).alias("estimates"))
    settled = F.when(F.date_add("report_date", SETTLED) <= last_day, F.col("settled"))
    return (estimates.select("report_date", "settled", F.inline("estimates"))
            .where(F.date_add("report_date", F.col("days_since")) <= last_day)
            .select("report_date", "days_since", "reported_cases", "nowcast_cases", settled.alias("settled_cases")))
