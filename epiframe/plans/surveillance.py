"""Surveillance views of the clean case table: weekly trend, reporting gaps and breaks in series.

All start from rows per place and date, partial aggregates keyed by country and
date. A country's daily series is therefore bounded by the number of calendar
days, whatever the feed volume, so a window ordered within a
place never holds more than that in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import NATIONAL
from .current import one_level

WEEKLY_TREND_COLUMNS = ["continent", "week_start", "countries_reporting", "weekly_new_cases",
                        "weekly_new_deaths"]
REPORTING_GAP_COLUMNS = ["country", "gap_start", "gap_end", "missing_days"]


def weekly_trend(cases: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per continent, weeks starting on Monday.

    Each country contributes its national rows, or its provinces if it never
    reports nationally, so no case counts twice. ``countries_reporting`` is the
    number of countries with at least one report in the week.
    """
    days = one_level(cases).groupBy("country", "report_date").agg(
        F.min("continent").alias("continent"), F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    week = F.date_trunc("week", F.col("report_date")).cast("date")
    return (days.groupBy("continent", week.alias("week_start"))
            .agg(F.count_distinct("country").alias("countries_reporting"),
                 F.sum("new_cases").alias("weekly_new_cases"),
                 F.sum("new_deaths").alias("weekly_new_deaths"))
            .orderBy(F.col("continent").asc_nulls_last(), "week_start")
            .select(*WEEKLY_TREND_COLUMNS))


def reporting_gaps(cases: DataFrame, min_missing_days: int = 1) -> DataFrame:
    """Runs of calendar days without any report, between two reports of a country.

    One row per gap: the first and last missing day and how many days are
    missing. Gaps shorter than ``min_missing_days`` are left out. Days before
    a country's first report or after its last are not gaps.
    """
    days = cases.filter(F.col("country").isNotNull()).select("country", "report_date").distinct()
    prev = F.lag("report_date").over(Window.partitionBy("country").orderBy("report_date"))
    stepped = days.withColumn("prev_date", prev)
    missing = F.datediff("report_date", "prev_date") - 1
    return (stepped.filter(F.col("prev_date").isNotNull() & (missing >= F.lit(max(1, min_missing_days))))
            .select("country",
                    F.date_add("prev_date", 1).alias("gap_start"),
                    F.date_sub("report_date", 1).alias("gap_end"),
                    missing.cast("long").alias("missing_days"))
            .orderBy("country", "gap_start"))


def series_breaks(cases: DataFrame) -> DataFrame:
    """Reports whose cumulative cases fell, or whose new cases differ from the change since the place's last report.

    A place is a country and province. Its rows of one date make one report: the
    largest confirmed and the summed new cases. First reports are never listed.
    """
    place = F.when(F.col("province_state") == "", NATIONAL).otherwise(F.col("province_state"))
    reports = (cases.filter("country is not null and confirmed is not null")
               .groupBy("country", place.alias("province_state"), "report_date")
               .agg(F.max("confirmed").alias("confirmed"), F.sum("new_cases").alias("new_cases")))
    order = Window.partitionBy("country", "province_state").orderBy("report_date")
    change = F.col("confirmed") - F.col("previous_confirmed")
    return (reports.withColumn("previous_date", F.lag("report_date").over(order))
            .withColumn("previous_confirmed", F.lag("confirmed").over(order))
            .filter(F.col("previous_date").isNotNull())
            .withColumn("change", change).withColumn("fell", F.col("change") < 0)
            .withColumn("mismatch", F.coalesce(F.col("new_cases") != F.col("change"), F.lit(False)))
            .filter(F.col("fell") | F.col("mismatch")))


def unmatched_countries(cases: DataFrame, vaccinations: DataFrame, countries: DataFrame) -> DataFrame:
    """Country names of the clean feeds that the dimension lacks, with what they hold and the likely intended name.

    Names are alike if they differ only in case and spaces.
    """
    def alike(name: str):
        return F.trim(F.regexp_replace(F.lower(name), " +", " "))

    zero = F.lit(0).cast("long")
    rows = cases.select("country", F.lit(1).cast("long").alias("c"), zero.alias("v"), "new_cases").unionByName(
        vaccinations.select("country", zero.alias("c"), F.lit(1).cast("long").alias("v"), zero.alias("new_cases")))
    names = rows.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.sum("c").alias("case_rows"), F.sum("v").alias("vaccination_rows"),
        F.coalesce(F.sum("new_cases"), zero).alias("new_cases"))
    known = countries.select("country").filter(F.col("country").isNotNull())
    likely = known.groupBy(alike("country").alias("alike")).agg(F.min("country").alias("suggested_country"))
    return (names.join(known, "country", "left_anti").withColumn("alike", alike("country"))
            .join(likely, "alike", "left").drop("alike"))
