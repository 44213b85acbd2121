"""Daily upserts of the raw feeds into stored clean tables.

Each calendar day of arrival is a batch with its own partition, which a rerun
replaces. A small log says how many rows of each day are stored; days whose
count has grown since are stored again, so a day may arrive in parts. All
pending days are written by one job, and days are logged last: a run that
stops anywhere is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import is_iso_date, utc_day
from ..plans.cleaning import clean_cases, clean_vaccinations, rejection_reason
from .store import partitions_for, read_table, replace_partitions, table_path

DAY = "arrival_day"
UNKNOWN_DAY = "unknown"  # of rows without an arrival time
REPORT_DAY = "report_day"
_LOG = "day string, stored_rows long, logged_at timestamp"


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _pending(spark: SparkSession, raw: DataFrame, store: str) -> tuple[dict[str, int], DataFrame, bool]:
    """Row counts of the days to store, these days' rows, and whether other days stay stored. The driver holds one number per calendar day."""
    rows = raw.withColumn(DAY, F.coalesce(utc_day("ingested_at").cast("string"), F.lit(UNKNOWN_DAY)))
    found = {r[0]: r[1] for r in rows.groupBy(DAY).count().collect()}
    log = read_table(spark, table_path(store, "_days"), T._parse_datatype_string(_LOG))
    stored = {r[0]: r[1] for r in log.groupBy("day").agg(F.max_by("stored_rows", "logged_at")).collect()}
    days = {day: n for day, n in sorted(found.items()) if stored.get(day) != n}
    rows = rows.filter(F.col(DAY).isin(*days))
    if days and UNKNOWN_DAY not in days:
        # The range of times lets the scan skip rows that arrived earlier; a day's margin covers any time zone.
        first, last = (dt.datetime.fromisoformat(d) for d in (min(days), max(days)))
        rows = rows.filter((F.col("ingested_at") >= first - dt.timedelta(days=1)) & (F.col("ingested_at") < last + dt.timedelta(days=2)))
    return days, rows, not stored.keys() <= days.keys()


def _log_days(spark: SparkSession, store: str, days: dict[str, int]) -> None:
    spark.createDataFrame(list(days.items()), "day string, stored_rows long").withColumn(
        "logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(table_path(store, "_days"))


def _received(spark: SparkSession, store: str) -> DataFrame:
    """All stored raw case rows, bad ones included."""
    return read_table(spark, table_path(store, "received"), T.StructType(schemas.CASE_REPORTS.fields + [_text(DAY)]))


def _touched(received: DataFrame, days: dict[str, int]) -> tuple[DataFrame, int]:
    """The received rows, of any day, with a report date that rows of these days have, and their number."""
    new = F.col(DAY).isin(*days)
    found = received.filter(new & is_iso_date("date")).groupBy("date").count().collect()  # bounded by the calendar
    rows = received.filter(F.col("date").isin([r[0] for r in found]))
    return rows, sum(r[1] for r in found) + rows.filter(~new).count()


def upsert_case_batches(spark: SparkSession, cases_raw: DataFrame, store: str) -> list[str]:
    """Bring the stored clean case table up to date with the feed; returns the days stored.

    Only report dates that the new rows touch are cleaned again, from all their stored raw rows.
    """
    days, fresh, others_stay = _pending(spark, cases_raw.select(*schemas.CASE_RAW_COLUMNS), store)
    if not days:
        return []
    replace_partitions(fresh, store, "received", DAY)
    received = _received(spark, store)
    # Where all days are new, as in a first run, so are all dates.
    touched, n = _touched(received, days) if others_stay else (received, sum(days.values()))
    clean = clean_cases(touched.drop(DAY), together=["report_date"], partitions=partitions_for(spark, n))
    replace_partitions(clean.withColumn(REPORT_DAY, F.col("report_date").cast("string")), store, "clean", REPORT_DAY,
                       gathered=True)
    _log_days(spark, store, days)
    return list(days)


def stored_clean_cases(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType(schemas.CLEAN_CASES.fields + [_text(REPORT_DAY)])
    return read_table(spark, table_path(store, "clean"), schema).select(*schemas.CLEAN_CASE_COLUMNS)


def stored_rejected_cases(spark: SparkSession, store: str) -> DataFrame:
    """Quarantine: stored raw rows that the clean table can't fully use, with the reason."""
    return _received(spark, store).withColumn("reason", rejection_reason()).filter("reason is not null")


def upsert_vaccination_batches(spark: SparkSession, vax_raw: DataFrame, store: str) -> list[str]:
    """Bring the stored clean vaccination table up to date with the feed; returns the days stored."""
    days, fresh, _ = _pending(spark, vax_raw.select(*schemas.VAX_RAW_COLUMNS), store)
    if not days:
        return []
    replace_partitions(fresh.filter(~is_iso_date("date")), store, "rejected", DAY)
    clean = clean_vaccinations(fresh, keep=[DAY])
    replace_partitions(clean, store, "clean", DAY)
    _log_days(spark, store, days)
    return list(days)


def stored_clean_vaccinations(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType(schemas.CLEAN_VACCINATIONS.fields + [_text(DAY)])
    return read_table(spark, table_path(store, "clean"), schema).select(*schemas.CLEAN_VAX_COLUMNS)
