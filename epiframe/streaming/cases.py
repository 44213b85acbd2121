"""Keeps the clean case table and its dashboard summaries current as rows stream in.

The case store is partitioned by a period of the report date, its month by
default, or its day for stores that receive many late rows:

- ``received``: all raw rows, also partitioned by the batch that brought them;
- ``clean``: the clean case table;
- the summaries that a stream is asked for: ``global_daily`` (the global trend),
  ``country_day`` (current figures per country and date) and ``peaks_day``
  (maxima per country, feed continent and date).

Raw and clean keys lie inside one report date, so a batch only touches the
periods it has rows for. They are cleaned again from all their raw rows with the
functions of the full job, which puts late rows and revisions where a full
rebuild would. A batch that is run again replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import is_iso_date
from ..operators import running_total
from ..plans import reports
from ..plans.cleaning import clean_cases, derive_case_metrics, rejection_reason
from ..plans.current import STATE_COLUMNS, country_days
from . import store as st

PART = "period"
_PART_FIELD = T.StructField(PART, T.StringType())
GRAIN_LENGTH = {"month": 7, "day": 10}

BATCH = "batch"
UNREADABLE = "unreadable"  # period of rows without a valid date

RECEIVED_SCHEMA = T.StructType(schemas.CASE_REPORTS.fields + [_PART_FIELD, T.StructField(BATCH, T.StringType())])
GLOBAL_DAILY_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("daily_new_cases", T.LongType()),
    T.StructField("daily_new_deaths", T.LongType()), T.StructField("total_confirmed", T.LongType()),
    T.StructField("total_deaths", T.LongType()), _PART_FIELD])
COUNTRY_DAY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("continent", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ["confirmed", "deaths", "recovered", "new_cases", "new_deaths",
                                                "population"]], _PART_FIELD])
PEAKS_DAY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("continent", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("total_confirmed", T.LongType()), T.StructField("total_deaths", T.LongType()),
    T.StructField("total_recovered", T.LongType()), T.StructField("active_cases", T.LongType()),
    T.StructField("cfr", schemas.RATE4), T.StructField("rr", schemas.RATE4),
    T.StructField("cpm", schemas.RATE2), T.StructField("dpm", schemas.RATE2), _PART_FIELD])
CLEAN_SCHEMA = T.StructType(schemas.CLEAN_CASES.fields + [_PART_FIELD])


def _peaks_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country", "continent", "report_date").agg(
        F.max("confirmed").alias("total_confirmed"), F.max("deaths").alias("total_deaths"),
        F.max("recovered").alias("total_recovered"), F.max("active_estimated").alias("active_cases"),
        F.max("case_fatality_rate").alias("cfr"), F.max("recovery_rate").alias("rr"),
        F.max("cases_per_million").alias("cpm"), F.max("deaths_per_million").alias("dpm"))


SUMMARIES = {"global_daily": reports.global_timeseries, "country_day": country_days, "peaks_day": _peaks_day}
TABLES = {"received": RECEIVED_SCHEMA, "clean": CLEAN_SCHEMA, "global_daily": GLOBAL_DAILY_SCHEMA,
          "country_day": COUNTRY_DAY_SCHEMA, "peaks_day": PEAKS_DAY_SCHEMA}


def _read(spark: SparkSession, store: str, table: str) -> DataFrame:
    return st.read_table(spark, st.table_path(store, table), TABLES[table])


def merge_case_batch(spark: SparkSession, batch_raw: DataFrame, store: str, batch_id: str,
                     summaries: Sequence[str] = (), grain: str = "month") -> list[str]:
    """Merge one batch of raw case rows into the store; returns the periods it touched.

    ``summaries`` names the entries of ``SUMMARIES`` to keep. They and ``grain``, the
    store's period, must stay the same for the life of a store.
    """
    length = GRAIN_LENGTH[grain]
    period = F.when(is_iso_date("date"), F.substring("date", 1, length)).otherwise(UNREADABLE)
    st.replace_partitions(batch_raw.select(*schemas.CASE_RAW_COLUMNS, period.alias(PART), F.lit(batch_id).alias(BATCH)),
                          store, "received", PART, BATCH)
    received = _read(spark, store, "received")
    # The calendar bounds the number of periods.
    new = {r[0]: r[1] for r in received.where((F.col(BATCH) == batch_id) & (F.col(PART) != UNREADABLE)).groupBy(PART).count().collect()}
    touched = sorted(new)
    if not touched:
        return []

    def replace(df: DataFrame, table: str, gathered: bool = False) -> None:
        st.replace_partitions(df.withColumn(PART, F.substring(F.col("report_date").cast("string"), 1, length)),
                              store, table, PART, gathered=gathered)

    raw = received.where(F.col(PART).isin(touched))
    rows = sum(new.values()) + raw.where(F.col(BATCH) != batch_id).count()
    replace(clean_cases(raw, together=["report_date"], partitions=st.partitions_for(spark, rows)), "clean", gathered=True)
    clean = _read(spark, store, "clean").where(F.col(PART).isin(touched)).drop(PART)
    for name in summaries:
        replace(SUMMARIES[name](clean), name)
    return touched


def stream_cases(spark: SparkSession, source: str, store: str, summaries: Sequence[str] = (),
                 max_files_per_trigger: int | None = None, available_now: bool = True, grain: str = "month"):
    """Start a Structured Streaming query that merges arriving case files into the store.

    ``source`` is a folder (or file pattern) of Parquet files with the raw
    case schema. Progress is checkpointed in the store, so a restarted query
    resumes after its last committed micro-batch.
    """
    stream = st.file_stream(spark, source, schemas.CASE_REPORTS, max_files_per_trigger)

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        merge_case_batch(batch_df.sparkSession, batch_df, store, str(epoch_id), summaries, grain)

    return st.start(stream.writeStream.foreachBatch(each), store, "cases", available_now)


# -- results over the store --------------------------------------------------

def stored_clean_cases(spark: SparkSession, store: str) -> DataFrame:
    """The clean case table as maintained in the store."""
    return _read(spark, store, "clean").select(*schemas.CLEAN_CASE_COLUMNS)


def stored_rejected_rows(spark: SparkSession, store: str) -> DataFrame:
    """Quarantine: received raw rows that the clean table can't fully use, with the reason."""
    return (_read(spark, store, "received").drop(PART).withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull()))


def stored_global_timeseries(spark: SparkSession, store: str) -> DataFrame:
    """The global trend, one row per date."""
    return _read(spark, store, "global_daily").select(
        "report_date", "daily_new_cases", "daily_new_deaths", "total_confirmed", "total_deaths").orderBy("report_date")


def stored_global_running_totals(spark: SparkSession, store: str) -> DataFrame:
    """Daily totals and running sums from the per-date rows (one row per date)."""
    daily = _read(spark, store, "global_daily").select("report_date", "daily_new_cases", "daily_new_deaths")
    return running_total(daily, "report_date", {"cumulative_cases": "daily_new_cases",
                                                 "cumulative_deaths": "daily_new_deaths"}).orderBy("report_date")


def stored_latest_country_state(spark: SparkSession, store: str) -> DataFrame:
    """One current row per country from the per-country-day rows."""
    days = _read(spark, store, "country_day").drop(PART)
    latest = days.groupBy("country").agg(
        F.max_by(F.struct(*[c for c in days.columns if c != "country"]), "report_date").alias("s"))
    return derive_case_metrics(latest.select("country", "s.*")).select(*STATE_COLUMNS)


def stored_case_peaks(spark: SparkSession, store: str) -> DataFrame:
    """Per-column peaks per country and feed continent over all dates."""
    return _read(spark, store, "peaks_day").groupBy("country", "continent").agg(
        *[F.max(c).alias(c) for c in ["total_confirmed", "total_deaths", "total_recovered", "active_cases",
                                      "cfr", "rr", "cpm", "dpm"]])
