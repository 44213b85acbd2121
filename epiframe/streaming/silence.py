"""Alerts on countries that fall silent while others go on reporting, as case rows stream in.

Each batch writes two small partitions of its own: ``latest``, every country's last
report date so far, and ``alerts``, those raised and withdrawn by the batch. Both follow
from the batch and the partition before it, so a batch that is run again writes the same, and no alert comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import is_iso_date, normalize_text, to_iso_date
from . import store as st

SILENT_DAYS = 14
BATCH = "batch"
_LATEST = [T.StructField("country", T.StringType()), T.StructField("last_report_date", T.DateType())]
LATEST_SCHEMA = T.StructType([*_LATEST, T.StructField(BATCH, T.LongType())])
ALERTS_SCHEMA = T.StructType([*_LATEST, T.StructField("current_day", T.DateType()), T.StructField("event", T.StringType()),
                              T.StructField(BATCH, T.LongType())])


def _latest(spark: SparkSession, store: str, batch: int | None = None) -> DataFrame:
    """Last report dates as of a batch, by default the last one."""
    found = st.read_table(spark, st.table_path(store, "latest"), LATEST_SCHEMA)
    if batch is None:
        batch = found.agg(F.max(BATCH)).first()[0]
    return found.where(F.col(BATCH) == F.lit(batch)).drop(BATCH)


def _silence(latest: DataFrame, days: int) -> DataFrame:
    """Adds the latest date of all countries, and whether each one's own lies more than ``days`` before it."""
    current = latest.agg(F.max("last_report_date").alias("current_day"))  # one row
    return latest.join(F.broadcast(current)).withColumn("silent", F.datediff("current_day", "last_report_date") > days)


def merge_batch(batch_raw: DataFrame, store: str, batch: int, days: int = SILENT_DAYS) -> None:
    """Take in one batch of raw case rows, in any order of dates."""
    spark = batch_raw.sparkSession
    before = _latest(spark, store, batch - 1)
    fresh = batch_raw.where(is_iso_date("date")).select(normalize_text("country").alias("country"), to_iso_date("date").alias("last_report_date"))
    # Rows without a country still move the current day.
    merged = before.unionByName(fresh).groupBy("country").agg(F.max("last_report_date").alias("last_report_date"))
    st.replace_partitions(merged.withColumn(BATCH, F.lit(batch)), store, "latest", BATCH)

    now = _silence(_latest(spark, store, batch), days)
    was = _silence(before, days).select(F.col("country").alias("known"), F.col("silent").alias("was_silent"))
    changed = now.join(was, F.col("country") == F.col("known"), "left").withColumn("was_silent", F.coalesce("was_silent", F.lit(False))).where(
        "country is not null and silent <> was_silent")
    event = F.when(F.col("silent"), "raised").otherwise("withdrawn")
    st.replace_partitions(changed.select("country", "last_report_date", "current_day", event.alias("event"), F.lit(batch).alias(BATCH)),
                          store, "alerts", BATCH)


def stream_silence(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                   days: int = SILENT_DAYS):
    """Start a query that keeps alerts current in the store and resumes after its last finished batch."""
    stream = st.file_stream(spark, source, schemas.CASE_REPORTS, max_files_per_trigger)
    return st.start(stream.select("date", "country").writeStream.foreachBatch(lambda df, batch: merge_batch(df, store, batch, days)),
                    store, "silence", available_now)


def stored_alert_events(spark: SparkSession, store: str) -> DataFrame:
    """All alerts raised and withdrawn, in order of ``batch``."""
    return st.read_table(spark, st.table_path(store, "alerts"), ALERTS_SCHEMA)


def stored_silence_alerts(spark: SparkSession, store: str, days: int = SILENT_DAYS) -> DataFrame:
    """Countries that are silent now, with their last report date and the days since."""
    return _silence(_latest(spark, store), days).where("country is not null and silent").select(
        "country", "last_report_date", F.datediff("current_day", "last_report_date").alias("silent_days"))
