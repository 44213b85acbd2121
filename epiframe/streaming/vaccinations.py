"""Keeps the clean vaccination table, or the latest coverage, current as rows stream in.

Cleaning needs no state: clean rows and rows without a valid date are appended
to two tables by Spark's file sink, which writes each row once over any restart.

The latest coverage holds each country's rows on its latest date. A batch merges
its rows with the state that the batch before left. Two slots take turns, so a
batch that is run again still finds the state it started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import latest_per_key
from ..plans import analytics
from ..plans.cleaning import clean_vaccinations, rejected_vaccination_rows
from . import store as st

LATEST_SCHEMA = T.StructType(schemas.CLEAN_VACCINATIONS.fields + [T.StructField("after_batch", T.LongType())])


def stream_vaccinations(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the streams that append arriving rows to the clean table and to the quarantine."""
    rows = st.file_stream(spark, source, schemas.VACCINATION_REPORTS, max_files_per_trigger)
    tables = {"clean": clean_vaccinations(rows), "rejected": rejected_vaccination_rows(rows)}
    return [st.start(df.writeStream.format("parquet").option("path", st.table_path(store, name)), store, name, available_now)
            for name, df in tables.items()]


def _slot(store: str, batch: int) -> str:
    return st.table_path(store, f"latest-{batch % 2}")


def merge_latest(spark: SparkSession, batch_raw: DataFrame, store: str, batch: int) -> None:
    """Merge raw rows into the latest coverage; batches are numbered from 0 without gaps."""
    before = st.read_table(spark, _slot(store, batch - 1), LATEST_SCHEMA).where(F.col("after_batch") == batch - 1)
    rows = before.drop("after_batch").unionByName(clean_vaccinations(batch_raw).where(F.col("country").isNotNull()))
    (latest_per_key(rows, ["country"], "vax_date").select(*schemas.CLEAN_VAX_COLUMNS, F.lit(batch).cast("long").alias("after_batch"))
     .write.mode("overwrite").parquet(_slot(store, batch)))


def stream_latest_vaccinations(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start a stream that merges arriving rows into the latest coverage."""
    rows = st.file_stream(spark, source, schemas.VACCINATION_REPORTS, max_files_per_trigger)

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        merge_latest(batch_df.sparkSession, batch_df, store, epoch_id)

    return st.start(rows.writeStream.foreachBatch(each), store, "latest", available_now)


def stored_clean_vaccinations(spark: SparkSession, store: str) -> DataFrame:
    return st.read_table(spark, st.table_path(store, "clean"), schemas.CLEAN_VACCINATIONS)


def stored_rejected_rows(spark: SparkSession, store: str) -> DataFrame:
    return st.read_table(spark, st.table_path(store, "rejected"), schemas.VACCINATION_REPORTS)


def stored_vaccination_coverage(spark: SparkSession, store: str, countries: DataFrame) -> DataFrame:
    """Coverage per country after the last merged batch."""
    slots = [st.read_table(spark, _slot(store, n), LATEST_SCHEMA) for n in (0, 1)]
    both = slots[0].unionByName(slots[1])
    last = both.agg(F.max("after_batch")).first()[0]
    return analytics.vaccination_coverage(both.where(F.col("after_batch") == F.lit(last)).drop("after_batch"), countries)
