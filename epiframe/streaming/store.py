"""Stored tables that batches update by replacing whole partitions.

A batch writes only partitions that it can compute again from its input and
from what earlier batches stored. A run that stops anywhere is made good by
running the same batch again, so the stores need no log and no second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions import pack_texts, unpack_texts

ROWS_PER_TASK = 250_000  # of which cleaning sorts and groups some 300 MB at once


def table_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` with a fixed schema; empty if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """Into how many partitions to shuffle so many rows, so that a task's memory doesn't grow with them.

    None for few rows, which Spark spreads over the cores by itself.
    """
    n = -(-rows // ROWS_PER_TASK)
    return n if n > spark.sparkContext.defaultParallelism else None


def replace_partitions(df: DataFrame, store: str, table: str, *partition_by: str, gathered: bool = False) -> None:
    """Write ``df`` over the partitions it has rows for.

    Rows are first brought together by partition, or each task would write a small file to
    many of them. ``gathered`` says that they already are.
    """
    rows = df if gathered else _gather(df, partition_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table_path(store, table)))


def _gather(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows of ``df``, shuffled by partition with their texts as one."""
    texts = [f.name for f in df.schema if f.dataType == T.StringType() and f.name not in partition_by]
    if not texts:
        return df.hint("rebalance", *partition_by)
    others = [c for c in df.columns if c not in texts]
    moved = df.select(*others, pack_texts(*texts).alias("_texts")).hint("rebalance", *partition_by)
    return moved.withColumns(dict(zip(texts, unpack_texts("_texts", len(texts))))).select(*df.columns)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Stream of the Parquet files that arrive in ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(writer: DataStreamWriter, store: str, name: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its progress in the store, until the present files are done or for good."""
    writer = writer.option("checkpointLocation", table_path(store, f"_checkpoint/{name}"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
