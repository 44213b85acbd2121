"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later jobs read those files, so they neither repeat the work nor depend on
    the executors that did it. Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    # Checkpointing runs a plan twice, so the first run is kept for the second.
    once = df.persist(StorageLevel.DISK_ONLY)
    try:
        return once.checkpoint()
    finally:
        once.unpersist()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
