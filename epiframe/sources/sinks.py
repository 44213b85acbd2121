"""Writers: stored tables, named views and CSV extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it.

    Writing then reading back cuts the lineage, so later stages scan the
    stored columns instead of recomputing. A rerun on the same input replaces
    the table with the same rows.
    """
    # A session may replace only the partitions that a write touches; here the whole table goes.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Publish each frame as a replaceable, unmaterialised temporary view."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def export_csv(df: DataFrame, path: str, order_by: Sequence, single_file: bool = False) -> None:
    """Write ``df`` as ordered CSV with a header line.

    Decimals are written as plain text (no exponent). Output is range
    partitioned by the sort, so part files concatenate in order; one file is
    produced only on request, since that routes every row through one task.
    """
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    out = df.coalesce(1).sortWithinPartitions(*cols) if single_file else df.orderBy(*cols)
    out = out.select(*[_plain(df, c) for c in df.columns])  # after the sort, which is by value and not by text
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd").csv(path))


def _plain(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    if dtype.startswith("decimal"):
        return F.col(name).cast("string").alias(name)
    return F.col(name)
