"""Readers for the three inputs, with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

CASE_REPORTS = "case_reports"
VACCINATION_REPORTS = "vaccination_reports"
COUNTRY_REF = "country_ref"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """Path pattern a file stream source can watch for a named table.

    A stream source must name a folder or a pattern; the one-character class
    makes the pattern match exactly the table, stored as a file or a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_case_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw case feed with its fixed all-text schema."""
    return spark.read.schema(schemas.CASE_REPORTS).parquet(path)


def read_vaccination_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw vaccination feed with its fixed all-text schema."""
    return spark.read.schema(schemas.VACCINATION_REPORTS).parquet(path)


def read_country_ref(spark: SparkSession, path: str) -> DataFrame:
    """The typed country dimension, as stored."""
    return spark.read.schema(schemas.COUNTRY_REF).parquet(path)


def read_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All three inputs of a folder of Parquet tables, by name."""
    return {
        CASE_REPORTS: read_case_reports(spark, table_path(tables_dir, CASE_REPORTS)),
        VACCINATION_REPORTS: read_vaccination_reports(spark, table_path(tables_dir, VACCINATION_REPORTS)),
        COUNTRY_REF: read_country_ref(spark, table_path(tables_dir, COUNTRY_REF)),
    }


def read_staging_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A raw feed delivered as CSV: header line, commas, ``"`` quoting.

    Every column is read as text with the given fixed schema; an empty field
    is NULL and a malformed line fails the read.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_dimension_csv(spark: SparkSession, path: str, schema=schemas.COUNTRY_REF,
                       key: str = "country") -> DataFrame:
    """The country dimension delivered as typed CSV; its key is verified."""
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("mode", "FAILFAST").csv(path))
    return check_unique_key(df, key)


class KeyViolation(ValueError):
    """A dimension key is NULL or repeated."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or appear more than once, with their counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col(key).isNull() | (F.col("n") > 1)))


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Fail unless ``key`` is never NULL and never repeated; return ``df``.

    The check is one distributed aggregation; only the count of violations
    reaches the driver.
    """
    bad = key_violations(df, key).count()
    if bad:
        raise KeyViolation(f"{bad} value(s) of {key!r} are NULL or repeated")
    return df
