"""Audits of the raw feeds and validation of the clean case table.

Audits read the raw text as delivered and never abort: junk is counted or
listed, not cast. Every audit is a single scan with native expressions;
grouped audits use partial aggregation, so a hot key cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import is_blank, looks_numeric, integer_value, text_shape
from ..operators import groups_having, union_labelled
from ..sources import materialize


def table_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per input: ``tbl, row_count``, every row counted."""
    counts = {name: df.agg(F.count(F.lit(1)).alias("row_count")) for name, df in frames.items()}
    return union_labelled(counts, "tbl")


_BLANK_COLUMNS = ["date", "country", "confirmed", "deaths", "continent"]


def missing_value_profile(cases_raw: DataFrame) -> DataFrame:
    """Row count and, per column, rows that are NULL or exactly ''."""
    return cases_raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(is_blank(c), 1)).alias(f"null_{c}") for c in _BLANK_COLUMNS])


def _non_numeric(strict: bool):
    return (~looks_numeric("confirmed", strict)) | (~looks_numeric("deaths", strict))


def non_numeric_rows(cases_raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw rows whose confirmed or deaths text fails the digit test.

    By default a value is flagged when its first character is not a digit;
    ``strict`` flags any value that is not entirely digits. NULL is never
    flagged by itself.
    """
    return cases_raw.filter(_non_numeric(strict)).select("date", "country", "confirmed", "deaths")


def date_format_profile(cases_raw: DataFrame) -> DataFrame:
    """Histogram of raw date text shapes: length and fifth character."""
    length, fifth = text_shape("date", 5)
    return (cases_raw.groupBy(length.alias("date_len"), fifth.alias("separator"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _impossible():
    c = integer_value("confirmed")
    d = integer_value("deaths")
    return (c < 0) | (d < 0) | (d > c)


def impossible_value_rows(cases_raw: DataFrame) -> DataFrame:
    """Raw rows with a negative count or more deaths than confirmed cases.

    Only text that reads as an integer is compared, so junk never aborts.
    """
    return cases_raw.filter(_impossible()).select(
        "date", "country", "confirmed", "deaths", "new_cases", "new_deaths")


def duplicate_keys(cases_raw: DataFrame) -> DataFrame:
    """Raw ``(date, country, province_state)`` keys delivered more than once."""
    return groups_having(cases_raw, ["date", "country", "province_state"], 2, alias="dupes")


AUDIT_CHECKS = ["blank_date", "blank_country", "blank_confirmed", "blank_deaths", "blank_continent",
                "non_numeric", "impossible"]


def audit_case_feed(cases_raw: DataFrame) -> DataFrame:
    """All raw-feed checks in one scan: ``check, failing_rows, total_rows``."""
    counts = cases_raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(is_blank(c), 1)).alias(f"blank_{c}") for c in _BLANK_COLUMNS],
        F.count(F.when(_non_numeric(False), 1)).alias("non_numeric"),
        F.count(F.when(_impossible(), 1)).alias("impossible"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in AUDIT_CHECKS)
    return counts.select(F.expr(f"stack({len(AUDIT_CHECKS)}, {pairs}) AS (check, failing_rows)"),
                         "total_rows")


def write_case_audit(cases_raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the audit detail tables and return the one-pass summary."""
    base = out_dir.rstrip("/")
    materialize(non_numeric_rows(cases_raw), f"{base}/non_numeric_rows")
    materialize(impossible_value_rows(cases_raw), f"{base}/impossible_value_rows")
    materialize(duplicate_keys(cases_raw), f"{base}/duplicate_keys")
    return materialize(audit_case_feed(cases_raw), f"{base}/audit_case_feed")


# -- validation of the clean table -------------------------------------------

def stage_row_counts(cases_raw: DataFrame, cases: DataFrame) -> DataFrame:
    """Rows before and after cleaning, labelled ``raw`` and ``clean``."""
    return union_labelled({"raw": cases_raw.agg(F.count(F.lit(1)).alias("rows")),
                           "clean": cases.agg(F.count(F.lit(1)).alias("rows"))}, "stage")


def impossible_row_count(cases: DataFrame) -> DataFrame:
    """Clean rows with deaths above confirmed (cleaning keeps them)."""
    return cases.agg(F.count(F.when(F.col("deaths") > F.col("confirmed"), 1)).alias("impossible_rows"))


def date_span(cases: DataFrame) -> DataFrame:
    """Earliest and latest report date."""
    return cases.agg(F.min("report_date").alias("earliest"), F.max("report_date").alias("latest"))


def country_count(cases: DataFrame) -> DataFrame:
    """Distinct non-NULL clean country values (exact text)."""
    return cases.agg(F.count_distinct("country").alias("n_countries"))


def approx_countries_affected(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct countries, for very large feeds."""
    return cases.agg(F.approx_count_distinct("country", rsd).cast("double").alias("approx_countries"))


def preview_rows(cases: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` clean rows by date, country, province and continent."""
    order = [F.col(c).asc_nulls_last() for c in ["report_date", "country", "province_state", "continent"]]
    return cases.orderBy(*order).limit(k).select(*schemas.CLEAN_CASE_COLUMNS)


def validate_clean_cases(cases_raw: DataFrame, cases: DataFrame) -> DataFrame:
    """One-row post-cleaning summary: counts, impossible rows, span, countries."""
    raw = cases_raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = cases.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(F.col("deaths") > F.col("confirmed"), 1)).alias("impossible_rows"),
        F.min("report_date").alias("earliest"), F.max("report_date").alias("latest"),
        F.count_distinct("country").alias("n_countries"))
    cols = ["raw_rows", "clean_rows", "impossible_rows", "earliest", "latest", "n_countries"]
    both = raw.unionByName(clean, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in cols])
