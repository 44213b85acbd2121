"""Cleaning jobs: raw case and vaccination feeds into typed clean tables.

Case cleaning, in order:

1. keep one row per raw, untrimmed ``(date, country, province_state)``: the
   largest ``confirmed`` in binary text order (NULL last), ties to the row
   smallest in the remaining columns in table order (NULLs last);
2. type it: ``report_date`` must be exactly a real ``yyyy-MM-dd`` date (other
   rows go to quarantine), country and continent are trimmed, a NULL or empty
   province becomes ``'All'`` (a province of spaces becomes ``''``), and each
   count becomes a bigint (NULL or '' is 0, junk is NULL and flagged);
3. regroup by the clean key, summing the five counts and taking the largest
   population;
4. derive fatality and recovery rates, per-million rates and active cases.

Step 1 shuffles on the raw key with a map-side group limit, so repeated copies
of a key collapse before the exchange; step 3 is a partial aggregate on the
clean key. Tables stored by date are cleaned with one shuffle instead, by typed
columns that all rows of a raw key and of a clean key share. The date check touches
only a raw-key column, so Catalyst pushes it below the dedupe window and rejected
dates are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import (clamped_remainder, integer_value, is_iso_date, is_junk_count, normalize_text,
                         pack_texts, scaled_ratio, to_count, to_iso_date, unpack_texts)
from ..operators import NATIONAL, dedupe_keep_best

RAW_KEY = ["date", "country", "province_state"]
PLACE_AND_DATE = ("report_date", "country", "province_state")
_TIE_TEXTS = ["deaths", "recovered", "active", "new_cases", "new_deaths", "population", "continent"]
_TIE_COLUMNS = [*_TIE_TEXTS, "ingested_at"]


def dedupe_order(numeric_order: bool = False) -> list[Column]:
    """Preference among rows sharing a raw key, best first."""
    return _largest_confirmed(numeric_order) + [F.col(c).asc_nulls_last() for c in _TIE_COLUMNS]


def _largest_confirmed(numeric_order: bool) -> list[Column]:
    first = [F.col("confirmed").desc_nulls_last()]
    return [integer_value("confirmed").desc_nulls_last()] + first if numeric_order else first


def typed_key() -> dict[str, Column]:
    """``PLACE_AND_DATE``: the typed columns that depend on the raw key alone."""
    return {"report_date": to_iso_date("date"), "country": normalize_text("country"),
            "province_state": normalize_text("province_state", default=NATIONAL)}


def kept_raw_rows(cases_raw: DataFrame, numeric_order: bool = False, together: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """Step 1: the one raw row kept per raw key, all raw columns unchanged. The feed may lack ``ingested_at``, the last tie-breaker.

    The texts that only break ties are sorted and shuffled as one. With ``together``, some of
    ``PLACE_AND_DATE``, rows that share these typed columns stay in one partition for the steps that follow;
    there are ``partitions`` of them, or as many as Spark chooses.
    """
    arrival = [c for c in cases_raw.columns if c == "ingested_at"]
    shared = [typed_key()[c] for c in together]
    packed = pack_ties(cases_raw, *arrival)
    if shared:
        packed = packed.repartition(*([partitions] if partitions else []), *shared)
    kept = unpack_ties(dedupe_keep_best(packed, [*RAW_KEY, *shared], packed_order(*arrival, numeric_order=numeric_order)))
    return kept.select(*[c for c in schemas.CASE_RAW_COLUMNS if c in kept.columns])


def pack_ties(cases_raw: DataFrame, *keep: str) -> DataFrame:
    """Raw rows with the texts that only break ties as one, ``others``, and the columns ``keep``."""
    return cases_raw.select(*RAW_KEY, "confirmed", pack_texts(*_TIE_TEXTS).alias("others"), *keep)


def packed_order(*arrival: str, numeric_order: bool = False) -> list[Column]:
    """``dedupe_order`` for rows of ``pack_ties``."""
    return _largest_confirmed(numeric_order) + [F.col(c).asc_nulls_last() for c in ["others", *arrival]]


def unpack_ties(packed: DataFrame) -> DataFrame:
    """The texts of ``pack_ties`` as columns again."""
    return packed.withColumns(dict(zip(_TIE_TEXTS, unpack_texts("others", len(_TIE_TEXTS)))))


def derive_case_metrics(df: DataFrame) -> DataFrame:
    """Append fatality, recovery and per-million rates and the active estimate.

    A zero denominator gives 0 and a NULL operand NULL; rates are rounded half
    away from zero to 4 (percentages) or 2 (per million) places.
    """
    return df.withColumns({
        "case_fatality_rate": scaled_ratio("deaths", "confirmed", 100, 4, on_zero=0),
        "recovery_rate": scaled_ratio("recovered", "confirmed", 100, 4, on_zero=0),
        "cases_per_million": scaled_ratio("confirmed", "population", 1_000_000, 2, on_zero=0),
        "deaths_per_million": scaled_ratio("deaths", "population", 1_000_000, 2, on_zero=0),
        "active_estimated": clamped_remainder("confirmed", "deaths", "recovered"),
    })


def typed_case_rows(kept: DataFrame, on_error: str = "null", keep: Sequence[str] = ()) -> DataFrame:
    """Step 2 on kept raw rows: typed columns, rows without a valid date dropped. ``keep`` names columns to pass through."""
    key = typed_key() | {"continent": normalize_text("continent")}
    return kept.filter(is_iso_date("date")).select(
        *[key[c].alias(c) for c in schemas.CLEAN_CASE_KEY],
        *[to_count(c, on_error=on_error).alias(c) for c in schemas.COUNT_COLUMNS], *keep,
    )


def regroup_cases(typed: DataFrame) -> DataFrame:
    """Steps 3 and 4: sums per clean key, largest population, derived rates."""
    grouped = typed.groupBy(*schemas.CLEAN_CASE_KEY).agg(
        *[F.sum(c).alias(c) for c in ["confirmed", "deaths", "recovered", "new_cases", "new_deaths"]],
        F.max("population").alias("population"))
    return derive_case_metrics(grouped).select(*schemas.CLEAN_CASE_COLUMNS)


def clean_cases(cases_raw: DataFrame, numeric_order: bool = False, on_error: str = "null",
                together: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """The clean case table from the raw case feed.

    ``numeric_order=True`` keeps, per raw key, the row with the numerically
    largest confirmed (non-integers rank below every number). ``on_error='raise'``
    fails on a junk count instead of keeping it as NULL. Result rows that share the
    columns ``together`` lie in one of ``partitions``; ``['report_date']`` suits tables stored by date.
    """
    # Rows that only differ in their arrival are the same here.
    kept = kept_raw_rows(cases_raw.drop("ingested_at"), numeric_order, together, partitions)
    return regroup_cases(typed_case_rows(kept, on_error))


def rejection_reason():
    """``bad_date`` or ``bad_count`` for a raw case row that cleaning can't fully use, else NULL."""
    junk = F.lit(False)
    for c in schemas.COUNT_COLUMNS:
        junk = junk | is_junk_count(c)
    return F.when(~is_iso_date("date"), F.lit("bad_date")).when(junk, F.lit("bad_count"))


def rejected_case_rows(cases_raw: DataFrame, numeric_order: bool = False) -> DataFrame:
    """Quarantine: kept raw rows that cleaning cannot use, with the reason.

    ``bad_date`` rows are dropped by cleaning; ``bad_count`` rows are still
    cleaned, with NULL for the junk count.
    """
    kept = kept_raw_rows(cases_raw, numeric_order)
    return kept.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def clean_vaccinations(vax_raw: DataFrame, on_error: str = "null", keep: Sequence[str] = ()) -> DataFrame:
    """The clean vaccination table: one row per raw row with a valid date.

    No deduplication; country is trimmed (case kept); counts become bigint with
    NULL or '' as 0 and junk as NULL; ``vaccines_used`` passes through. A
    single projection and filter, so it needs no shuffle. ``keep`` names further
    columns to pass through.
    """
    return vax_raw.filter(is_iso_date("date")).select(
        to_iso_date("date").alias("vax_date"),
        normalize_text("country").alias("country"),
        *[to_count(c, on_error=on_error).alias(c) for c in schemas.VAX_COUNT_COLUMNS],
        F.col("vaccines_used"), *keep,
    )


def rejected_vaccination_rows(vax_raw: DataFrame) -> DataFrame:
    """Quarantine: raw vaccination rows whose date cannot be read, unchanged."""
    return vax_raw.select(*schemas.VAX_RAW_COLUMNS).filter(~is_iso_date("date"))
