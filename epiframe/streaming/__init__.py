"""Streams and daily upserts that keep the clean tables and views current.

Structured Streaming reads the feeds with their fixed schemas and updates the
tables of a store; results are small reductions over what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import reports
from . import cases, silence, vaccinations


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish and surface a failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stored_country_snapshot(spark: SparkSession, case_store: str, vax_store: str, countries: DataFrame,
                            missing_coverage=0) -> DataFrame:
    """The country snapshot from the stored case peaks and latest coverage."""
    coverage = vaccinations.stored_vaccination_coverage(spark, vax_store, countries)
    return reports._snapshot(cases.stored_case_peaks(spark, case_store), coverage, countries, missing_coverage)
