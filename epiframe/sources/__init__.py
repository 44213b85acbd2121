"""Sources and sinks: fixed-schema readers, stored tables, views, CSV extracts."""

from .csv_files import csv_records
from .sinks import export_csv, materialize, register_views
from .tables import (COUNTRY_REF, CASE_REPORTS, VACCINATION_REPORTS, KeyViolation, check_unique_key,
                     key_violations, read_case_reports, read_country_ref, read_dimension_csv, read_inputs,
                     read_staging_csv, read_vaccination_reports, stream_source, table_path)

__all__ = [
    "CASE_REPORTS", "COUNTRY_REF", "KeyViolation", "VACCINATION_REPORTS", "check_unique_key",
    "csv_records", "export_csv", "key_violations", "materialize", "read_case_reports", "read_country_ref",
    "read_dimension_csv", "read_inputs", "read_staging_csv", "read_vaccination_reports",
    "register_views", "stream_source", "table_path",
]
