"""Scalar Column expressions used across the jobs."""

from .dates import days_between, in_period, is_iso_date, month_label, month_start, to_iso_date, utc_day
from .numbers import (clamped_remainder, exact_mean, integer_value, is_junk_count, parse_integer,
                      percent_change, round_half_up, round_ratio, scaled_ratio, to_count)
from .text import is_blank, looks_numeric, normalize_text, pack_texts, text_shape, unpack_texts

__all__ = [
    "clamped_remainder", "days_between", "exact_mean", "in_period", "is_blank",
    "integer_value", "is_iso_date", "is_junk_count", "looks_numeric", "month_label", "month_start", "normalize_text",
    "pack_texts", "parse_integer", "percent_change", "round_half_up", "round_ratio", "scaled_ratio", "text_shape",
    "to_count", "to_iso_date", "unpack_texts", "utc_day",
]
