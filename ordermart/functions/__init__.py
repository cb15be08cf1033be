"""Column-level functions: missing-value tokens, timestamp rules, dates and city keys."""

from .dates import days_between, month_offset, month_start, to_date
from .text import city_key, normalize_state
from .timestamps import is_valid_timestamp_text, parse_timestamp, parse_timestamp_or_fail
from .tokens import MISSING_TOKENS, is_missing, normalize_nulls, null_if_token

__all__ = [
    "MISSING_TOKENS", "is_missing", "normalize_nulls", "null_if_token",
    "is_valid_timestamp_text", "parse_timestamp", "parse_timestamp_or_fail",
    "days_between", "month_offset", "month_start", "to_date",
    "city_key", "normalize_state",
]
