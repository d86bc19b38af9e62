"""Column expressions used across the jobs: all built-in Spark functions."""

from trafficsentry.functions.names import switch_code
from trafficsentry.functions.numbers import byte_count, is_decimal_text, integer_or_null, safe_ratio, symmetric_log
from trafficsentry.functions.strptime import parse_with_formats, strptime_column, validate_format
from trafficsentry.functions.timeparts import epoch_seconds_of_ntz, hour_number, truncate_to_hour

__all__ = [
    "switch_code",
    "byte_count",
    "is_decimal_text",
    "integer_or_null",
    "safe_ratio",
    "symmetric_log",
    "parse_with_formats",
    "strptime_column",
    "validate_format",
    "epoch_seconds_of_ntz",
    "hour_number",
    "truncate_to_hour",
]
