"""Numbers from the free text fields of session logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def is_decimal_text(text: Column) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number; false for null."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_TEXT), F.lit(False))


def byte_count(text: Column) -> Column:
    """A byte count as a double: the decimal number in the text, else 0.

    Null, empty text, 'NaN', 'inf', hex, '1d', '1,024' and other junk give 0;
    negative values stay as they are. Spark's own cast would accept some of
    these ('NaN', '1d'), so the text is screened by pattern first.
    """
    trimmed = F.trim(text)
    return F.when(is_decimal_text(text), trimmed.try_cast("double")).otherwise(F.lit(0.0))


def integer_or_null(text: Column) -> Column:
    """The integer written in the text as a bigint, or null when it is not an integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with an exact-zero denominator replaced by 1."""
    return numerator / F.when(denominator == 0, F.lit(1.0)).otherwise(denominator)


def symmetric_log(value: Column) -> Column:
    """The inverse hyperbolic sine, which grows like a logarithm on both sides of zero.

    Spark's own function gives minus infinity from about -7e7 downwards, so it only sees the value's size.
    """
    return F.signum(value) * F.asinh(F.abs(value))
