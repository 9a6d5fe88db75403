"""Lenient numeric parsing: invalid or non-finite values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

# Matching strings skip the cast: failed casts are slow, and Spark would accept "1d" or "0x1p3".
_NON_NUMERIC_PATTERN = r"[^0123456789.eE+\- \t\r\n]"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is an integer string with no fractional part or exponent."""
    return F.coalesce(text.rlike(_INTEGER_PATTERN), F.lit(False))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it is invalid or overflows ``data_type``."""
    return text.try_cast(data_type)


def is_number(value: Column) -> Column:
    """Return whether ``parse_number`` can parse ``value``."""
    return (F.abs(_as_double(value)) < math.inf).eqNullSafe(True)


def parse_number(value: Column) -> Column:
    """Parse a string or number as a finite double. Allows surrounding whitespace and exponents."""
    parsed = _as_double(value)
    # Two references in the condition trigger subexpression elimination, so Spark parses only once.
    return F.when((parsed > -math.inf) & (parsed < math.inf), parsed)


def round_to_type(value: Column, parsed: Column, data_type: NumericType) -> Column:
    """Round ``value`` to ``data_type``, half away from zero, returning null on overflow.

    ``parsed`` must be ``parse_number(value)``. The result is cast from the original ``value`` to
    avoid floating-point precision loss.
    """
    exact_value = F.when(parsed == 0, "0").when(
        parsed.isNotNull(), value.cast("string")
    )
    if isinstance(data_type, IntegralType):
        exact_value = exact_value.try_cast(DecimalType(38, 0))
    return exact_value.try_cast(data_type)


def _as_double(value: Column) -> Column:
    text = value.cast("string")
    return F.when(~text.rlike(_NON_NUMERIC_PATTERN), text).try_cast("double")
