"""Column expressions for means and percentages.

Spark rounds a decimal quotient to a scale as low as six, so rounding it again for a report can
turn 12.344999 into 12.35. The ``rounded_`` expressions round exactly once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Spark decimals have a maximum precision of 38, and division keeps a scale of at least 6.
_MAX_PRECISION = 38
_MIN_SCALE = 6
_QUOTIENT_DIGITS = _MAX_PRECISION - _MIN_SCALE


def rounded_mean(column: str | Column, data_type: DecimalType) -> Column:
    """Aggregate function: return the rounded mean of non-null values, or null if there are none."""
    return rounded_quotient(F.sum(column), F.count(column), data_type)


def unrounded_mean(column: str | Column) -> Column:
    """Aggregate function: return the mean as a double. The exact sum makes it order-independent."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def rounded_quotient(total: Column, count: Column, data_type: DecimalType) -> Column:
    """Return ``total / count`` rounded to ``data_type``, or null if ``count`` is 0.

    ``total`` must be the sum of ``count`` values that each fit ``data_type``. With ``k`` extra
    digits of scale, Spark's native division can cause a double rounding error only if the count
    has more than ``k`` digits. Only such counts use the slower, verified path.
    """
    sum_integer_digits = min(data_type.precision + 10, _MAX_PRECISION) - data_type.scale
    extra_scale = max(_MAX_PRECISION - sum_integer_digits, _MIN_SCALE) - data_type.scale
    verified_quotient = _from_unscaled(
        _divide_and_round(total * 10**data_type.scale, count), data_type
    )
    is_small_count = count.between(1, 10 ** min(extra_scale, _MIN_SCALE) - 1)
    return F.when(is_small_count, (total / count).cast(data_type)).otherwise(
        verified_quotient
    )


def rounded_percent(part: Column, total: Column, data_type: DecimalType) -> Column:
    """Return rounded ``part / total * 100`` for scales up to eight; null unless ``total > 0``."""
    return _from_unscaled(
        _divide_and_round(part * 10 ** (data_type.scale + 4), total * 100), data_type
    )


def percent_change(before: Column, after: Column) -> Column:
    """Return the unrounded percent change from ``before`` to ``after``; null if ``before`` is 0."""
    return F.try_divide((after - before).cast("double"), before.cast("double")) * 100


def _divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Round the quotient to the nearest integer, multiplying back to correct double rounding."""
    abs_dividend = F.abs(dividend)
    estimate = (abs_dividend / (divisor * F.lit(Decimal(1)))).cast(
        DecimalType(_QUOTIENT_DIGITS, 0)
    )
    is_too_high = (estimate * 2 - 1) * divisor > abs_dividend * 2
    return F.when(
        divisor > 0,
        (estimate - is_too_high.cast("int")) * F.signum(dividend).cast("int"),
    )


def _from_unscaled(unscaled: Column, data_type: DecimalType) -> Column:
    narrowed = unscaled.cast(DecimalType(min(data_type.precision, _QUOTIENT_DIGITS), 0))
    return (narrowed * F.lit(Decimal(1).scaleb(-data_type.scale))).cast(data_type)
