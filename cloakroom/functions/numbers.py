"""Rounding and bucketing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MAX_DECIMAL_DIGITS = 38


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(value.cast("double")) < float("inf")


def round_half_away(value: Column) -> Column:
    """Round a double to the nearest integer, with ties rounded away from zero.

    Equivalent to Spark's ``round``, but avoids allocating a ``BigDecimal`` for every value.
    """
    rounded_half_even = F.rint(value)
    is_tie = F.abs(value - rounded_half_even) == 0.5
    return F.when(is_tie, value + F.signum(value) * 0.5).otherwise(rounded_half_even)


def bucket(value: Column, width: int | Column) -> Column:
    """Round a number to the nearest multiple of ``width``, as a double.

    Ties round away from zero. Null, NaN and infinities are preserved; -0.0 is normalized to 0.0.
    """
    step = width if isinstance(width, Column) else float(abs(width))
    return round_half_away(value.cast("double") / step) * step + 0.0


def bucket_decimal(value: Column, width: int, scale: int) -> Column:
    """Round a decimal exactly to the nearest multiple of ``width``, preserving its scale.

    Uses the remainder because decimal division drops trailing digits of high-precision values.
    """
    step = abs(width)
    half_step = F.lit(Decimal(step) / 2)
    full_step = F.lit(Decimal(step))
    remainder = value % full_step
    truncated = (value - remainder).cast(DecimalType(MAX_DECIMAL_DIGITS, 0))
    carry = (
        F.when(remainder >= half_step, full_step)
        .when(remainder <= -half_step, -full_step)
        .otherwise(0)
    )
    return (truncated + carry).cast(DecimalType(MAX_DECIMAL_DIGITS, scale))


def truncate_to_half_step(value: Column, width: int) -> Column:
    """Truncate a number toward zero to a multiple of ``width / 2``.

    The result falls in the same bucket as the input for ``width`` and every multiple of it, so
    row counts can be pre-aggregated by half step and reused to evaluate many candidate widths.
    """
    number = value.cast("double")
    return F.when(is_finite(number), number - number % (width / 2)).otherwise(number)
