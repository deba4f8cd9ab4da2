"""Numeric helpers for finiteness checks, exact integer division and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName, as_column

# Differences this small are floating-point noise and must not affect comparisons.
TOLERANCE = 1e-9

# At or above this magnitude, doubles are more than 0.1 apart, so rounding to tenths is a no-op.
_ROUND_TENTH_LIMIT = 2.0**49


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def normalize_zero(value: ColumnOrName) -> Column:
    """Normalize -0.0 to 0.0."""
    return as_column(value) + 0.0


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Floor-divide integers exactly, avoiding the precision loss of floating-point division."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def round_down(value: ColumnOrName, step: float) -> Column:
    """Round a double down to a multiple of ``step``. Exact when ``step`` is a power of two.

    Unlike ``floor``, this returns a double, so large values do not saturate at the maximum long.
    """
    value = as_column(value)
    remainder = value % step
    return normalize_zero(
        value - remainder - F.when(remainder < 0, step).otherwise(0.0)
    )


def round_tenth(value: ColumnOrName) -> Column:
    """Round a double's exact value to one decimal place, ties to even, normalizing -0.0 to 0.0.

    Spark's ``round`` and ``bround`` use the decimal representation, so they round 17.95 to 18.0
    even though the double is slightly below 17.95. Multiplying by ten can also create a false tie.
    Since 8x and 2x are exact, they give the product's rounding error, whose sign distinguishes
    true ties from false ones.
    """
    value = as_column(value)
    scaled = value * 10
    error = value * 2 - (scaled - value * 8)
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (error != 0)
    tenths = F.when(is_false_tie, scaled + F.signum(error) * 0.5).otherwise(
        F.rint(scaled)
    )
    return F.when(
        F.abs(value) < _ROUND_TENTH_LIMIT, normalize_zero(tenths / 10)
    ).otherwise(value)


def clamp(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def uniform_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in (0, 1).

    Unlike ``rand``, this is independent of partitioning, so task retries produce the same values.
    """
    top_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (top_bits + 0.5) / 2.0**52
