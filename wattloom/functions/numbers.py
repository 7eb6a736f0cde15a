"""Numeric column helpers: finiteness checks, rounding and aggregations over arrays of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN or infinite values, else true. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(F.abs(value) < math.inf, column(value))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value <= 0, 0.0).otherwise(value)


def fast_round(value: Column | str, decimals: int) -> Column:
    """Round with the same result as Spark's ``round``, but several times faster.

    Spark rounds a double via its decimal string representation. That only affects values near a
    rounding tie, so all other values are rounded in floating point.
    """
    scale = 10.0**decimals
    scaled = column(value) * scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return F.when(column(total) > 0, 100.0 * column(part) / column(total))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array with no null elements, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def transform_with_scalar(values: Column | str, scalar: Column | str, func) -> Column:
    """Apply ``func`` to each array element and a per-row scalar.

    A column captured by a ``transform`` lambda may be inlined and re-evaluated for each
    element; passing it as a second array evaluates it only once.
    """
    return F.zip_with(values, F.array_repeat(scalar, F.array_size(values)), func)
