"""Numeric column expressions that propagate nulls and use null as the only missing value."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName, as_column


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. The range check excludes NaN as Spark orders it above infinity."""
    number = as_column(number)
    return F.when((number > -math.inf) & (number < math.inf), number)


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is positive, otherwise null."""
    return F.nullif(F.greatest(number, F.lit(0)), F.lit(0))


def clip(number: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``number`` to the given bounds. Null values stay null, and null bounds are ignored."""
    number = as_column(number)
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)


def round_half_even(number: ColumnOrName, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals by scaling, rounding and scaling back, as NumPy and pandas do."""
    if places == 0:
        return F.rint(number)
    scale = 10.0**places
    return F.rint(as_column(number) * scale) / scale


def to_fixed_point(number: ColumnOrName, places: int) -> Column:
    """Round and cast to decimal, so the value is written with a fixed scale and no scientific notation."""
    return round_half_even(number, places).try_cast(f"decimal(38,{places})")


def truncate_sum(number: ColumnOrName) -> Column:
    """Truncate a sum toward zero, first rounding off floating-point error that depends on summation order."""
    rounded = F.round(number, 9)
    return rounded - rounded % 1


def total(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(number), F.lit(0))


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(as_column(part) * 100.0, whole)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is 0."""
    return F.try_divide(as_column(current) - as_column(previous), previous) * 100


def is_close(
    left: ColumnOrName,
    right: ColumnOrName,
    relative: float = 1e-5,
    absolute: float = 1e-8,
) -> Column:
    """Check whether ``left`` is within tolerance of ``right``. Null-safe: null matches only null."""
    left, right = as_column(left), as_column(right)
    within_tolerance = F.abs(left - right) <= F.abs(right) * relative + absolute
    return left.eqNullSafe(right) | F.coalesce(within_tolerance, F.lit(False))
