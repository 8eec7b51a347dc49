"""Interquartile range (IQR) outlier detection: fences, clamping summaries and box plot statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import clip, total
from siftline.operators.distribution import COLUMN_NAME, QUARTILES, Distribution
from siftline.operators.joins import attach_statistics
from siftline.workspace import Measured

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def with_fences(quartiles: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` at ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * multiplier
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def iqr_fences(
    distribution: Distribution, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return ``n``, the exact ``q1`` and ``q3``, and the fences for each group with non-null values."""
    return with_fences(distribution.quantiles(q1=0.25, q3=0.75), multiplier)


def summarize_clamping(
    distribution: Distribution, fences: DataFrame | Measured
) -> DataFrame:
    """Return each group's fences, outlier counts, and mean before and after clamping."""
    value = F.col("value")
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    clamped = clip(value, lower, upper)
    n = _count_where(F.isnotnull(value))
    return (
        attach_statistics(distribution.counts, fences, distribution.groups)
        .groupBy(*distribution.groups, "q1", "q3", "lower_fence", "upper_fence")
        .agg(
            n.alias("n"),
            _count_where(value < lower).alias("below"),
            _count_where(value > upper).alias("above"),
            F.try_divide(F.sum(value * F.col("weight")), n).alias("mean_before"),
            F.try_divide(F.sum(clamped * F.col("weight")), n).alias("mean_after"),
        )
    )


def audit_clamped_rows(
    clamped_df: DataFrame,
    fences: DataFrame | Measured,
    columns: Sequence[str],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Audit clamped rows, returning the min, max and out-of-bounds count (``outside_after``) per ``column_name``.

    The same scan also counts the true values of each boolean column in ``flags``.
    """
    unpivoted = clamped_df.unpivot(list(flags), list(columns), COLUMN_NAME, "value")
    return (
        attach_statistics(unpivoted, fences, [COLUMN_NAME])
        .groupBy(COLUMN_NAME)
        .agg(
            F.min("value").alias("min_after"),
            F.max("value").alias("max_after"),
            F.expr(
                "count_if(value NOT BETWEEN lower_fence AND upper_fence) AS outside_after"
            ),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )


def box_stats(
    df: DataFrame, column: str, groups: Sequence[str] = (), tolerance: float = 0.0
) -> DataFrame:
    """Compute box plot statistics for each group with non-null values.

    The whiskers are the min and max values inside the fences, and ``outliers`` counts the values outside.
    A value within ``tolerance`` of a fence is treated as inside.
    """
    value = F.col("value")
    is_inlier = value.between(
        F.col("lower_fence") - tolerance, F.col("upper_fence") + tolerance
    )
    aggregates = [
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        _count_where(~is_inlier).alias("outliers"),
    ]
    part_stats = (
        with_fences(part.with_quantiles(**QUARTILES))
        .groupBy(*groups, "n", *QUARTILES)
        .agg(*aggregates)
        for part in Distribution.of(df, column, groups).parts()
    )
    return reduce(DataFrame.union, part_stats)


def _count_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("weight")))
