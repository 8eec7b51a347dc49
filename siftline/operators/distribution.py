"""Exact medians and quartiles for groups of any size.

Spark's exact ``percentile`` collects all of a group's values in one task. This module first aggregates rows
to a count per distinct value. If the counts are still too large for one task, it uses bucketed selection
instead of a full sort: values are split into range buckets, the bucket totals identify which buckets contain
the target ranks, and only the values in those buckets are sorted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siftline.operators.joins import attach_statistics, lookup_join
from siftline.workspace import Measured, materialize, measure_table, store

COLUMN_NAME = "column_name"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per unit on the log scale. The first resolution, with buckets under 1% wide, usually suffices.
# Oversized buckets are split at the next resolution; at the last, a bucket spans only a few thousand doubles.
_RESOLUTIONS = (2**7, 2**19, 2**31, 2**43)
# Strict lower bound on the natural logarithm of any positive double.
_MIN_LOGARITHM = -745

# A group is small if this many groups of its size fit in one task, which limits skew when groups share a task.
_GROUPS_PER_TASK = 10


@dataclass(frozen=True)
class Distribution:
    """Frequency distribution of values per group.

    ``counts`` has the group columns, ``value`` and ``weight``; a null value holds the missing count. If a group
    may be too large for one task, ``outline`` is a histogram: the same table with each bucket's ``rows`` merged.
    """

    counts: DataFrame
    groups: tuple[str, ...]
    outline: Measured | None = None

    @classmethod
    def of(
        cls, df: DataFrame, column: str, groups: Sequence[str] = ()
    ) -> "Distribution":
        """Compute value counts for one column, whose values must be finite numbers or null."""
        counts = df.groupBy(*groups, F.col(column).alias("value")).agg(
            F.count("*").alias("weight")
        )
        return cls.from_counts(measure_table(store(counts, "counts")), groups)

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
    ) -> "Distribution":
        """Compute value counts for several columns in one scan. ``column_name`` becomes the last group column."""
        unpivoted = df.unpivot(list(groups), list(columns), COLUMN_NAME, "value")
        return cls.of(unpivoted, "value", [*groups, COLUMN_NAME])

    @classmethod
    def from_counts(cls, counts: Measured, groups: Sequence[str]) -> "Distribution":
        if counts.tasks == 1:
            return cls(counts.frame, tuple(groups))
        histogram = _merge_into_buckets(
            counts.frame.withColumn("rows", F.lit(1)), groups, _slice(_RESOLUTIONS[0])
        )
        return cls(counts.frame, tuple(groups), materialize(histogram.drop("slice")))

    def where(self, condition: Column) -> "Distribution":
        """Filter groups by a condition on the group columns."""
        return self._changed(lambda counts: counts.where(condition))

    def relabelled(self, group_col: str, label: Column) -> "Distribution":
        """Replace a group column with ``label``, merging groups that get the same label."""
        return self._changed(lambda counts: counts.withColumn(group_col, label))

    def pooled(self, *groups: str) -> "Distribution":
        """Roll up the distribution to a subset of its group columns."""
        return replace(
            self._changed(lambda counts: counts.drop(*set(self.groups) - set(groups))),
            groups=groups,
        )

    def filled(self, medians: Measured) -> "Distribution":
        """Return the distribution after imputing nulls with their group's median, without rescanning the source."""

        def impute(counts: DataFrame) -> DataFrame:
            joined = attach_statistics(counts, medians, self.groups)
            return joined.withColumn("value", F.coalesce("value", "median")).select(
                *counts.columns
            )

        return self._changed(impute)

    def parts(self) -> list["Distribution"]:
        """Split into small and large groups if a long tail makes even the histogram large; else return ``[self]``."""
        if self.outline is None or self.outline.tasks == 1 or not self.groups:
            return [self]
        sizes = self.outline.frame.groupBy(*self.groups).agg(
            F.sum("rows").alias("_size")
        )
        large_groups = materialize(
            sizes.where(F.col("_size") > self.outline.task_rows // _GROUPS_PER_TASK)
        )

        def filter_groups(condition: Column) -> "Distribution":
            return self._changed(
                lambda counts: lookup_join(counts, large_groups, self.groups)
                .where(condition)
                .drop("_size")
            )

        return [
            replace(filter_groups(F.isnull("_size")), outline=None),
            filter_groups(F.isnotnull("_size")),
        ]

    def medians(self) -> Measured:
        """Return ``n`` and ``median`` per group, materialized for use as a lookup table."""
        return materialize(self.quantiles(median=0.5))

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return the count ``n`` and a quantile column for each named probability ``p``, per group with values.

        Quantiles are linearly interpolated at position ``p * (n - 1)`` of the sorted non-null values.
        """
        return reduce(
            DataFrame.union, (part._quantiles(probabilities) for part in self.parts())
        )

    def with_quantiles(self, **probabilities: float) -> DataFrame:
        """Return the non-null value counts with their group's ``quantiles`` added as columns."""
        if self.outline is not None:
            return attach_statistics(
                self._values, self._quantiles(probabilities), self.groups
            )
        window = _value_ordered_window(self.groups, Window.unboundedFollowing)
        quantiles = {
            name: _interpolate_quantile(probability, window)
            for name, probability in probabilities.items()
        }
        return (
            _with_cumulative_weights(self._values, self.groups)
            .withColumns(quantiles)
            .drop("through")
        )

    def _quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        if self.outline is None:
            percentiles = F.percentile(
                "value", list(probabilities.values()), F.col("weight")
            )
            quantiles = (
                F.get(percentiles, index).alias(name)
                for index, name in enumerate(probabilities)
            )
            return self._values.groupBy(*self.groups).agg(
                F.sum("weight").alias("n"), *quantiles
            )
        quantiles = (
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
        return (
            self._values_around(probabilities.values())
            .groupBy(*self.groups)
            .agg(F.max("n").alias("n"), *quantiles)
        )

    def _values_around(self, probabilities: Collection[float]) -> DataFrame:
        """Use the histogram to select candidate values that bracket the quantiles and fit in one task per group.

        Each row has its group's size ``n`` and its cumulative count within the group, ``through``.
        """
        groups = self.groups
        histogram = self.outline.frame.where(F.isnotnull("value"))
        buckets = _with_cumulative_weights(
            _merge_into_buckets(histogram, groups, _slice(_RESOLUTIONS[0])), groups
        )
        for resolution, next_resolution in pairwise([*_RESOLUTIONS, None]):
            matching = buckets.where(_contains_quantile_rank(probabilities))
            targets = materialize(
                matching.select(
                    *groups, "slice", "n", "rows", F.expr("through - weight AS before")
                )
            )
            bucketed = self._values.withColumn("slice", _slice(resolution))
            candidates = lookup_join(bucketed, targets, [*groups, "slice"]).where(
                F.isnotnull("n")
            )
            if (
                next_resolution is None
                or targets.frame.where(F.col("rows") > targets.task_rows).isEmpty()
            ):
                break
            buckets = _refine_buckets(candidates, groups, _slice(next_resolution))
        return _refine_buckets(candidates, groups, F.col("value"))

    @property
    def _values(self) -> DataFrame:
        return self.counts.where(F.isnotnull("value"))

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Distribution":
        histogram = self.outline and self.outline.derive(transform(self.outline.frame))
        return replace(self, counts=transform(self.counts), outline=histogram)


def describe(distribution: Distribution) -> DataFrame:
    """Return ``n``, ``mean``, sample ``stddev``, min, max and exact quartiles per group with non-null values."""
    groups = distribution.groups
    values = distribution.with_quantiles(**QUARTILES)
    summary = values.groupBy(*groups, "n", *QUARTILES).agg(
        *moments_around_median(F.col("value")),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stddev = F.sqrt(F.try_divide("squared_deviations", F.col("n") - 1)).alias("stddev")
    return summary.select(
        *groups, "n", "mean", stddev, "min_value", *QUARTILES, "max_value"
    )


def moments_around_median(value: Column) -> list[Column]:
    """Build the ``mean`` and ``squared_deviations`` aggregates for rows with ``weight`` and ``median`` columns.

    The median is within one standard deviation of the mean, so centering on it avoids catastrophic cancellation.
    """
    weight = F.col("weight")
    offset = value - F.col("median")
    count = F.sum(weight)
    offset_sum = F.sum(offset * weight)
    sum_of_squares = F.sum(offset * offset * weight)
    return [
        (F.max("median") + offset_sum / count).alias("mean"),
        (sum_of_squares - offset_sum * (offset_sum / count)).alias(
            "squared_deviations"
        ),
    ]


def _slice(resolution: int) -> Column:
    """Return an order-preserving bucket ID for ``value``, with bucket widths proportional to its magnitude."""
    return F.expr(
        f"IF(value = 0, 0, floor(signum(value) * (ln(abs(value)) + {-_MIN_LOGARITHM}) * {resolution}))"
    )


def _merge_into_buckets(
    counts: DataFrame, keys: Sequence[str], bucket_id: Column
) -> DataFrame:
    """Aggregate to one row per key and bucket (``slice``), represented by its minimum value."""
    aggregates = [
        F.min("value").alias("value"),
        F.sum("weight").alias("weight"),
        F.sum("rows").alias("rows"),
    ]
    return counts.groupBy(*keys, bucket_id.alias("slice")).agg(*aggregates)


def _value_ordered_window(groups: Sequence[str], frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_cumulative_weights(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add each group's inclusive cumulative weight as ``through`` and its total weight as ``n``."""
    running_window = _value_ordered_window(groups, Window.currentRow)
    full_window = _value_ordered_window(groups, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "through": F.sum("weight").over(running_window),
            "n": F.sum("weight").over(full_window),
        }
    )


def _refine_buckets(
    candidates: DataFrame, groups: Sequence[str], sub_bucket_id: Column
) -> DataFrame:
    """Split buckets into sub-buckets, offsetting cumulative weights by the weight ``before`` the parent bucket."""
    sub_buckets = _merge_into_buckets(
        candidates.withColumn("rows", F.lit(1)), [*groups, "n", "before"], sub_bucket_id
    )
    cumulative_weight = F.sum("weight").over(
        _value_ordered_window([*groups, "before"], Window.currentRow)
    )
    return sub_buckets.withColumn("through", F.col("before") + cumulative_weight)


def _contains_quantile_rank(probabilities: Collection[float]) -> Column:
    """Check whether a row's cumulative weight range contains either of the two ranks that bracket a quantile."""
    positions = (f"{probability}D * (n - 1)" for probability in probabilities)
    return F.expr(
        " OR ".join(
            f"(through > floor({pos}) AND through - weight <= ceil({pos}))"
            for pos in positions
        )
    )


def _interpolate_quantile(
    probability: float, window: WindowSpec | None = None
) -> Column:
    """Interpolate a quantile from rows with cumulative weights, as an aggregate or over a window."""
    position = f"{probability}D * (n - 1)"
    aggregates = (
        F.expr(f"min(IF(through > floor({position}), value, NULL))"),
        F.expr(f"min(IF(through > ceil({position}), value, NULL))"),
        F.expr(f"max({position} - floor({position}))"),
    )
    lower, upper, fraction = (
        aggregate.over(window) if window else aggregate for aggregate in aggregates
    )
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
