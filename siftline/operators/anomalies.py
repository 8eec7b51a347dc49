"""Z-score anomaly detection for time series, using the sample standard deviation.

Input series must already be aggregated to one row per group and day or hour. Group size is therefore
bounded by the time range, regardless of the number of source rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftline.functions.numeric import total
from siftline.operators.joins import attach_scalars
from siftline.operators.ranking import with_running_totals
from siftline.workspace import Measured, materialize

DEFAULT_Z_LIMIT = 2.0

# Floating-point sums depend on the order of addition. Relative differences below this tolerance are treated as
# rounding error, so a constant series has no variance and a score exactly at the threshold still meets it.
RELATIVE_TOLERANCE = 1e-13


def with_z_scores(
    series: DataFrame | Measured,
    value_col: str,
    groups: Sequence[str] = (),
    limit: float = DEFAULT_Z_LIMIT,
) -> DataFrame:
    """Add a per-group ``z_score`` and a ``direction``: spike or drop if ``abs(z_score) >= limit``, otherwise null.

    The score is 0 for every row of a constant or single-point group.
    """
    mean = F.avg(value_col)
    stddev = F.stddev_samp(value_col)
    if groups:
        window = Window.partitionBy(*groups)
        df = series.frame if isinstance(series, Measured) else series
        df = df.withColumns(
            {"_mean": mean.over(window), "_deviation": stddev.over(window)}
        )
    else:
        df = materialize(series).frame
        df = attach_scalars(df, df.agg(mean.alias("_mean"), stddev.alias("_deviation")))

    score = F.when(
        _has_variance(), (F.col(value_col) - F.col("_mean")) / F.col("_deviation")
    ).otherwise(0.0)
    direction = F.when(score >= _effective_z_limit(limit), "spike").when(
        score <= -_effective_z_limit(limit), "drop"
    )
    return df.withColumns({"z_score": score, "direction": direction}).drop(
        "_mean", "_deviation"
    )


def find_anomalies(
    series: DataFrame | Measured,
    value_col: str,
    groups: Sequence[str] = (),
    limit: float = DEFAULT_Z_LIMIT,
) -> DataFrame:
    """Return the rows that ``with_z_scores`` flags as spikes or drops."""
    return with_z_scores(series, value_col, groups, limit).where(
        F.isnotnull("direction")
    )


def find_anomalies_iteratively(
    series: DataFrame, value_col: str, groups: Sequence[str], limit: float
) -> DataFrame:
    """Apply sigma clipping to each group, removing anomalies and rescoring until none remain.

    A large spike inflates the standard deviation and masks smaller ones. Returns the removed points, each
    with the ``round_no`` that removed it and its ``z_score`` in that round. Groups converge independently
    within one shuffle, which avoids rerunning Spark jobs until the slowest group converges.
    """
    threshold = _effective_z_limit(limit)

    def find_group_anomalies(points: pa.Table) -> pa.Table:
        round_numbers, scores = _sigma_clip(points[value_col].to_numpy(), threshold)
        scored = points.append_column(
            "round_no", pa.array(round_numbers)
        ).append_column("z_score", pa.array(scores))
        return scored.filter(pa.array(round_numbers > 0))

    schema = (
        StructType(list(series.schema))
        .add("round_no", "integer")
        .add("z_score", "double")
    )
    # In a group of n points, |z| is always below sqrt(n), so small groups can be filtered out in the JVM.
    sized_df = series.withColumn(
        "_points", F.count("*").over(Window.partitionBy(*groups))
    )
    return (
        sized_df.where(F.col("_points") > limit**2)
        .drop("_points")
        .groupBy(*groups)
        .applyInArrow(find_group_anomalies, schema)
    )


def count_expanding_anomalies(
    series: DataFrame | Measured,
    time_col: str,
    value_col: str,
    limit: float = DEFAULT_Z_LIMIT,
) -> DataFrame:
    """Count the ``anomalies`` in the expanding window that ends at each point in time.

    Each prefix has its own mean and standard deviation, and therefore its own lower and upper bounds. To avoid
    a quadratic self-join, the series is split into aligned blocks of 1, 2, 4, ... points. A prefix decomposes
    into one block per set bit of its length. Sorting a block's points together with the bounds of the prefixes
    that use it gives the number of out-of-bounds points. The total cost is ``O(n log n)``.
    """
    series = materialize(series)
    prefixes = materialize(
        _compute_expanding_bounds(series, time_col, value_col, limit)
    ).frame
    levels = F.explode(
        F.sequence(F.lit(0), F.lit(max(series.rows.bit_length() - 1, 0)))
    )
    by_level = prefixes.withColumn("level", levels)

    # On ties, upper bounds sort before the points and lower bounds after, so points equal to a bound are counted.
    points = by_level.selectExpr(
        "level", "shiftright(length - 1, level) AS block", "value", "0 AS side"
    )
    bounds = by_level.where(
        "lower IS NOT NULL AND getbit(length, level) = 1"
    ).selectExpr(
        "level",
        "shiftright(length, level) - 1 AS block",
        time_col,
        "stack(2, upper, -1, lower, 1) AS (value, side)",
    )
    running_counts = with_running_totals(
        points.unionByName(bounds, allowMissingColumns=True),
        order=["value", "side", time_col],
        amounts={"points_before": F.expr("IF(side = 0, 1, 0)")},
        groups=["level", "block"],
    )
    anomaly_counts = running_counts.where("side != 0").selectExpr(
        time_col,
        "IF(side = 1, points_before, shiftleft(1L, level) - points_before) AS beyond",
    )
    padded_counts = anomaly_counts.unionByName(
        prefixes.select(time_col), allowMissingColumns=True
    )
    return padded_counts.groupBy(time_col).agg(total("beyond").alias("anomalies"))


def _compute_expanding_bounds(
    series: Measured, time_col: str, value_col: str, limit: float
) -> DataFrame:
    """Return each point's ``value`` with the ``length`` and bounds (null if constant) of its expanding window."""
    # Center the sums on the first point, which is in every prefix, to avoid catastrophic cancellation.
    with_origin = attach_scalars(
        series.frame,
        series.frame.agg(F.min_by(value_col, time_col).cast("double").alias("_origin")),
    )
    offset = F.col(value_col) - F.col("_origin")
    sums = with_running_totals(
        series.derive(with_origin),
        [time_col],
        {"length": F.lit(1), "_first": offset, "_second": offset * offset},
    )
    moments = sums.withColumns(
        {
            "_mean": F.expr("_origin + _first / length"),
            "_deviation": F.expr(
                "sqrt(try_divide(greatest(_second - _first * _first / length, 0), length - 1))"
            ),
        }
    )
    margin = F.when(_has_variance(), F.col("_deviation") * _effective_z_limit(limit))
    return moments.select(
        time_col,
        "length",
        F.col(value_col).cast("double").alias("value"),
        (F.col("_mean") - margin).alias("lower"),
        (F.col("_mean") + margin).alias("upper"),
    )


def _has_variance() -> Column:
    return F.col("_deviation") > F.abs("_mean") * RELATIVE_TOLERANCE


def _effective_z_limit(limit: float) -> float:
    if limit <= 0:
        raise ValueError(f"The anomaly limit must be above 0, not {limit}")
    return limit * (1 - RELATIVE_TOLERANCE)


def _sigma_clip(values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the round in which each value was removed (0 if never) and its z-score in that round."""
    round_numbers = np.zeros(len(values), np.int32)
    scores = np.zeros(len(values))
    remaining = np.arange(len(values))
    while len(remaining) > 1:
        mean = values[remaining].mean()
        stddev = values[remaining].std(ddof=1)
        if not stddev > abs(mean) * RELATIVE_TOLERANCE:
            break
        scores[remaining] = (values[remaining] - mean) / stddev
        is_anomaly = np.abs(scores[remaining]) >= threshold
        if not is_anomaly.any():
            break
        round_numbers[remaining[is_anomaly]] = round_numbers.max() + 1
        remaining = remaining[~is_anomaly]
    return round_numbers, scores
