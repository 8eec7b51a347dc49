"""Bounded-memory sketches for inputs where exact computation is too expensive."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.operators.joins import attach_scalars
from siftline.workspace import materialize

DEFAULT_RANK_ERROR = 0.001

# Spark's frequent-items summary holds at most 10,000 counters, two for each key that may be reported.
MIN_SUPPORTED_SHARE = 0.0002


def approx_quantiles(
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> list[Column]:
    """Return one aggregate per named quantile from a shared sketch, each accurate to ``rank_error * n`` ranks."""
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    # Merging per-task sketches can double the error of a single sketch.
    accuracy = math.ceil(2 / rank_error)
    estimates = F.percentile_approx(
        F.col(column).cast("double"), list(probabilities.values()), accuracy
    )
    return [
        F.get(estimates, index).alias(name) for index, name in enumerate(probabilities)
    ]


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that occur in at least ``min_share`` of the rows, with ``key_rows`` and ``all_rows``.

    The first pass uses a fixed number of counters (Misra-Gries) to find candidates with no false negatives.
    The second pass counts only the candidates, so the returned counts are exact.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {MIN_SUPPORTED_SHARE} and 1, not {min_share}"
        )
    summary = df.stat.freqItems([key], min_share / 2)
    candidates = summary.select(F.explode(summary.columns[0]).alias("_candidate"))
    # At most 2 / min_share candidates are broadcast. All other keys are grouped under null.
    counts = materialize(
        df.join(F.broadcast(candidates), F.col(key) == F.col("_candidate"), "left")
        .groupBy(F.col("_candidate").alias(key))
        .agg(F.count("*").alias("key_rows"))
    ).frame
    with_total = attach_scalars(counts, counts.agg(F.sum("key_rows").alias("all_rows")))
    return with_total.where(
        F.isnotnull(key) & (F.col("key_rows") / F.col("all_rows") >= min_share)
    )
