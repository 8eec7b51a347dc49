"""Reconciliation by key of two DataFrames that are expected to match."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Comparator = Callable[[Column, Column], Column]


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Comparator],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Full outer join on ``keys``, returning one row per key with ``<side>_<measure>`` columns and a ``verdict``.

    Each input must have at most one row per key, and the join is null-safe. ``measures`` maps each column
    name to a comparator that checks whether its left and right values match.
    """
    left_side, right_side = sides
    joined = _prefix_columns(left, left_side, [*keys, *measures]).join(
        _prefix_columns(right, right_side, [*keys, *measures]),
        [F.equal_null(f"{left_side}_{key}", f"{right_side}_{key}") for key in keys],
        "full",
    )
    checks = (
        compare(F.col(f"{left_side}_{name}"), F.col(f"{right_side}_{name}"))
        for name, compare in measures.items()
    )
    return joined.select(
        *(
            F.coalesce(f"{left_side}_{key}", f"{right_side}_{key}").alias(key)
            for key in keys
        ),
        *(f"{side}_{name}" for name in measures for side in sides),
        verdict(
            f"_in_{left_side}", f"_in_{right_side}", reduce(and_, checks), sides
        ).alias("verdict"),
    )


def verdict(
    left: str, right: str, is_match: Column, sides: tuple[str, str] = ("left", "right")
) -> Column:
    """Return ``<side>_only`` if only that side's column is non-null, otherwise ``match`` or ``differs``."""
    return (
        F.when(F.isnotnull(left) & F.isnull(right), f"{sides[0]}_only")
        .when(F.isnull(left) & F.isnotnull(right), f"{sides[1]}_only")
        .when(is_match, "match")
        .otherwise("differs")
    )


def _prefix_columns(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(F.col(name).alias(f"{side}_{name}") for name in columns),
        F.lit(True).alias(f"_in_{side}"),
    )
