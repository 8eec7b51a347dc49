"""Aggregations that return a fixed set of rows, even when the input is empty."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_rows(df: DataFrame, row_exprs: Iterable[Sequence[Column]]) -> DataFrame:
    """Return one row per list of global aggregates, in a single scan. All lists must use the same column names."""
    return df.agg(
        F.array(*(F.struct(*exprs) for exprs in row_exprs)).alias("rows")
    ).select(F.inline("rows"))


def fill_missing_keys(
    summary: DataFrame, key: str, values: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Return a summary row for each key in ``values``. Missing values are 0 in the ``zero`` columns, otherwise null."""
    expected_keys = summary.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return expected_keys.join(summary, key, "left").fillna(0, subset=list(zero))
