"""Median imputation and winsorization using global or per-group column statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import clip
from siftline.operators.distribution import COLUMN_NAME
from siftline.operators.joins import attach_statistics
from siftline.workspace import Measured


def impute_medians(
    df: DataFrame,
    medians: DataFrame | Measured,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` from ``medians``, which has one ``median`` per group and ``column_name``.

    See ``lookup_join`` for ``key_counts``.
    """
    return _transform_with_statistics(
        df, medians, columns, groups, ["median"], F.coalesce, key_counts
    )


def winsorize(
    df: DataFrame,
    fences: DataFrame | Measured,
    columns: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Clamp ``columns`` to the fences for their group and ``column_name``. No rows are dropped.

    Nulls are preserved, and rows whose group has no fences are unchanged.
    """
    return _transform_with_statistics(
        df, fences, columns, groups, ["lower_fence", "upper_fence"], clip
    )


def _transform_with_statistics(
    df: DataFrame,
    statistics: DataFrame | Measured,
    columns: Sequence[str],
    groups: Sequence[str],
    stat_names: Sequence[str],
    transform: Callable[..., Column],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Replace each column with ``transform(column, *column_stats)``, using a single join for all columns."""
    aliases = {
        (column, stat): f"_{column}_{stat}" for column in columns for stat in stat_names
    }
    is_measured = isinstance(statistics, Measured)
    group_stats = (
        (statistics.frame if is_measured else statistics)
        .groupBy(*groups)
        .agg(
            *(
                F.max(F.when(F.col(COLUMN_NAME) == column, F.col(stat))).alias(alias)
                for (column, stat), alias in aliases.items()
            )
        )
    )
    joined = attach_statistics(
        df,
        statistics.derive(group_stats) if is_measured else group_stats,
        groups,
        key_counts,
    )
    transformed_cols = {
        column: transform(
            F.col(column), *(F.col(aliases[column, stat]) for stat in stat_names)
        )
        for column in columns
    }
    return joined.withColumns(transformed_cols).drop(*aliases.values())
