"""Ranks and running totals that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName
from siftline.operators.joins import join_null_safe
from siftline.workspace import Measured, checkpoint, materialize

MAX_SLICES = 20_000


def with_running_totals(
    table: DataFrame | Measured,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum column, including the current row, for each entry in ``amounts``.

    ``order`` should be unique within each group, and amounts should not be null. A table too large for
    one task is range-partitioned, so a large group spans many partitions. Each partition computes local
    running totals and adds the group's total from the preceding partitions as an offset.
    """
    table = materialize(table)
    if table.tasks == 1:
        window = _cumulative_window(groups, order)
        return table.frame.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same partitions.
    partitioned = table.frame.repartitionByRange(
        min(table.tasks, MAX_SLICES), *groups, *order
    )
    checkpointed = checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*groups, "_slice"]
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        checkpointed.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in amounts])
    )
    # Only a partition's first group can start in an earlier partition, so at most MAX_SLICES rows are broadcast.
    joined = join_null_safe(checkpointed, F.broadcast(offsets), partition_keys, "left")
    window = _cumulative_window(partition_keys, order)
    totals = {
        name: F.sum(amount).over(window) + F.coalesce(f"_carried_{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    return joined.withColumns(totals).select(*table.frame.columns, *amounts)


def with_row_number(
    table: DataFrame | Measured,
    order: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    name: str = "place",
    data_type: str = "int",
) -> DataFrame:
    """Number the rows of each group from 1 in the given order. Tied rows get distinct numbers."""
    numbered = with_running_totals(table, order, {name: F.lit(1)}, groups)
    return numbered.withColumn(name, F.col(name).cast(data_type))


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows per group, or overall if ungrouped, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only a few rows.
    """
    candidates = df if groups else df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return candidates.withColumn("place", row_number).where(F.col("place") <= limit)


def _cumulative_window(groups: Sequence[str], order: Sequence[ColumnOrName]):
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
