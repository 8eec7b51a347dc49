"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def one_based_indices(count: Column) -> Column:
    """Return the array 1, 2, ..., ``count``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks to limit copying on long arrays.
    """

    def add_number(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + x))

    def add_block(acc: Column, block: Column) -> Column:
        block_sums = F.aggregate(block, F.slice(acc, -1, 1), add_number)
        return F.concat(acc, F.slice(block_sums, 2, _SUM_BLOCK_SIZE))

    def sum_in_blocks(array: Column) -> Column:
        num_blocks = F.ceil(F.size(array) / _SUM_BLOCK_SIZE).cast("int")
        blocks = F.transform(
            one_based_indices(num_blocks),
            lambda i: F.slice(array, (i - 1) * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        )
        return F.slice(
            F.aggregate(blocks, F.array(F.lit(0)).cast("array<int>"), add_block),
            2,
            F.size(array),
        )

    return let(numbers, sum_in_blocks)
