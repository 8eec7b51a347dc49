"""A bounded-size Bloom filter built from DataFrame functions, used to filter out non-matching rows before a shuffle.

Each key sets a few bits of one 64-bit block (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007), so building the filter is a plain aggregation and probing it is a single broadcast join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.workspace import Measured

# Maximum number of rows (two longs each) in the broadcast filter, regardless of the number of keys.
MAX_BLOCKS = 1 << 20
# Above this many keys the false positive rate exceeds 50%, and the filter is no longer worth its cost.
MAX_USEFUL_KEYS = 32 * MAX_BLOCKS
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    probe_side: DataFrame,
    build_side: Measured,
    keys: Sequence[str],
    max_blocks: int = MAX_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_side`` into rows whose ``keys`` may be in ``build_side`` and rows whose keys definitely are not.

    Each row appears in exactly one output, and none is shuffled. Matching is null-safe, and the keys must have the
    same types on both sides. The false positive rate is about 1% until the filter reaches ``max_blocks``.
    """
    key_hash = F.xxhash64(*keys)
    num_blocks = min(max_blocks, 1 + build_side.rows // _KEYS_PER_BLOCK)
    block_id = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_blocks))
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY)),
    )
    bloom = build_side.frame.groupBy(block_id.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = probe_side.join(F.broadcast(bloom), block_id == F.col("_block"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_contain).drop(*bloom.columns), probed.where(
        ~might_contain
    ).drop(*bloom.columns)


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six-bit slice of ``key_hash`` at ``hash_index``."""
    bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
