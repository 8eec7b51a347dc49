"""Code lengths from context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained on the whole corpus.

Each byte is modelled as eight binary decisions. Each decision, identified by its bit prefix, has a tree whose nodes are
the contexts of 0 to ``depth`` preceding bytes. A node's Krichevsky-Trofimov (KT) estimate is mixed with that of its
children, weighted by the likelihood each assigns to the node's training bits.

An n-gram packs a byte and its context into one integer: the byte in the low bits, then the context, with the most
recent byte highest. Spark counts the n-grams and splits the trees into two-level tiers. A tier's subtree has at most
256 ** 3 n-grams regardless of corpus size, so it fits in one task. Evidence propagates bottom-up, mixtures top-down.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.arrays import (
    to_list_array,
    find_equal_runs,
    sizes_to_offsets,
    concat_ranges,
)
from siftline.llm.documents import DOCUMENT_KEY, parts
from siftline.llm.key_tables import (
    DEFAULT_BROADCAST_BYTES,
    KeyExtractor,
    count_keys,
    sum_over_keys,
)
from siftline.llm.words import LOWERCASE_TABLE, Words, byte_ngrams
from siftline.workspace import store

MAX_DEPTH = 6
# Sentinel byte that never occurs in UTF-8. Pads the context at the start of a text and is encoded as end-of-text.
BOUNDARY = 0xFF
_LEVELS_PER_TIER = 2
_GRAMS_PER_GROUP = 4_096


def compute_code_lengths(
    train_df: DataFrame,
    eval_df: DataFrame | None = None,
    depth: int = 4,
    normalize: bool = True,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Fit on ``train_df`` and score both inputs, returning ``DOCUMENT_KEY``, ``n_bytes``, ``bits``, ``bits_per_byte``.

    The model is not updated during scoring. With ``normalize``, text is split into words, each ASCII-lowercased and
    followed by one space. The end-of-text marker counts as a byte, so null or empty text has one byte. Duplicate rows
    each contribute to training and each get an output row. Without training data, every byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(
            f"depth must be from 0 to {MAX_DEPTH}, so that a gram fits into a long"
        )
    extractor = KeyExtractor(
        "long", partial(_extract_ngrams, depth=depth, normalize=normalize)
    )
    docs_df = train_df.select("doc_id", "text")
    counts_df = count_keys(train_df, extractor).withColumn("trained", F.col("count"))
    if eval_df is not None:
        docs_df = docs_df.unionByName(eval_df.select("doc_id", "text"))
        combined_df = counts_df.unionByName(
            count_keys(eval_df, extractor).withColumn("trained", F.lit(0))
        )
        counts_df = combined_df.groupBy("key").agg(
            F.sum("count").alias("count"), F.sum("trained").alias("trained")
        )
    counts_df = store(counts_df, "gram-counts")

    leaves_df = counts_df.select("key", "trained")
    bits = F.aggregate("mixture", F.lit(0.0), lambda acc, prob: acc - F.log2(prob))
    costs_df = (
        _compute_mixtures(leaves_df, depth)
        .select("key", bits.alias("bits"))
        .join(counts_df.select("key", "count"), "key")
    )
    return sum_over_keys(
        docs_df, extractor, store(costs_df, "gram-costs"), ["bits"], broadcast_bytes
    ).select(
        *DOCUMENT_KEY,
        F.col("n_keys").alias("n_bytes"),
        "bits",
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
    )


def _extract_ngrams(
    texts: pa.Array, depth: int, normalize: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    if normalize:
        words = Words.of(texts, LOWERCASE_TABLE)
        data = words.data
        sizes = np.diff(words.bounds[words.offsets])
    else:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(raw_texts), np.uint8)
        sizes = np.array([len(text) for text in raw_texts])
    offsets = sizes_to_offsets(sizes)
    padded = np.insert(data, np.repeat(offsets, depth + 1), BOUNDARY)
    windows = byte_ngrams(padded)[
        concat_ranges(offsets[:-1] + (depth + 1) * np.arange(len(sizes)) + 1, sizes + 1)
    ].view(np.int64)
    ngrams = (windows & (256**depth - 1)) << 8 | (windows >> 8 * depth) & 0xFF
    return pa.array(ngrams).dictionary_encode(), sizes + 1


def _compute_mixtures(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the partial ``mixture`` and the weight ``left`` for deeper nodes, per bit of each n-gram at ``depth``.

    N-grams that summarize a deeper tier carry its ``evidence``, and their own level is mixed in by that tier.
    """
    top_level = max(depth - _LEVELS_PER_TIER, 0)
    num_groups = parts(ngrams_df.count(), _GRAMS_PER_GROUP)

    def group_by_subtree(rows: DataFrame, row_depth: int):
        subtree_key = F.shiftright("key", 8 * (row_depth - top_level + 1))
        return rows.withColumn(
            "group", F.pmod(F.xxhash64(subtree_key), F.lit(num_groups))
        ).groupBy("group")

    mixture_schema = "key long, mixture array<double>, left array<double>"
    if top_level == 0:
        return group_by_subtree(ngrams_df, depth).applyInArrow(
            lambda rows: _TreeTier(rows, depth, top_level).mix(None), mixture_schema
        )
    summaries_df = group_by_subtree(ngrams_df, depth).applyInArrow(
        lambda rows: _TreeTier(rows, depth, top_level).summarize(),
        "key long, trained long, evidence array<double>",
    )
    parent_mixtures_df = store(
        _compute_mixtures(store(summaries_df, "tree-tier"), top_level), "tree-mixtures"
    )
    cogrouped = group_by_subtree(ngrams_df, depth).cogroup(
        group_by_subtree(parent_mixtures_df, top_level)
    )
    return cogrouped.applyInArrow(
        lambda rows, mixtures: _TreeTier(rows, depth, top_level).mix(mixtures),
        mixture_schema,
    )


@dataclass(frozen=True)
class _TreeLevel:
    """One level of the context trees for a bit position. Node ``i`` covers the next ``sizes[i]`` sorted n-grams."""

    sizes: np.ndarray
    chance_of_one: np.ndarray
    own_weight: np.ndarray
    log_weighted: np.ndarray


class _TreeTier:
    """Complete subtrees spanning level ``top_level`` down to the n-grams at level ``depth``.

    A node's evidence (the log of its weighted probability) is split evenly across its n-grams, so it can be summed
    over a parent's n-grams in the same way as counts.
    """

    def __init__(self, rows: pa.Table, depth: int, top_level: int):
        self.depth, self.top = depth, top_level
        self.grams = rows["key"].to_numpy()
        self.counts = rows["trained"].to_numpy()
        self.evidence = (
            _to_bit_matrix(rows["evidence"])
            if "evidence" in rows.column_names
            else None
        )
        self.top_grams = (
            self.grams >> 8 * (depth - top_level + 1) << 8 | self.grams & 0xFF
        )

    def summarize(self) -> pa.Table:
        """Aggregate counts and evidence by n-gram at the top level of this tier."""
        ngrams, parent_idx = np.unique(self.top_grams, return_inverse=True)
        counts = np.zeros(len(ngrams), np.int64)
        evidence = np.empty((len(ngrams), 8))
        np.add.at(counts, parent_idx, self.counts)
        for bit, order, _, (level, *_) in self._trees():
            evidence[:, bit] = np.bincount(
                parent_idx[order],
                np.repeat(level.log_weighted / level.sizes, level.sizes),
            )
        return pa.table(
            {"key": ngrams, "trained": counts, "evidence": _to_bit_lists(evidence)}
        )

    def mix(self, parent_mixtures: pa.Table | None) -> pa.Table:
        """Propagate the mixtures from the parent tiers down through this tier."""
        mixture = np.zeros((len(self.grams), 8))
        remaining_weight = np.ones((len(self.grams), 8))
        if parent_mixtures is not None:
            parent_mixtures = parent_mixtures.sort_by("key")
            parent_idx = np.searchsorted(
                parent_mixtures["key"].to_numpy(), self.top_grams
            )
            mixture = _to_bit_matrix(parent_mixtures["mixture"])[parent_idx]
            remaining_weight = _to_bit_matrix(parent_mixtures["left"])[parent_idx]
        for bit, order, is_one, levels in self._trees():
            for level in levels:
                prob_one, weight = np.repeat(
                    [level.chance_of_one, level.own_weight], level.sizes, axis=1
                )
                mixture[order, bit] += (
                    remaining_weight[order, bit]
                    * weight
                    * np.where(is_one, prob_one, 1 - prob_one)
                )
                remaining_weight[order, bit] *= 1 - weight
        return pa.table(
            {
                "key": self.grams,
                "mixture": _to_bit_lists(mixture),
                "left": _to_bit_lists(remaining_weight),
            }
        )

    def _trees(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[_TreeLevel]]]:
        """Yield each bit position, the indices that sort n-grams by node, their bit values, and the levels top-down."""
        for bit in range(8):
            leaf_keys = (self.grams & 0xFF) >> (
                8 - bit
            ) << 8 * self.depth | self.grams >> 8
            order = np.argsort(leaf_keys)
            is_one = self.grams[order] >> (7 - bit) & 1
            counts = self.counts[order]
            child_evidence = (
                None if self.evidence is None else self.evidence[order, bit]
            )
            levels = []
            for height in range(
                0 if child_evidence is None else 1, self.depth - self.top + 1
            ):
                starts, sizes = find_equal_runs(leaf_keys[order] >> 8 * height)
                total = np.add.reduceat(counts, starts)
                ones = np.add.reduceat(counts * is_one, starts)
                log_kt = log_weighted = _log_block_probability(total - ones, ones)
                if child_evidence is not None:
                    log_kt = log_kt - math.log(2)
                    log_weighted = np.logaddexp(
                        log_kt, np.add.reduceat(child_evidence, starts) - math.log(2)
                    )
                levels.insert(
                    0,
                    _TreeLevel(
                        sizes,
                        (ones + 0.5) / (total + 1),
                        np.exp(log_kt - log_weighted),
                        log_weighted,
                    ),
                )
                child_evidence = np.repeat(log_weighted / sizes, sizes)
            yield bit, order, is_one, levels


def _log_block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a single sequence with the given bit counts."""
    unique_args, inverse_idx = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1.0], return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.fromiter(
        map(math.lgamma, unique_args.tolist()), float
    )[inverse_idx]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _to_bit_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, 8)


def _to_bit_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), 8))
