"""Shingling, MinHash signatures and Bayesian early pruning of dissimilar pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from siftline.llm.arrays import (
    find_equal_runs,
    sizes_to_offsets,
    mix_hashes,
    sliding_hashes,
)
from siftline.llm.words import LOWERCASE_TABLE, Words

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A signature stores one byte of each of ``bands * band_size`` MinHash values. Texts that match on an entire band are
    candidates. A candidate pair is pruned once its probability of reaching ``threshold`` falls below ``tolerance``.
    With the defaults, the false negative rate is about 1 in 100,000 for a pair exactly at the threshold, and about
    1 in 100 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6
    tolerance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.band_size <= 8):
            raise ValueError(
                "threshold must be above 0 and at most 1, and band_size from 1 to 8"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Short or empty texts are padded to one shingle."""
        words = Words.of(texts, LOWERCASE_TABLE)
        pad_counts = np.maximum(self.shingle_words - words.counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
        shingles = sliding_hashes(padded, self.shingle_words)
        offsets = sizes_to_offsets(words.counts + pad_counts)
        sorted_hashes = (
            np.sort(shingles[start : stop - self.shingle_words + 1])
            for start, stop in pairwise(offsets)
        )
        return [hashes[find_equal_runs(hashes)[0]] for hashes in sorted_hashes]

    def signatures(self, shingle_sets: list[np.ndarray]) -> list[bytes]:
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(0, 1 << 32, self.bands * self.band_size, dtype=np.uint32) | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for running_min, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return [
            row.tobytes()
            for row in mix_hashes(min_hashes.astype(np.uint64)).astype(np.uint8)
        ]

    def band_values(self, signatures: pa.Array) -> np.ndarray:
        """Pack each band into a uint64 and return an array with one row per band and one column per signature."""
        values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.bands, self.band_size
        )
        return (
            np.pad(values, [(0, 0), (0, 0), (0, 8 - self.band_size)])
            .view(np.uint64)[..., 0]
            .T.copy()
        )

    def promising(
        self, band_values: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures band by band and return the index pairs that stay within ``allowed_differences``."""
        mismatches = np.zeros(len(left), np.int16)
        for values, max_mismatches in zip(band_values, self.allowed_differences):
            mismatches += np.bitwise_count(
                ((values[left] ^ values[right]).view(np.uint8) != 0).view(np.uint64)
            )
            within_limit = mismatches <= max_mismatches
            if not within_limit.all():
                left = left[within_limit]
                right = right[within_limit]
                mismatches = mismatches[within_limit]
        return left, right

    @cached_property
    def allowed_differences(self) -> list[int]:
        """Maximum cumulative mismatches allowed after each band (Satuluri and Parthasarathy, "Bayesian LSH", 2012).

        Under a uniform prior, ``m`` matches among ``n`` values give the match rate a Beta(m + 1, n - m + 1) posterior.
        Its mass above a rate ``p`` is the probability that a Binomial(n + 1, p) count is at most ``m``.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        max_mismatches = []
        for n in range(self.band_size, self.bands * self.band_size + 1, self.band_size):
            binomial_pmf = (
                math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n)
            )
            max_mismatches.append(
                sum(
                    posterior >= self.tolerance
                    for posterior in accumulate(binomial_pmf)
                )
            )
        return max_mismatches

    def reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, using integer arithmetic so exact ties are included."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
