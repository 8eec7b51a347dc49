"""Per-shard repeated passage search: confirm candidates, build Aho-Corasick automata and locate all occurrences."""

from collections.abc import Iterator

import ahocorasick
import numpy as np

from siftline.llm.arrays import (
    bounded_slices,
    concat_ranges,
    sizes_to_run_ids,
    sliding_hashes,
)
from siftline.llm.words import Words

# An automaton uses about 50 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 1 << 20


def find_window_starts(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every window that fits within a single text."""
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    return concat_ranges(words.offsets[:-1], window_counts), sizes_to_run_ids(
        window_counts
    )


def find_repeated_passages(
    words: Words, copies: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of passages that cover each repeated window once.

    ``copies[t]`` is the copy count of text ``t``. Consecutive windows are merged into one passage if they always occur
    together. Any occurrence of a window therefore implies the whole passage, so an automaton needs far fewer patterns
    than there are windows.
    """
    starts, text_ids = find_window_starts(words, window_words)
    hashes = sliding_hashes(words.hashes(), window_words)[starts]
    _, first_indices, window_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    successors = np.where(
        np.diff(text_ids, append=-1) == 0, np.roll(window_ids, -1), -1
    )
    first_successors = successors[first_indices]
    mismatch_counts = np.bincount(
        window_ids, successors != first_successors[window_ids]
    )
    merges_with_next = (
        (first_successors >= 0)
        & (mismatch_counts == 0)
        & (counts[first_successors] == counts)
    )

    repeated_indices = np.sort(
        first_indices[np.bincount(window_ids, copies[text_ids]) > 1]
    )
    ends_passage = ~merges_with_next[window_ids[repeated_indices]]
    return (
        starts[repeated_indices[np.roll(ends_passage, 1)]],
        starts[repeated_indices[ends_passage]] + window_words,
    )


def mark_repeated_words(
    words: Words, copies: np.ndarray, window_words: int
) -> np.ndarray:
    """Return a boolean mask of the words in passages that occur more than once.

    The automata match the actual words and the matches are recounted, so hash collisions cause no false positives.
    """
    passage_starts, passage_ends = find_repeated_passages(words, copies, window_words)
    coverage_deltas = np.zeros(len(words.bounds), np.int64)
    for passage_ids, ends in _iter_passage_matches(words, passage_starts, passage_ends):
        starts = ends - (passage_ends - passage_starts)[passage_ids]
        text_ids = np.searchsorted(words.offsets, starts, side="right") - 1
        weights = np.where(ends <= words.offsets[text_ids + 1], copies[text_ids], 0)
        is_repeated = (weights > 0) & (
            np.bincount(passage_ids, weights)[passage_ids] > 1
        )
        np.add.at(coverage_deltas, starts[is_repeated], 1)
        np.add.at(coverage_deltas, ends[is_repeated], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _iter_passage_matches(
    words: Words, passage_starts: np.ndarray, passage_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan all words with size-limited automata, yielding each one's matched passage ids and end word indices.

    Patterns have a space on both sides, so they match whole words only. Latin-1 maps each byte to one character.
    """
    text = " " + words.data.tobytes().decode("latin-1")
    byte_starts = words.bounds[passage_starts]
    byte_ends = words.bounds[passage_ends] + 1
    for batch in bounded_slices(byte_ends - byte_starts, _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(batch.start, batch.stop):
            automaton.add_word(
                text[byte_starts[passage_id] : byte_ends[passage_id]], passage_id
            )
        automaton.make_automaton()
        last_byte_offsets, passage_ids = np.fromiter(
            automaton.iter(text), np.dtype((np.int64, 2))
        ).T
        yield passage_ids, np.searchsorted(words.bounds, last_byte_offsets)
