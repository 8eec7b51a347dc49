"""Split Arrow batches of texts into words within a task, in chunks of bounded size."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siftline.llm.arrays import bounded_slices, sizes_to_offsets

CHUNK_BYTES = 2 << 20
SPACE = ord(" ")

# Byte translation tables that normalize word delimiters to spaces.
PRESERVE_CASE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
).lower()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in their ``text`` column, or a single oversized text.

    Python workers are reused across tasks, and allocators retain freed memory. It is released before and after
    iteration, so that the peak memory usage of successive operators does not accumulate.
    """
    _release_unused_memory()
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]
    _release_unused_memory()


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_ngrams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored contiguously in ``data`` with one trailing space each.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = PRESERVE_CASE_TABLE,
    ) -> "Words":
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([*raw, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = data != SPACE
        is_trailing_space = np.zeros(len(data), bool)
        np.greater(is_word_byte[:-1], is_word_byte[1:], out=is_trailing_space[1:])
        offsets = np.searchsorted(
            np.flatnonzero(is_trailing_space),
            sizes_to_offsets([len(text) + 1 for text in raw]),
        )
        data = data[is_word_byte | is_trailing_space]
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, including their trailing spaces."""
        return byte_slices(self.data, self.bounds).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.encoded()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def filtered(self, mask: np.ndarray) -> "Words":
        """Return the same texts with only the words selected by ``mask``."""
        sizes = np.diff(self.bounds)
        data = self.data[np.repeat(mask, sizes)]
        return Words(
            data, sizes_to_offsets(sizes[mask]), sizes_to_offsets(mask)[self.offsets]
        )

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words ``start:stop``, joined by single spaces."""
        return self.data[self.bounds[start] : self.bounds[stop]][:-1].tobytes()


def _release_unused_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
