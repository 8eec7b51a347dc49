"""Tokenize corpora with a ``tokenizers`` file, caching results to avoid re-encoding repeated words."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftline.llm.arrays import to_list_array, sizes_to_offsets
from siftline.llm.words import SPACE, byte_slices

_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 1_024
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXTS = [
    "It's so,  no?\n\nYes... it is.\n  Of\tcourse, e.g.,x 12.5 ' s \xa0 \xc9a\u0301 \u0301.",
    " a.\nb ,",
    "x",
]


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class Encoder:
    """Encodes Arrow arrays of texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With standard pre-tokenization patterns, a token never spans the start of a word, or a letter and a following
    comma or period. Texts are split at these boundaries, and each distinct piece is encoded once and stored in a
    bounded cache. If splitting changes the ids of the probe texts, texts are encoded whole instead. When an encoder
    is broadcast, each Python worker reuses its own cache across tasks.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()
        self.cuts_texts = True
        expected_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in _PROBE_TEXTS
        ]
        self.cuts_texts = (
            self.encode(pa.array(_PROBE_TEXTS)).to_pylist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(raw), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in raw])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_texts:
            is_boundary[_find_piece_starts(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = byte_slices(data, piece_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        piece_indices = pc.index_in(self._pieces, value_set=pieces)
        hits = piece_indices.drop_null().to_numpy()
        id_chunks = self._ids.filter(piece_indices.is_valid()).chunks
        misses = np.flatnonzero(np.bincount(hits, minlength=len(pieces)) == 0)
        if len(misses):
            uncached = pieces.take(misses)
            starts = range(0, len(misses), _PIECES_PER_CALL)
            id_chunks.append(
                pa.concat_arrays(
                    [self._run(uncached[i : i + _PIECES_PER_CALL]) for i in starts]
                )
            )
            # Append chunks to avoid copying the cache.
            self._pieces = pa.chunked_array([*self._pieces.chunks, uncached])
            self._ids = pa.chunked_array([*self._ids.chunks, id_chunks[-1]])
        return (
            pa.chunked_array(id_chunks, self._ids.type)
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )

    def _run(self, pieces: pa.Array) -> pa.ListArray:
        decoded = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(pieces))
        return to_list_array(np.array(encoding.ids, np.int32), sizes)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.chunked_array(
            [], pa.large_binary()
        ), pa.chunked_array([], pa.list_(pa.int32()))


def _find_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of the last space or newline before each word, and each comma or period after an ASCII letter."""
    spaces = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == ord("\n")))
    next_bytes = data[spaces + 1]
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punctuation - 1] | 0x20
    is_word_start = (next_bytes > SPACE) & ~np.isin(next_bytes, _SPACE_LEAD_BYTES)
    return np.concatenate(
        [
            spaces[is_word_start],
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )
