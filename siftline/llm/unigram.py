"""A word-level unigram model with add-one smoothing, used as the baseline for the context-tree model."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.documents import DOCUMENT_KEY
from siftline.llm.key_tables import (
    DEFAULT_BROADCAST_BYTES,
    KeyExtractor,
    count_keys,
    sum_over_keys,
)
from siftline.llm.words import LOWERCASE_TABLE, Words, byte_slices
from siftline.workspace import store


def compute_unigram_scores(
    documents: DataFrame,
    train_df: DataFrame,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A token seen ``c`` times
    among the ``N`` tokens of ``train_df``, of which ``V`` are distinct, has the probability (c + 1) / (N + V + 1).
    """
    extractor = KeyExtractor("binary", _tokenize)
    counts = store(count_keys(train_df, extractor), "word-counts")
    total_tokens, vocab_size = (
        counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
    )
    lookup_df = counts.withColumns(
        {"known": F.lit(1.0), "log_count": F.log10(F.col("count") + 1)}
    )
    return sum_over_keys(
        documents, extractor, lookup_df, ["known", "log_count"], broadcast_bytes
    ).select(
        *DOCUMENT_KEY,
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_keys") * math.log10(total_tokens + vocab_size + 1)
        ).alias("log10_probability"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded tokens and the token count per text. An empty token marks the end of each text."""
    words = Words.of(texts, LOWERCASE_TABLE)
    text_ends = words.offsets[1:]
    token_offsets = np.insert(words.bounds, text_ends, words.bounds[text_ends])
    return byte_slices(words.data, token_offsets).dictionary_encode(), words.counts + 1
