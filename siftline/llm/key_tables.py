"""Count keys such as words or byte n-grams across a corpus, and sum their lookup table values per document.

There are far too many keys to explode into rows, so tasks pre-aggregate counts before the shuffle and look up frequent
keys in a bounded-size broadcast table. Only rare keys go through a shuffle join, which avoids skew from hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.arrays import to_list_array, sizes_to_offsets
from siftline.llm.documents import DOCUMENT_KEY, select_keyed_texts, map_texts
from siftline.llm.words import iter_text_chunks
from siftline.workspace import store

DEFAULT_BROADCAST_BYTES = 16 << 20
_TALLY_ROWS = 1 << 20


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts. ``of_texts`` returns the concatenated keys and each text's key count (at least one)."""

    sql_type: str
    of_texts: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]


def count_keys(documents: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the documents with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            keys, _ = extractor.of_texts(chunk["text"])
            buffer.append(
                pa.table(
                    {
                        "key": keys.dictionary,
                        "count": np.bincount(keys.indices.to_numpy()),
                    }
                )
            )
            if sum(map(len, buffer)) > _TALLY_ROWS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _TALLY_ROWS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_texts(
        select_keyed_texts(documents).select("text"),
        count_partition,
        f"key {extractor.sql_type}, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_over_keys(
    documents: DataFrame,
    extractor: KeyExtractor,
    lookup_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``DOCUMENT_KEY``, ``n_keys`` and the sum of each of ``value_cols`` over its keys.

    ``lookup_table`` must already be stored and have one row per ``key``, with its frequency as a positive ``count``.
    Keys missing from the table contribute zero.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(lookup_table, value_cols, broadcast_bytes)
    )

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(frequent.value["key"].to_numpy())
        value_arrays = {
            name: np.append(frequent.value[name].to_numpy(), 0.0) for name in value_cols
        }
        for chunk in iter_text_chunks(batches):
            keys, key_counts = extractor.of_texts(chunk["text"])
            offsets, codes = sizes_to_offsets(key_counts), keys.indices.to_numpy()
            row_ids = key_index.get_indexer(
                keys.dictionary.to_numpy(zero_copy_only=False)
            )
            sums = {
                name: np.add.reduceat(values[row_ids][codes], offsets[:-1])
                for name, values in value_arrays.items()
            }
            miss_positions = np.flatnonzero((row_ids < 0)[codes])
            rare_keys = to_list_array(
                keys.dictionary.take(codes[miss_positions]),
                np.diff(np.searchsorted(miss_positions, offsets)),
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY},
                    "n_keys": key_counts,
                    "rare": rare_keys,
                    **sums,
                }
            )

    schema = (
        f"doc_id long, text_hash long, n_keys long, rare array<{extractor.sql_type}>"
    )
    frequent_sums = map_texts(
        select_keyed_texts(documents),
        sum_frequent_keys,
        ", ".join([schema, *(f"{name} double" for name in value_cols)]),
    )
    partial_sums = store(
        frequent_sums.withColumn("number", F.monotonically_increasing_id()),
        "partial-sums",
    )
    rare_sums = (
        partial_sums.select("number", F.explode("rare").alias("key"))
        .join(lookup_table.select("key", *value_cols), "key")
        .groupBy("number")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_cols))
    )
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums.join(rare_sums, "number", "left").select(
        *DOCUMENT_KEY, "n_keys", *totals
    )


def _collect_most_frequent(
    lookup_table: DataFrame, value_cols: Sequence[str], limit: int
) -> pa.Table:
    """Collect the most frequent rows, using the lowest power-of-two count threshold that fits in ``limit`` bytes."""
    key_bytes = (
        F.octet_length("key")
        if dict(lookup_table.dtypes)["key"] == "binary"
        else F.lit(0)
    )
    log2_count = F.floor(F.log2("count"))
    size_histogram = lookup_table.groupBy(log2_count).agg(
        F.sum(key_bytes + 8 * (1 + len(value_cols)))
    )
    min_exponent = 64
    for exponent, size_bytes in sorted(size_histogram.collect(), reverse=True):
        limit -= size_bytes
        if limit >= 0:
            min_exponent = exponent
    return (
        lookup_table.where(log2_count >= min_exponent)
        .select("key", *value_cols)
        .toArrow()
    )
