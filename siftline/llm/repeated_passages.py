"""Remove every passage that occurs more than once in a corpus, using sharded Aho-Corasick automata.

Scanning all documents in every shard would be quadratic in corpus size, so text is routed to shards instead. Each
window has an *anchor* (its minimizer: the k-gram with the smallest hash), and identical windows have the same anchor.
Windows whose anchor occurs only once are pruned. Every other anchor is assigned an *owner*, one of its locations, which
serves as the shard key. All occurrences of a window therefore reach the same shard, as part of *excerpts*: runs of
consecutive windows with the same owner. Each shard confirms its repeated passages, compiles them into automata and
scans its excerpts.

Identical excerpts are deduplicated before sharding. If an owner is still skewed, e.g. by boilerplate surrounded by
varying text, its excerpts are rerouted with whole windows as anchors. This drops the unique text and leaves mostly
identical excerpts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.arrays import (
    to_list_array,
    find_equal_runs,
    concat_ranges,
    sizes_to_run_ids,
    sliding_hashes,
)
from siftline.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    size_aware_join,
    select_keyed_texts,
    map_texts,
    parts,
)
from siftline.llm.passage_automata import mark_repeated_words, find_window_starts
from siftline.llm.words import Words, iter_text_chunks
from siftline.operators.joins import join_null_safe
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import materialize, store

DEFAULT_WINDOW_WORDS = 35
DEFAULT_SHARD_BYTES = 1 << 19
# An owner is a block of this many words, so a very long document is split across many owners.
_OWNER_WORDS = 2_048
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    documents: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and sorted, possibly overlapping ``spans`` of each document with repeated words.

    Words are split on ASCII whitespace and compared without normalization. A word is repeated if it is in a window of
    ``window_words`` words that also occurs elsewhere, including in the same document or a duplicate row. Spans are
    zero-based word offsets with an inclusive ``start`` and an exclusive ``end``.
    """
    texts = select_keyed_texts(documents, F.lit(1).cast("long").alias("copies"))
    return _find_spans_in_texts(
        texts, window_words, max(1, window_words // 3), shard_bytes
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each document.

    Every occurrence reported by ``find_repeated_spans`` is removed, including the first, and the remaining words are
    joined with spaces. Texts shorter than one window keep all their words, and null text becomes an empty string.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            _, starts, ends = _spans_to_word_ranges(words, chunk["spans"])
            keep_mask = np.ones(words.offsets[-1], bool)
            keep_mask[concat_ranges(starts, ends - starts)] = False
            remaining_words = words.filtered(keep_mask)
            texts = [
                remaining_words.phrase(start, stop)
                for start, stop in pairwise(remaining_words.offsets)
            ]
            columns = [
                chunk["doc_id"],
                words.counts,
                words.counts - remaining_words.counts,
                texts,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    spans = find_repeated_spans(documents, window_words, shard_bytes)
    with_spans = join_document_results(
        repartition_to_parallelism(select_keyed_texts(documents)), spans, "left"
    )
    cleaned = map_texts(
        with_spans,
        remove_spans,
        "doc_id long, n_words long, n_removed long, text binary",
        keep_partitions=True,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_spans_in_texts(
    texts: DataFrame, window_words: int, anchor_words: int, shard_bytes: int
) -> DataFrame:
    """Find repeated spans in texts that have a ``copies`` count. Excerpts are valid input, with the owner as the id."""
    excerpts = store(
        _extract_candidate_excerpts(texts, window_words, anchor_words), "excerpts"
    )
    distinct_excerpts = excerpts.groupBy(*DOCUMENT_KEY, "text").agg(
        F.sum("copies").alias("copies")
    )
    owner_sizes = materialize(
        excerpts.select(*DOCUMENT_KEY, "bytes")
        .distinct()
        .groupBy("doc_id")
        .agg(F.sum("bytes").alias("load"))
    )
    num_shards = parts(
        owner_sizes.frame.agg(F.zeroifnull(F.sum("load"))).first()[0], shard_bytes
    )
    skewed_owners = materialize(
        owner_sizes.frame.where(
            (F.col("load") > shard_bytes) & F.lit(anchor_words < window_words)
        )
    )

    def find_shard_spans(shard: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        text_ids = sizes_to_run_ids(words.counts)
        is_repeated = mark_repeated_words(
            words, shard["copies"].to_numpy(), window_words
        )
        starts, sizes = find_equal_runs(np.where(is_repeated, text_ids, -1))
        starts, sizes = starts[is_repeated[starts]], sizes[is_repeated[starts]]
        span_starts = starts - words.offsets[text_ids[starts]]
        spans = pa.StructArray.from_arrays(
            np.array([span_starts, span_starts + sizes], np.int32), ["start", "end"]
        )
        span_counts = np.bincount(text_ids[starts], minlength=len(shard))
        return shard.select(DOCUMENT_KEY).append_column(
            "spans", to_list_array(spans, span_counts)
        )

    excerpt_spans = (
        size_aware_join(distinct_excerpts, skewed_owners, ["doc_id"], "left_anti")
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
        .applyInArrow(
            find_shard_spans, f"doc_id long, text_hash long, spans {_SPANS_TYPE}"
        )
    )
    if skewed_owners.rows:
        rerouted = store(
            size_aware_join(distinct_excerpts, skewed_owners, ["doc_id"], "left_semi"),
            "crowded-excerpts",
        )
        excerpt_spans = excerpt_spans.unionByName(
            _find_spans_in_texts(rerouted, window_words, window_words, shard_bytes)
        )

    shifted_span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return (
        size_aware_join(
            excerpts, excerpt_spans.where(F.size("spans") > 0), DOCUMENT_KEY
        )
        .select("origin.*", "offset", F.inline("spans"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(shifted_span)).alias("spans"))
    )


def _extract_candidate_excerpts(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Extract excerpts with repeated anchors, each with its source text's key (``origin``) and word ``offset``."""
    schema = "doc_id long, text_hash long, copies long, anchor long, start int, end int"
    find_anchors = partial(
        _iter_anchor_runs, window_words=window_words, anchor_words=anchor_words
    )
    anchors = store(map_texts(texts, find_anchors, schema), "anchors")
    block_id = F.xxhash64(*DOCUMENT_KEY, F.floor(F.col("start") / _OWNER_WORDS))
    owners = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("total"), F.min(block_id).alias("owner")
    )
    # Owners and routes scale with the corpus word count, so they always use a shuffle join. AQE only splits a
    # skewed anchor if the other side of the join is not an aggregate, so materialize the owners first.
    repeated_anchors = store(owners.where(F.col("total") > 1).drop("total"), "owners")
    routes = store(
        anchors.join(repeated_anchors, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "owner"))).alias("runs")
        )
        .select(
            *DOCUMENT_KEY,
            _merge_adjacent_runs(F.col("runs"), window_words).alias("routes"),
        ),
        "routes",
    )
    with_routes = join_null_safe(
        join_document_results(texts, routes.select(*DOCUMENT_KEY), "left_semi"),
        routes,
        DOCUMENT_KEY,
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            row_indices, starts, ends = _spans_to_word_ranges(words, chunk["routes"])
            phrases = pa.array(
                [words.phrase(start, end) for start, end in zip(starts, ends)],
                pa.binary(),
            )
            origins = chunk.select([*DOCUMENT_KEY, "copies"]).take(row_indices)
            yield origins.append_column(
                "route", chunk["routes"].flatten()
            ).append_column("text", phrases)

    schema = "doc_id long, text_hash long, copies long, route struct<start: int, end: int, owner: long>, text binary"
    return map_texts(
        with_routes, extract_excerpts, schema, keep_partitions=True
    ).select(
        F.struct(*DOCUMENT_KEY).alias("origin"),
        F.col("route.start").alias("offset"),
        F.col("route.owner").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("bytes"),
        "text",
        "copies",
    )


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], window_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run of windows sharing an anchor, including the word range it covers.

    In periodic text, a run spans multiple occurrences of its anchor. It still produces one row, counted twice.
    """
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        kgram_hashes = sliding_hashes(words.hashes(), anchor_words)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost k-gram.
        minima = kgram_hashes >> 32 << 32 | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window_words - anchor_words + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts, text_ids = find_window_starts(words, window_words)
        anchor_positions = minima[starts].astype(np.uint32)
        run_starts, run_lengths = find_equal_runs(
            kgram_hashes[anchor_positions] + text_ids.astype(np.uint64)
        )
        is_periodic = (
            anchor_positions[run_starts]
            != anchor_positions[run_starts + run_lengths - 1]
        )
        span_starts = starts[run_starts] - words.offsets[text_ids[run_starts]]
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(text_ids[run_starts])
                    for name in DOCUMENT_KEY
                },
                "copies": chunk["copies"].to_numpy()[text_ids[run_starts]]
                * (1 + is_periodic),
                "anchor": kgram_hashes[anchor_positions[run_starts]].view(np.int64),
                "start": span_starts.astype(np.int32),
                "end": (span_starts + run_lengths + window_words - 1).astype(np.int32),
            }
        )


def _merge_adjacent_runs(runs: Column, window_words: int) -> Column:
    """Merge sorted runs of windows that are adjacent and have the same owner."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = (right["start"] == left["end"] - window_words + 1) & (
            right["owner"] == left["owner"]
        )
        return ~can_merge.eqNullSafe(True)

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, F.get(runs, index + 1))
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _spans_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text span lists into each span's row index and its start and end offsets in ``words``."""
    row_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    return row_indices, *(
        words.offsets[row_indices] + flat_spans.field(bound).to_numpy()
        for bound in ("start", "end")
    )
