"""Jaccard similarity self-join over word shingles, with Bayesian pruning of candidate pairs.

1. Texts with identical shingle sets are collapsed into one *node*, so duplicates are never compared.
2. Nodes that share a band of their MinHash signatures are candidates. They are partitioned into *blocks* of bounded
   size, and two blocks with candidates between them form a *cell*. Each pair belongs to exactly one cell, regardless
   of how many bands it shares, and a large LSH bucket is split across many cells.
3. Within each cell, signatures are compared incrementally, and pairs unlikely to reach the threshold are pruned.
4. Shingles are loaded only for nodes with a remaining candidate pair, and those pairs are verified exactly.

Each cell emits per-node link counts and enough edges to preserve its connected components. Pairs are never
materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.arrays import (
    to_list_array,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    sizes_to_run_ids,
)
from siftline.llm.components import connected_components
from siftline.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    size_aware_join,
    select_keyed_rows,
    select_keyed_texts,
    map_texts,
)
from siftline.llm.minhash import SimilarityConfig
from siftline.llm.words import iter_text_chunks
from siftline.workspace import materialize, store

DEFAULT_BLOCK_NODES = 256
# A node uses one unit of block capacity per this many shingles, which also bounds a cell's size in bytes.
_SHINGLES_PER_PLACE = 2_048
_PAIRS_PER_BATCH = 1 << 18
_SHINGLES_PER_BATCH = 4_096


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the threshold. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than one shingle only matches texts with the same words, so
    all texts without words are linked. ``n_links`` counts a document's links, including those to its duplicates. A
    cluster is a connected component, and its ``class_id`` is its smallest ``doc_id``, or null if all its ids are null.
    Repeated input rows count as duplicates of each other, and each produces an output row.
    """
    return _cluster_documents(documents, config, block_nodes).select(
        *DOCUMENT_KEY, "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Keep one row per cluster, whose ``doc_id`` equals the ``class_id``, preserving all input columns.

    Ties are broken by a deterministic hash of the text. If that row is repeated, exactly one copy is kept.
    """
    dedup_flags = materialize(
        _cluster_documents(documents, config, block_nodes)
        .where(F.col("class_size") > 1)
        .groupBy(*DOCUMENT_KEY, "leads")
        .agg((F.count("*") > 1).alias("repeated"))
    )
    retained = join_document_results(
        select_keyed_rows(documents), dedup_flags, "left"
    ).where("leads IS NOT FALSE")
    if dedup_flags.frame.where("leads AND repeated").isEmpty():
        return retained.select("row.*")
    deduplicated = retained.where("repeated").dropDuplicates(list(DOCUMENT_KEY))
    return (
        retained.where("repeated IS NOT TRUE").unionByName(deduplicated).select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the ``cluster_near_duplicates`` columns plus ``leads``, which flags each cluster's representative key."""
    texts = select_keyed_texts(documents)
    sketches = store(_compute_signatures(texts, config), "sketches")
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    distinct_sets = sketches.groupBy("set_digest", "size", "signature").agg(
        F.min(sort_key).alias("claim"), F.count("*").alias("copies")
    )
    nodes = store(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )

    cell_members = _assign_cells(nodes, config, block_nodes)
    candidates = store(_prune_candidates(cell_members, config), "candidates")
    links = store(_verify_candidates(candidates, nodes, texts, config), "links")

    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = size_aware_join(
        nodes, degrees.join(components, "node"), ["node"], "left"
    ).select(
        "set_digest",
        "claim",
        "copies",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    linked = labeled_nodes.where(F.col("n_links") > 0)
    clusters = linked.groupBy("component").agg(
        F.min("claim").alias("leader"), F.sum("copies").alias("class_size")
    )
    assignments = size_aware_join(linked, clusters, ["component"]).select(
        "set_digest", "leader", "class_size", "n_links"
    )
    representative = F.coalesce("leader", sort_key)
    return size_aware_join(sketches, assignments, ["set_digest"], "left").select(
        *DOCUMENT_KEY,
        representative["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative == sort_key).alias("leads"),
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = config.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY},
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "signature": config.signatures(shingle_sets),
                }
            )

    return map_texts(
        texts,
        compute_sketches,
        "doc_id long, text_hash long, set_digest binary, size long, signature binary",
    )


def _assign_cells(
    nodes: DataFrame, config: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each ``node`` with its ``signature`` and ``block``, once per ``cell`` in which it has a candidate.

    A node's primary bucket (``home``) is its largest LSH bucket. Similar nodes usually share a primary bucket, so they
    are concentrated in a few blocks.
    """
    band_size = config.band_size
    band_ids = range(config.bands)
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_size + 1, band_size)
        )
        for band in band_ids
    ]
    node_weight = F.ceil(F.col("size") / _SHINGLES_PER_PLACE).alias("places")
    node_buckets = nodes.select(
        "node", node_weight, F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    primary_buckets = store(
        size_aware_join(node_buckets, bucket_sizes, ["bucket"])
        .groupBy("node", "places")
        .agg(
            F.max(F.struct("crowd", "bucket"))["bucket"].alias("home"),
            F.collect_list("bucket").alias("buckets"),
        ),
        "homes",
    )
    block_counts = primary_buckets.groupBy("home").agg(
        F.ceil(F.sum("places") / block_nodes).alias("blocks")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    node_blocks = size_aware_join(primary_buckets, block_counts, ["home"]).select(
        "node", block_id, F.explode("buckets").alias("bucket")
    )
    blocks_by_bucket = node_blocks.groupBy("bucket").agg(
        F.collect_set("block").alias("others")
    )
    cell_key = F.struct(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return (
        size_aware_join(node_blocks, blocks_by_bucket, ["bucket"])
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        .join(nodes.select("node", "signature"), "node")
        .select("node", "signature", "block", F.explode("others").alias("other"))
        .withColumn("cell", cell_key)
    )


def _prune_candidates(cell_members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes in each ``cell`` that still have a candidate pair after Bayesian pruning.

    ``slot`` is the node's index within the cell, and ``partners`` lists the higher slots it is paired with.
    """

    def prune_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_sizes = batch["members"].value_lengths().to_numpy()
            is_high, nodes, signatures = batch["members"].flatten().flatten()
            band_values = config.band_values(signatures)
            pair_batches = _iter_cell_pairs(
                cell_sizes, is_high.to_numpy(zero_copy_only=False)
            )
            pairs = [
                np.array(config.promising(band_values, *pair_batch), np.int32)
                for pair_batch in pair_batches
            ]
            left, right = np.concatenate(pairs, axis=1)
            slots = concat_ranges(0, cell_sizes).astype(np.int32)
            partner_counts = np.bincount(left, minlength=len(nodes))
            columns = [
                batch["cell"].take(sizes_to_run_ids(cell_sizes)),
                nodes,
                slots,
                to_list_array(slots[right], partner_counts),
            ]
            has_pair = partner_counts + np.bincount(right, minlength=len(nodes)) > 0
            yield pa.record_batch(columns, ["cell", "node", "slot", "partners"]).filter(
                has_pair
            )

    member = F.struct(
        (F.col("block") != F.col("cell.low")).alias("is_high"), "node", "signature"
    )
    cells = cell_members.groupBy("cell").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    schema = (
        "cell struct<low: long, high: long>, node long, slot int, partners array<int>"
    )
    return cells.where(F.size("members") > 1).mapInArrow(prune_cells, schema)


def _iter_cell_pairs(
    cell_sizes: np.ndarray, is_high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs to compare within consecutive cells.

    In a two-block cell, members of the low block come first and are paired with every member of the high block.
    Otherwise all members are paired with each other.
    """
    row_ids = np.arange(len(is_high))
    cell_ids = sizes_to_run_ids(cell_sizes)
    offsets = sizes_to_offsets(cell_sizes)
    stops = offsets[cell_ids + 1]
    high_counts = np.add.reduceat(is_high, offsets[:-1], dtype=np.int64)[cell_ids]
    pair_counts = np.where(high_counts > 0, high_counts * ~is_high, stops - row_ids - 1)
    for batch in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_ids[batch], pair_counts[batch]), concat_ranges(
            stops[batch] - pair_counts[batch], pair_counts[batch]
        )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify pairs exactly and return each linked ``node`` with its per-cell ``links`` count and component ``root``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            serialized_sets = [
                shingles.tobytes() for shingles in config.shingle_sets(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(serialized_sets, pa.binary())
            )

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("slot")
        partners = cell["partners"].combine_chunks()
        node_ids = cell["node"].to_numpy()
        doc_counts = cell["copies"].to_numpy()
        left = sizes_to_run_ids(partners.value_lengths().to_numpy())
        right = np.searchsorted(cell["slot"].to_numpy(), partners.flatten().to_numpy())
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in cell["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _count_intersections(shingle_sets)[left, right]
        is_similar = config.reached(
            intersections, sizes[left] + sizes[right] - intersections
        )
        adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
        adjacency[left[is_similar], right[is_similar]] = adjacency[
            right[is_similar], left[is_similar]
        ] = True
        degrees = adjacency @ doc_counts
        return pa.table(
            {
                "node": node_ids,
                "links": degrees,
                "root": _find_component_roots(adjacency, node_ids),
            }
        ).filter(degrees > 0)

    representatives = nodes.select("node", "copies", "claim.doc_id", "claim.text_hash")
    candidate_nodes = representatives.join(candidates.select("node").distinct(), "node")
    candidate_texts = (
        join_document_results(texts, candidate_nodes)
        .select("node", "copies", "text")
        .distinct()
    )
    shingled = map_texts(
        candidate_texts,
        compute_shingles,
        "node long, copies long, shingles binary",
        keep_partitions=True,
    )
    return (
        candidates.join(shingled, "node")
        .groupBy("cell")
        .applyInArrow(verify_cell, "node long, links long, root long")
    )


def _count_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only the off-diagonal entries are valid.
    """
    _, col_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[col_ids] > 1
    row_ids = sizes_to_run_ids([len(elements) for elements in sets])[is_shared]
    col_ids = (np.cumsum(frequencies > 1) - 1)[col_ids[is_shared]]
    num_cols = np.count_nonzero(frequencies > 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_cols, _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(num_cols - start, _SHINGLES_PER_BATCH)), np.float32
        )
        in_batch = col_ids // _SHINGLES_PER_BATCH == start // _SHINGLES_PER_BATCH
        incidence[row_ids[in_batch], col_ids[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component, given a symmetric adjacency matrix."""
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
