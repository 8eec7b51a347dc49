import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from siftline.llm.components import connected_components
from siftline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from siftline.llm.minhash import SimilarityConfig
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    preserves_input_columns,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}-{edit_index}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Return a large cluster near the Jaccard threshold, duplicates, a transitive chain, and pairs at and just below the threshold."""
    rows = [(n, apply_random_edits(generate_text(1, 150), n, n % 4)) for n in range(70)]
    rows += [
        (100 + n, " ".join(generate_text(2, 400).split()[8 * n : 8 * n + 100]))
        for n in range(12)
    ]
    rows += [
        (200, generate_text(3, 104)),
        (201, generate_text(3, 84)),
        (202, generate_text(4, 104)),
        (203, generate_text(4, 83)),
    ]
    return [
        *rows,
        (204, generate_text(4, 83).upper()),
        (205, "two words"),
        (206, "Two\nwords"),
        (207, "two"),
        *make_edge_case_rows(),
    ]


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    tokenized_texts = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = [
        {
            index
            for index, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        }
        for left in shingle_sets
    ]
    expected = []
    for (doc_id, _), neighbours in zip(rows, adjacency):
        members = set(neighbours)
        while (
            expanded := members.union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        min_doc_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        expected.append((doc_id, min_doc_id, len(members), len(neighbours) - 1))
    return expected


def test_clusters_and_neighbour_counts_match_brute_force_across_blocks(corpus):
    result_df = cluster_near_duplicates(
        corpus(make_near_duplicate_rows()), block_nodes=8
    )
    assert_same_rows(
        result_df.drop("text_hash"),
        brute_force_jaccard_join(make_near_duplicate_rows()),
    )


def test_keeps_one_row_per_cluster(corpus):
    documents_df = corpus(make_near_duplicate_rows())
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    representatives = {
        row
        for row, (doc_id, min_doc_id, *_) in zip(
            make_near_duplicate_rows(),
            brute_force_jaccard_join(make_near_duplicate_rows()),
        )
        if doc_id == min_doc_id
    }
    assert_same_rows([row[:2] for row in deduplicated_rows], representatives)
    assert preserves_input_columns(deduplicated_rows, documents_df)


def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_well_below():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)

    def count_candidate_pairs(intersection_size: int) -> int:
        unions = rng.integers(1 << 63, size=(1_000, 200), dtype=np.uint64)
        signatures = pa.array(
            config.signatures([*unions, *unions[:, :intersection_size]])
        )
        return len(
            config.promising(
                config.band_values(signatures), *np.split(np.arange(2_000), 2)
            )[0]
        )

    assert count_candidate_pairs(160) == 1_000 and count_candidate_pairs(100) == 0


def test_connected_components_handles_chain_star_and_cycle(table):
    expected_components = [set(range(150)), {500, *range(600, 700)}, {900, 901}]
    edges = [(n, n + 1) for n in range(149)] + [(500, n) for n in range(600, 700)]
    edges += [(900, 901), (901, 900), (7_000, 7_000)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        table("a long, b long", *edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected_components
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
