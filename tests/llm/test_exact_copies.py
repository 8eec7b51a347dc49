import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siftline.llm.exact_copies import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import make_edge_case_rows, preserves_input_columns
from tests.support import assert_same_rows

ROWS = [(n, "hot" if n % 3 == 0 else f"text {n % 70}") for n in range(300)] + [
    (297, "hot"),
    (1, "Hot"),
    *make_edge_case_rows(),
]


def compute_expected_duplicate_groups() -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[row[1] or ""].append(row)
    return list(groups.values())


@pytest.mark.parametrize("counters", [4, 4_096])
def test_keeps_one_row_with_max_id_per_text(corpus, counters):
    expected = [
        (row[0], group[0][0], len(group), rank == 0)
        for group in compute_expected_duplicate_groups()
        for rank, row in enumerate(group)
    ]
    assert_same_rows(
        mark_exact_duplicates(corpus(ROWS), counters).drop("digest"), expected
    )


def test_drops_exact_duplicates_and_preserves_input_columns(corpus):
    documents_df = corpus(ROWS)
    deduplicated_rows = drop_exact_duplicates(documents_df, counters=4).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [group[0] for group in compute_expected_duplicate_groups()],
    )
    assert preserves_input_columns(deduplicated_rows, documents_df)


def test_misra_gries_error_bound_holds_across_merges(table):
    rng = random.Random(9)
    values = [min(int(rng.paretovariate(0.4)), 10**6) for _ in range(40_000)]
    summary = dict(
        misra_gries(
            table("value long", *zip(values)).repartition(5), F.col("value"), counters=8
        ).collect()
    )
    max_error = len(values) / 9
    assert 0 < len(summary) <= 8
    assert all(
        count - max_error <= summary.get(value, 0) <= count
        for value, count in Counter(values).items()
    )
