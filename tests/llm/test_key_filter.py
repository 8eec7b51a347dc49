import pytest

from siftline.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_rows,
)
from siftline.llm.key_filter import split_by_bloom_filter
from siftline.operators.joins import join_null_safe
from siftline.workspace import materialize
from tests.llm.corpus import make_edge_case_rows, generate_text


@pytest.mark.parametrize(
    ("max_blocks", "most_passing"), [(1 << 20, 2_000), (2, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, max_blocks, most_passing
):
    filter_keys = materialize(spark.range(0, 50_000, 50))
    split_dfs = split_by_bloom_filter(
        spark.range(50_000), filter_keys, ["id"], max_blocks
    )
    candidate_ids, rejected_ids = (df.toArrow()["id"].to_pylist() for df in split_dfs)
    assert sorted(candidate_ids + rejected_ids) == list(range(50_000))
    assert (
        set(candidate_ids) >= set(range(0, 50_000, 50))
        and len(candidate_ids) <= most_passing
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(10), materialize(spark.range(0)), ["id"]
    )
    assert (candidates_df.count(), rejected_df.count()) == (0, 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_unfiltered_join(corpus, large_plans, how):
    keyed_df = select_keyed_rows(
        corpus(
            [
                *((n % 150, generate_text(n, 5)) for n in range(200)),
                *make_edge_case_rows(),
            ]
        )
    )
    doc_results_df = keyed_df.where("doc_id IS NULL OR doc_id % 3 = 1").selectExpr(
        *DOCUMENT_KEY, "text_hash % 5 AS finding"
    )
    joined_df = join_document_results(keyed_df, doc_results_df, how)
    expected_df = join_null_safe(keyed_df, doc_results_df, DOCUMENT_KEY, how)
    assert joined_df.columns == expected_df.columns
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
