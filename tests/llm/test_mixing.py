import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql import functions as F

from siftline.errors import InputError
from siftline.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.llm.corpus import make_edge_case_rows, preserves_input_columns
from tests.support import assert_same_rows


def poisson_pmf(k: int, mean: float) -> float:
    return (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if mean
        else float(k == 0)
    )


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'the same text' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf_across_means(table):
    def compute_expected_quantile(probability: float, mean: float) -> int:
        cdf = accumulate(poisson_pmf(k, mean) for k in count())
        return next(
            k for k, cumulative_prob in enumerate(cdf) if cumulative_prob >= probability
        )

    means = [0.0, 0.01, 1.0, 7.5, 150.0, 160.0, 2_000.0, 50_000.0]
    cases = list(product([1e-9, 0.01, 0.37, 0.5, 0.93, 0.999999], means))
    result_df = table("p double, mean double", *cases).withColumn(
        "value", poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert_same_rows(
        result_df, [(*case, compute_expected_quantile(*case)) for case in cases]
    )


def test_mix_matches_target_shares_with_poisson_counts_in_random_order(skewed):
    mixed_rows = mix_sources(
        skewed,
        {"web": 5, "books": 3, None: 2, "absent": 90},
        epochs=2,
        copy_column="copy",
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 10_000, "books": 6_000, None: 4_000}, rel=0.05
    )

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9_000))
    expected = [9_000 * poisson_pmf(k, 10 / 9) for k in range(4)]
    assert [histogram[k] for k in range(4)] == pytest.approx(expected, rel=0.1)
    assert {(row.doc_id, row.copy) for row in mixed_rows} == {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    adjacent_same_source_rate = sum(
        left.source == right.source for left, right in pairwise(mixed_rows)
    ) / len(mixed_rows)
    assert adjacent_same_source_rate == pytest.approx(
        0.5**2 + 0.3**2 + 0.2**2, abs=0.02
    )


def test_mix_rows_and_order_depend_on_seed_not_partitioning(skewed):
    baseline_rows = mix_sources(skewed).collect()
    assert (
        mix_sources(skewed.repartition(5)).collect()
        == baseline_rows
        != mix_sources(skewed, seed=1).collect()
    )


def test_repetition_rates_use_smoothed_source_sizes(table):
    rows = [(1, "", "a", 900), (2, "", "b", 100), (3, "", "b", None), (4, "", "c", -5)]
    documents_df = table("doc_id long, text string, source string, tokens int", *rows)
    rates_df = compute_repetition_rates(documents_df, size=F.col("tokens")).select(
        "source", "target_share", "rate"
    )
    assert_same_rows(
        rates_df, [("a", 0.75, 750 / 900), ("b", 0.25, 2.5), ("c", 0.0, 0.0)]
    )
    with pytest.raises(InputError):
        compute_repetition_rates(documents_df, {"a": -1})


def test_small_source_can_be_upsampled_thousands_of_times(skewed):
    mixed_df = mix_sources(
        skewed.where("doc_id IN (0, 9000)"),
        {"books": 1},
        epochs=10_000,
        copy_column="copy",
    )
    (stats,) = (
        mixed_df.groupBy("doc_id")
        .agg(F.count("*"), F.count_distinct("copy"), F.max("copy") + 1)
        .collect()
    )
    assert stats[0] == 9_000 and stats[1] == stats[2] == stats[3] == pytest.approx(
        20_000, rel=0.03
    )


def test_heavily_duplicated_row_keeps_its_share_without_partition_skew(
    spark, either_plan
):
    documents_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'a' AS text", "'web' AS source"
    )
    mixed_rows = (
        mix_sources(documents_df, copy_column="copy")
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    duplicate_rows = [row for row in mixed_rows if row.doc_id is None]
    assert len(duplicate_rows) == pytest.approx(10_000, rel=0.04)
    assert sorted(row.copy for row in duplicate_rows) == list(
        range(len(duplicate_rows))
    )
    expected_per_partition = {
        partition: row_count / 3
        for partition, row_count in Counter(row.partition for row in mixed_rows).items()
    }
    assert Counter(row.partition for row in duplicate_rows) == pytest.approx(
        expected_per_partition, rel=0.3
    )


def test_rows_differing_only_in_extra_column_are_sampled_independently(spark):
    constant_columns = (
        "1L AS doc_id",
        "'a' AS text",
        "'web' AS source",
        "map('k', 1) AS tags",
        "parse_json('[1]') AS extra",
    )
    mixed_df = mix_sources(
        spark.range(2_000).selectExpr(*constant_columns, "timestamp_micros(id) AS seen")
    )
    copy_counts = Counter(row.seen for row in mixed_df.select("seen").collect())
    assert len(copy_counts) == pytest.approx(
        2_000 * (1 - poisson_pmf(0, 1.0)), rel=0.06
    )
    assert copy_counts.total() == pytest.approx(2_000, rel=0.08)


def test_mix_preserves_edge_case_rows_and_input_columns(corpus):
    documents_df = corpus(make_edge_case_rows())
    mixed_rows = mix_sources(documents_df, epochs=12).collect()
    assert {row[:2] for row in mixed_rows} == set(
        make_edge_case_rows()
    ) and preserves_input_columns(mixed_rows, documents_df)
