"""Tests for the built-in queries and the corpus pipeline, using sample and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from siftline.llm import queries, queries_sql
from siftline.sources.tables import read_table
from siftline.workspace import store
from tests.llm.corpus import make_edge_case_rows, preserves_input_columns, generate_text
from tests.support import assert_same_rows, run_sql

SQL_ONLY_QUERIES = (
    queries.secret_findings,
    queries.source_mix,
    queries.exact_copy_groups,
    queries.benchmark_contamination,
)
NON_SQL_QUERIES = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.repeated_passage_removal,
    queries.near_duplicate_classes,
    queries.token_file_contents,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.exact_copy_groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["repeats", "copies", "benchmark"],
)
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    result_df, (expected_columns, expected_rows) = query(spark, small_tables), run_sql(
        statement, small_tables
    )
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def test_language_model_scores_hold_out_one_seventh_of_documents(spark, small_tables):
    scores = queries.language_model_scores(spark, small_tables).collect()
    held_out_rows = [
        row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    ]
    assert held_out_rows == [row for row in scores if row.held_out]
    statement = queries_sql.UNIGRAM_SCORES_SQL.format(
        held_out_ids=", ".join(str(row.doc_id) for row in held_out_rows)
    )
    expected_columns, expected_rows = run_sql(statement, small_tables)
    assert_same_rows(
        [[row[name] for name in expected_columns] for row in scores], expected_rows
    )
    assert sum(row.bits_per_byte for row in held_out_rows) / len(held_out_rows) < 3.5


def test_secret_findings_count_and_hash_known_pattern_matches(spark, data_folder):
    findings = queries.secret_findings(spark, str(data_folder / "sf0.01")).collect()
    assert any(row.spans for row in findings)
    for row in findings:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(pattern_spans.count, ("assign", "access", "hex"))
        )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, data_folder):
    scores_pdf = (
        queries.toxicity_scores(spark, str(data_folder / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    labeled_pdf = scores_pdf.merge(
        pd.read_parquet(data_folder / "sf0.1/labels.parquet")
    )
    positive_rate_by_label = labeled_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_empty_input_returns_no_rows_and_sql_queries_use_no_python_udfs(
    spark, small_tables, tmp_path, capsys
):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(max_workers=4) as pool:
        result_dfs = list(
            pool.map(
                lambda query: query(spark, str(tmp_path)),
                NON_SQL_QUERIES + SQL_ONLY_QUERIES,
            )
        )
        assert not any(pool.map(lambda df: df.collect(), result_dfs))
    for df in result_dfs[len(NON_SQL_QUERIES) :]:
        df.explain()
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, small_tables
):
    with ThreadPoolExecutor(max_workers=4) as pool:
        result_dfs = list(
            pool.map(
                lambda query: query(spark, small_tables),
                NON_SQL_QUERIES + SQL_ONLY_QUERIES,
            )
        )
        original_results = list(pool.map(lambda df: df.collect(), result_dfs))
        # In local mode, all tasks run on a single executor whose ID is available from SparkEnv.
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        recomputed_results = list(pool.map(lambda df: df.collect(), result_dfs))
    for original_rows, recomputed_rows in zip(original_results, recomputed_results):
        assert original_rows
        assert_same_rows(recomputed_rows, original_rows)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, corpus, tmp_path, either_plan
):
    # "grumble" is a placeholder for a toxic word.
    toxic_rows = [
        (n, f"{generate_text(n, 20)} grumble {generate_text(-n - 1_000, 20)} grumble")
        for n in range(40)
    ]
    clean_rows = [(n, generate_text(n, 42)) for n in range(40, 200)]
    rows = [
        *toxic_rows,
        *clean_rows,
        (300, f"{generate_text(40, 42)} more"),
        (301, f"{generate_text(500, 20)} and more"),
        *make_edge_case_rows(),
    ]
    corpus(rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1] * 40 + [0] * 160}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(500, 20)]}),
        tmp_path / "benchmark.parquet",
    )

    documents_df = stage_df = read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_df = store(stage(spark, stage_df, str(tmp_path)), name)
        stage_outputs.append(stage_df.collect())
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, tokenized_ids = (
        [row.doc_id for row in stage_rows] for stage_rows in stage_outputs
    )

    assert all(
        preserves_input_columns(stage_rows, documents_df)
        for stage_rows in stage_outputs[:-1]
    )
    assert {doc_id for doc_id, _ in rows} - set(non_toxic_ids) == set(range(40))
    assert (
        set(non_toxic_ids) - set(deduplicated_ids) == {300, 9002, 9003}
        and deduplicated_ids.count(9004) == 2
    )
    assert set(deduplicated_ids) - set(decontaminated_ids) == {301}
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) == pytest.approx(
        len(decontaminated_ids), rel=0.25
    )
    assert_same_rows(zip(tokenized_ids), zip(mixed_ids))
