"""Corpus queries, each taking a Spark session and a directory with ``documents``, ``labels`` and ``benchmark``."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.context_tree import compute_code_lengths
from siftline.llm.decontamination import find_contamination
from siftline.llm.documents import DOCUMENT_KEY, assign_fold
from siftline.llm.exact_copies import mark_exact_duplicates
from siftline.llm.jaccard_join import cluster_near_duplicates
from siftline.llm.mixing import mix_sources
from siftline.llm.repeated_passages import remove_repeated_passages
from siftline.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RandomnessModel,
    generate_training_samples,
    find_secrets,
)
from siftline.llm.token_files import (
    TokenLayout,
    read_token_file_index,
    write_token_files,
)
from siftline.llm.tokenizing import tokenizer_path
from siftline.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from siftline.llm.unigram import compute_unigram_scores
from siftline.operators.joins import join_null_safe
from siftline.sources.tables import read_table
from siftline.workspace import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LAYOUT = TokenLayout(end_id=2)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting and under a unigram baseline.

    One in seven ids is held out from training. Null ids are never held out.
    """
    documents = read_table(spark, tables, "documents")
    is_held_out = assign_fold(7).eqNullSafe(2)
    train_documents = documents.where(~is_held_out)
    code_lengths = compute_code_lengths(
        train_documents, documents.where(is_held_out)
    ).dropDuplicates(list(DOCUMENT_KEY))
    return join_null_safe(
        compute_unigram_scores(documents, train_documents), code_lengths, DOCUMENT_KEY
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("log10_probability").alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return all credential spans per document, with counts and a digest of the known-pattern matches."""
    documents = read_table(spark, tables, "documents")
    findings = find_secrets(
        documents, RandomnessModel.fit(generate_training_samples(documents))
    )
    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text's toxicity probability. Labels are held out for one in five ids, but never for null ids."""
    documents = read_table(spark, tables, "documents")
    is_held_out = assign_fold(5).eqNullSafe(0)
    model = ToxicityModel.fit(
        documents, read_table(spark, tables, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return cluster_near_duplicates(read_table(spark, tables, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and a checksum of its token ids."""
    output_dir = scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, tables, "documents"),
        output_dir,
        tokenizer_path(TOKENIZER_FILE),
        TOKEN_LAYOUT,
    )
    return read_token_file_index(spark, output_dir)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its document count."""
    return mix_sources(read_table(spark, tables, "documents"), copy_column="copy")


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    marked = mark_exact_duplicates(read_table(spark, tables, "documents"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    overlap = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
