"""Corpus pipeline: filter toxic documents, remove near duplicates, decontaminate, mix sources and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Every stage treats null text as empty, accepts null and duplicate ids, and returns an empty result for empty input.
All stages but the last return rows unchanged, including extra columns. Duplicate rows are deduplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from siftline.llm.decontamination import drop_contaminated
from siftline.llm.jaccard_join import drop_near_duplicates
from siftline.llm.mixing import mix_sources
from siftline.llm.queries import TOKEN_LAYOUT, TOKENIZER_FILE
from siftline.llm.token_files import read_token_file_index, write_token_files
from siftline.llm.tokenizing import tokenizer_path
from siftline.llm.toxicity import ToxicityModel, drop_toxic
from siftline.session import build_session
from siftline.sources.tables import read_table, write_parquet
from siftline.workspace import scratch_folder, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop every document it classifies as toxic."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, downweighting large sources and upweighting small ones."""
    return mix_sources(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files in shuffled order and return the index of document locations.

    If ``output`` is omitted, the files go to a scratch directory that exists for the lifetime of the application.
    """
    output_dir = output or scratch_folder(spark, "token-files")
    write_token_files(
        docs, output_dir, tokenizer_path(TOKENIZER_FILE), TOKEN_LAYOUT, sort_by_id=False
    )
    return read_token_file_index(spark, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="new folder for the token files, their manifest and the index of documents",
    )
    args = parser.parse_args()
    write_parquet(
        run(build_session(), args.tables, args.output), f"{args.output}/index"
    )


if __name__ == "__main__":
    main()
