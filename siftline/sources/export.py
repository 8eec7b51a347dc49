"""Exports that are read back and validated against their source."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import total
from siftline.functions.text import null_to_empty
from siftline.operators.aggregation import aggregate_rows
from siftline.sources.csv_files import read_csv, write_csv
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently

_WRITERS = {"csv": write_csv, "parquet": write_parquet}
_HASH_SEEDS = (1, 2)


def export_table(df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite ``<folder>/csv`` and ``<folder>/parquet`` and return DataFrames that read them back, by format."""
    write_tasks = (
        partial(write, df, f"{folder}/{file_format}")
        for file_format, write in _WRITERS.items()
    )
    return dict(zip(_WRITERS, run_concurrently(df.sparkSession, *write_tasks)))


def run_verified_export(df: DataFrame, output: str) -> DataFrame:
    """Export a table and validate it with ``compare_copies``, using the columns found in the written files."""
    spark = df.sparkSession
    export_table(df, output)
    copies = {
        "csv": read_csv(spark, f"{output}/csv", df.schema),
        "parquet": spark.read.parquet(f"{output}/parquet"),
    }
    return compare_copies(df, copies)


def compare_copies(source_df: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per copy (``file_format``) and column, with size metrics and a ``matches`` flag.

    A copy matches if it has exactly the source's rows, including duplicates; nulls and empty strings compare equal.
    The comparison uses fingerprints, so each table is scanned once and no data rows are shuffled.
    """
    expected_fingerprint = source_df.agg(fingerprint(source_df.columns)).first()[0]

    def profile_copy(file_format: str, copy_df: DataFrame) -> DataFrame:
        matches = (fingerprint(copy_df.columns) == expected_fingerprint) & F.lit(
            copy_df.columns == source_df.columns
        )
        metrics = (
            [
                F.lit(file_format).alias("file_format"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("rows_read"),
                F.lit(len(copy_df.columns)).alias("columns_read"),
                F.count_if(_text(name) != "").alias("filled_cells"),
                total(F.length(_text(name))).alias("characters"),
                matches.alias("matches"),
            ]
            for name in copy_df.columns
        )
        return aggregate_rows(copy_df, metrics)

    return reduce(DataFrame.union, starmap(profile_copy, copies.items()))


def fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum from the row count and the exact sums of two independent 64-bit row hashes.

    The result is independent of row order. A missing, added, duplicated or modified row changes the fingerprint,
    with a collision probability of about 1 in 2^128.
    """
    string_columns = [_text(name) for name in columns]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *string_columns).cast("decimal(28,0)"))
        for seed in _HASH_SEEDS
    )
    return F.concat_ws(":", F.count("*"), *hash_sums)


def _text(name: str) -> Column:
    return null_to_empty(F.col(name).cast("string"))
