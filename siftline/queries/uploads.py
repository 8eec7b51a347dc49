"""Queries over ``order_files``, the CSV files that senders upload."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.plans.orders import uploads
from siftline.sources.replay import replay
from siftline.sources.tables import read_table
from siftline.streaming import uploads as streams
from siftline.workspace import scratch_folder


def order_files_scan_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records of all uploads as string columns, regardless of each file's schema."""
    return uploads.scan_as_text(_read_order_files(spark, tables_dir))


def order_files_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the complete uploads into a typed order table and return it. Invalid values become null."""
    return uploads.run_upload_load(
        _read_order_files(spark, tables_dir), scratch_folder(spark, "uploads")
    )


def order_files_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the inferred type and completeness of each upload's columns to detect schema drift by sender."""
    return uploads.infer_column_types(_read_order_files(spark, tables_dir))


def order_files_input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each upload for the sales monitor and report the reason for any rejection."""
    return uploads.validate_for_monitor(_read_order_files(spark, tables_dir))


def stream_upload_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all uploads as a stream and report whether each was loaded or quarantined, and what it contained."""
    output = replay(
        _read_order_files(spark, tables_dir),
        partial(streams.start_upload_ingestion, spark),
        "parquet",
    )
    return streams.read_file_outcomes(spark, output)


def _read_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_files")
