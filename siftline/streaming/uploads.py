"""Streaming ingestion of uploaded order files, each parsed using its own header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftline.functions.numeric import positive_or_null, total
from siftline.plans.orders import uploads
from siftline.streaming.runner import (
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)
from siftline.streaming.tables import AppendTable
from siftline.workspace import run_concurrently

log = logging.getLogger(__name__)

UPLOAD_SCHEMA = "file_id bigint, content string"
_TABLE_SCHEMAS = {
    "loaded_files": "file_id bigint",
    "set_aside": f"{UPLOAD_SCHEMA}, missing_columns array<string>",
    "orders": (
        "file_id bigint, order_id string, order_date date, region string, category string, quantity double, "
        "unit_price double, discount double, bad_cells int"
    ),
}


def start_upload_ingestion(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Parse incoming uploads (Parquet rows of file_id and content) and append the typed records to ``orders``.

    Uploads with missing columns are quarantined unchanged in ``set_aside``; the rest are recorded in ``loaded_files``.
    Malformed files and invalid values do not fail the stream.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        checked_df = uploads.with_missing_columns(files_df)
        has_required_columns = F.size("missing_columns") == 0

        def append_and_count(table_name: str, df: DataFrame) -> int:
            table = _get_ingestion_table(spark, output, table_name)
            table.append(df, batch_id)
            return table.read_batches([batch_id]).count()

        counts = run_concurrently(
            files_df.sparkSession,
            lambda: append_and_count(
                "loaded_files", checked_df.where(has_required_columns).select("file_id")
            ),
            lambda: append_and_count("orders", uploads.scan_typed(files_df)),
            lambda: append_and_count(
                "set_aside", checked_df.where(~has_required_columns)
            ),
        )
        log.info(
            "Batch %d: loaded %d files with %d orders, set %d files aside",
            batch_id,
            *counts,
        )

    return start_foreach_batch(
        read_file_stream(spark, source, UPLOAD_SCHEMA, pace, "parquet"),
        output,
        pace,
        process_batch,
    )


def read_ingestion_table(
    spark: SparkSession, output: str, table_name: str
) -> DataFrame:
    """Read one of the ingestion tables: ``orders``, ``loaded_files`` or ``set_aside``."""
    return _get_ingestion_table(spark, output, table_name).read()


def read_file_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed file with its outcome (loaded or quarantined) and metrics for its stored orders."""
    loaded_df = read_ingestion_table(spark, output, "loaded_files").select(
        "file_id", F.lit("loaded"), F.array()
    )
    quarantined_df = read_ingestion_table(spark, output, "set_aside")
    outcomes_df = quarantined_df.selectExpr(
        "file_id", "'set_aside' AS outcome", "missing_columns"
    ).union(loaded_df)
    metrics_df = (
        read_ingestion_table(spark, output, "orders")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("rows_loaded"),
            total("bad_cells").alias("bad_cells"),
            total(positive_or_null("quantity") * positive_or_null("unit_price")).alias(
                "gross_sales"
            ),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return outcomes_df.join(metrics_df, "file_id", "left").fillna(
        0, ["rows_loaded", "bad_cells", "gross_sales"]
    )


def _get_ingestion_table(
    spark: SparkSession, output: str, table_name: str
) -> AppendTable:
    return AppendTable(spark, f"{output}/{table_name}", _TABLE_SCHEMAS[table_name])
