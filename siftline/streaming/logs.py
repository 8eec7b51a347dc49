"""Request counts, updated incrementally as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftline.plans import logs
from siftline.streaming.runner import TriggerConfig, read_file_stream
from siftline.streaming.tables import AppendTable, KeyedTable


def start_log_counts(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    time_column: str = "ts",
) -> StreamingQuery:
    """Count requests by status, path and hour of day, with totals for all requests and for server errors."""
    total_sections = [
        ("total", F.lit("all")),
        ("total", F.when(logs.is_server_error(), "5xx")),
    ]
    requests_df = _read_request_stream(spark, source, pace, time_column)
    counts_df = logs.count_sections(
        requests_df, logs.traffic_sections() + total_sections
    )
    return _get_log_counts_table(spark, output).follow(counts_df, output, pace)


def read_log_counts(spark: SparkSession, output: str) -> DataFrame:
    return _get_log_counts_table(spark, output).read()


def start_address_counts(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    time_column: str = "ts",
) -> StreamingQuery:
    """Count requests and server errors per IP address."""
    counts_df = logs.errors_by_address(
        _read_request_stream(spark, source, pace, time_column)
    )
    return _get_address_counts_table(spark, output).follow(counts_df, output, pace)


def read_address_counts(spark: SparkSession, output: str) -> DataFrame:
    return _get_address_counts_table(spark, output).read()


def start_hourly_errors(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    time_column: str = "ts",
) -> StreamingQuery:
    """Track the server error rate per calendar hour. Late rows update previously published hours."""
    error_rates_df = logs.with_error_pct(
        logs.errors_by_hour(_read_request_stream(spark, source, pace, time_column))
    )
    return _get_hourly_errors_table(spark, output).follow(error_rates_df, output, pace)


def read_hourly_errors(spark: SparkSession, output: str) -> DataFrame:
    return _get_hourly_errors_table(spark, output).read()


def _read_request_stream(
    spark: SparkSession, source: str, pace: TriggerConfig, time_column: str
) -> DataFrame:
    return read_file_stream(
        spark, source, logs.log_schema(time_column), pace
    ).withColumnRenamed(time_column, "ts")


def _get_log_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "section string, label string, requests bigint"
    return KeyedTable(
        AppendTable(spark, f"{output}/log_counts", schema), ("section", "label")
    )


def _get_address_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "ip string, requests bigint, errors bigint"
    return KeyedTable(AppendTable(spark, f"{output}/address_counts", schema), ("ip",))


def _get_hourly_errors_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "hour_start timestamp_ntz, requests bigint, errors bigint, error_pct double"
    )
    return KeyedTable(
        AppendTable(spark, f"{output}/hourly_errors", schema), ("hour_start",)
    )
