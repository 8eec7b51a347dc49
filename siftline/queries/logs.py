"""Queries over ``access_log``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.plans import logs, traffic
from siftline.sources.replay import write_scratch_csv, replay
from siftline.sources.tables import read_table
from siftline.streaming import logs as streams
from siftline.workspace import scratch_folder


def log_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests by status, path, hour of day and top IP address in a single scan of the log files."""
    return logs.run_log_report(
        spark, write_scratch_csv(_read_access_log(spark, tables))
    )


def daily_traffic_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily request, IP, error, shopper and payment metrics written alongside the two full reports."""
    sources = write_scratch_csv(_read_access_log(spark, tables)), write_scratch_csv(
        read_table(spark, tables, "shop_events")
    )
    return traffic.run_traffic_report(spark, *sources, scratch_folder(spark, "traffic"))


def log_path_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per path by status class to identify failing routes."""
    return logs.path_error_rates(_read_access_log(spark, tables))


def log_error_anomaly_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outages: hours whose server error rate is at least two standard deviations from the mean."""
    return logs.find_anomalous_error_hours(_read_access_log(spark, tables))


def log_top_ips_per_path(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten IP addresses by request count for each path."""
    return logs.top_addresses_per_path(_read_access_log(spark, tables))


def log_ip_period_change(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest week-over-week change in requests per IP, including IPs seen in only one of the weeks."""
    return logs.address_period_changes(_read_access_log(spark, tables))


def log_bytes_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outliers of response size per path to find oversized responses."""
    return logs.response_size_box_stats_by_path(_read_access_log(spark, tables))


def approx_bytes_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize response sizes per status, using approximate quartiles to bound memory use."""
    return logs.approx_response_size_stats_by_status(_read_access_log(spark, tables))


def approx_frequent_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Find IP addresses that account for at least 0.1% of requests, without keeping a counter per IP."""
    return logs.find_frequent_ips(_read_access_log(spark, tables))


def stream_log_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log as a stream and return request counts by status, path and hour of day."""
    output = replay(
        _read_access_log(spark, tables), partial(streams.start_log_counts, spark)
    )
    return streams.read_log_counts(spark, output)


def stream_ip_counts_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log as a stream and return the upserted request and error counts per IP address."""
    output = replay(
        _read_access_log(spark, tables), partial(streams.start_address_counts, spark)
    )
    return streams.read_address_counts(spark, output)


def stream_log_hourly_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log as a stream and return the error rate per calendar hour, including late-arriving rows."""
    output = replay(
        _read_access_log(spark, tables), partial(streams.start_hourly_errors, spark)
    )
    return streams.read_hourly_errors(spark, output)


def _read_access_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_log")
