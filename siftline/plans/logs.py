"""Web access log analysis. All fields are strings and are compared exactly; nulls are treated as empty strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.numeric import percent_of, total
from siftline.functions.parsing import parse_count, parse_hour_start, parse_timestamp
from siftline.functions.text import null_to_empty
from siftline.operators.anomalies import DEFAULT_Z_LIMIT, find_anomalies
from siftline.operators.distribution import QUARTILES
from siftline.operators.joins import attach_scalars
from siftline.operators.outliers import box_stats
from siftline.operators.periods import Periods
from siftline.operators.ranking import top_rows, with_row_number
from siftline.operators.sketches import (
    DEFAULT_RANK_ERROR,
    approx_quantiles,
    find_frequent_keys,
)
from siftline.sources.csv_files import scan_csv
from siftline.workspace import materialize, store

TOP_ADDRESSES = 10


def log_schema(time_column: str = "ts") -> str:
    """Return the DDL schema of the log columns required by the report and the streaming jobs."""
    return f"ip string, `{time_column}` string, path string, status string"


def is_server_error(status: str = "status") -> Column:
    return F.startswith(status, F.lit("5"))


def error_counts() -> list[Column]:
    """Return aggregates that count ``requests`` and server ``errors``."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("errors"),
    ]


def with_error_pct(counts: DataFrame, errors: str = "errors") -> DataFrame:
    return counts.withColumn("error_pct", percent_of(errors, "requests"))


def traffic_sections() -> list[tuple[str, Column]]:
    """Return (section, label) pairs for status, path and hour. The hour is an unvalidated substring of ``ts``."""
    return [
        ("status", null_to_empty("status")),
        ("path", null_to_empty("path")),
        ("hour", null_to_empty(F.substring("ts", 12, 2))),
    ]


def count_sections(log: DataFrame, sections: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count ``requests`` per ``section`` and non-null ``label`` in one pass, for batch or streaming input."""
    stack_args = (column for name, label in sections for column in (F.lit(name), label))
    labels = log.select(
        F.stack(F.lit(len(sections)), *stack_args).alias("section", "label")
    )
    return (
        labels.where(F.isnotnull("label"))
        .groupBy("section", "label")
        .agg(F.count("*").alias("requests"))
    )


def build_report(log: DataFrame, top_addresses: int = TOP_ADDRESSES) -> DataFrame:
    """Count requests by status, path, hour of day and top IP address, plus total requests and server errors.

    The log is read once. Each row has its ``share_pct`` of all requests and its rank (``place``) in its section.
    """
    counts = store(
        count_sections(log, [*traffic_sections(), ("ip", null_to_empty("ip"))]),
        "counts",
    )
    section = F.col("section")
    requests = F.col("requests")
    totals = counts.where(section == "status").agg(
        total(requests).alias("all_requests"),
        total(F.when(is_server_error("label"), requests)).alias("errors"),
    )
    report_rows = materialize(
        counts.where(section != "ip")
        .union(
            counts.where(section == "ip")
            .orderBy(requests.desc(), "label")
            .limit(top_addresses)
        )
        .union(
            totals.selectExpr("'total'", "stack(2, 'all', all_requests, '5xx', errors)")
        )
    )
    requests_desc = F.when(section.isin("path", "ip"), requests).desc()
    ranked = with_row_number(
        report_rows, [requests_desc, "label"], ["section"], data_type="bigint"
    )
    share = F.coalesce(percent_of(requests, "all_requests"), F.lit(0.0)).alias(
        "share_pct"
    )
    with_total = attach_scalars(
        ranked, report_rows.frame.agg(F.max(requests).alias("all_requests"))
    )
    return with_total.select("section", "label", "requests", share, "place")


def run_log_report(
    spark: SparkSession,
    source: str,
    top_addresses: int = TOP_ADDRESSES,
    time_column: str = "ts",
) -> DataFrame:
    """Build the report from CSV log files with headers. Fails if the path or a required column is missing."""

    def generate_report(log: DataFrame) -> DataFrame:
        return build_report(log.withColumnRenamed(time_column, "ts"), top_addresses)

    return scan_csv(spark, source, log_schema(time_column), generate_report)


def path_error_rates(log: DataFrame) -> DataFrame:
    """Compute request counts by status class and the server error rate for each path."""
    status_counts = {
        f"status_{digit}xx": F.count_if(F.startswith("status", F.lit(digit)))
        for digit in "2345"
    }
    counts = log.groupBy(_null_to_empty_column("path")).agg(
        F.count("*").alias("requests"),
        *(count.alias(name) for name, count in status_counts.items()),
    )
    other_count = F.expr(" - ".join(["requests", *status_counts]))
    return with_error_pct(
        counts.withColumn("status_other", other_count), errors="status_5xx"
    )


def errors_by_address(log: DataFrame) -> DataFrame:
    return log.groupBy(_null_to_empty_column("ip")).agg(*error_counts())


def errors_by_hour(log: DataFrame) -> DataFrame:
    """Count requests and server errors per calendar hour. Rows without a valid timestamp are grouped under null."""
    return log.groupBy(parse_hour_start("ts").alias("hour_start")).agg(*error_counts())


def find_anomalous_error_hours(
    log: DataFrame, z_limit: float = DEFAULT_Z_LIMIT
) -> DataFrame:
    """Return the calendar hours whose server error rate is a z-score outlier."""
    hourly = materialize(with_error_pct(errors_by_hour(log)))
    return find_anomalies(
        hourly.derive(hourly.frame.where(F.isnotnull("hour_start"))),
        "error_pct",
        limit=z_limit,
    )


def top_addresses_per_path(log: DataFrame, count: int = TOP_ADDRESSES) -> DataFrame:
    """Return the top IP addresses by request count for each path, with their share of the path's requests."""
    ip_counts = log.groupBy(
        _null_to_empty_column("path"), _null_to_empty_column("ip")
    ).agg(F.count("*").alias("requests"))
    path_totals = ip_counts.groupBy("path").agg(
        F.sum("requests").alias("path_requests")
    )
    top_ips = top_rows(ip_counts, [F.desc("requests"), "ip"], count, ["path"])
    share = percent_of("requests", "path_requests").alias("share_pct")
    return top_ips.join(path_totals, "path").select(
        "path", "place", "ip", "requests", share
    )


def address_period_changes(log: DataFrame, days: int = 7) -> DataFrame:
    """Compare each IP address's request count in the last ``days`` days of the log with the previous period."""
    request_date = parse_timestamp("ts").cast("date")
    periods = Periods.ending_with(log, request_date, days)
    # Valid timestamps sort lexicographically, so filter on the raw column to let predicate pushdown skip older files.
    recent = log.where(F.col("ts") >= periods.bounds()["previous_start"].cast("string"))
    requests = recent.select(
        _null_to_empty_column("ip"),
        request_date.alias("request_date"),
        F.lit(1).alias("requests"),
    )
    changes = requests.groupBy("ip").agg(*periods.totals("request_date", "requests"))
    return changes.where("current_requests + previous_requests > 0")


def response_size_box_stats_by_path(log: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of response size for each path."""
    return box_stats(
        log.select(_null_to_empty_column("path"), _size()), "size", ["path"]
    )


def approx_response_size_stats_by_status(
    log: DataFrame, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Summarize response size per status in one pass. Quartiles are approximate; all other statistics are exact."""
    size_stats = (
        log.select(_null_to_empty_column("status"), _size())
        .groupBy("status")
        .agg(
            F.count("size").alias("n"),
            F.avg("size").alias("mean"),
            F.stddev_samp("size").alias("stddev"),
            F.min("size").alias("min_bytes"),
            *approx_quantiles("size", QUARTILES, rank_error),
            F.max("size").alias("max_bytes"),
        )
    )
    return size_stats.where(F.col("n") > 0)


def find_frequent_ips(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the IP addresses that send at least ``min_share`` of all requests, using a bounded-memory sketch."""
    return find_frequent_keys(
        log.select(_null_to_empty_column("ip")), "ip", min_share
    ).toDF("ip", "requests", "total_requests")


def _null_to_empty_column(name: str) -> Column:
    return null_to_empty(name).alias(name)


def _size() -> Column:
    return parse_count("bytes").alias("size")
