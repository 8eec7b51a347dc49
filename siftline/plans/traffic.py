"""Daily site traffic metrics that combine the access log and shop events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.numeric import finite_or_null, percent_of, total
from siftline.functions.parsing import parse_timestamp
from siftline.functions.text import null_to_empty
from siftline.plans import events, logs
from siftline.sources.csv_files import scan_csv
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently, store


def daily_traffic(access_log: DataFrame, shop_events: DataFrame) -> DataFrame:
    """Return traffic metrics for each day in either table. Rows without a valid timestamp group under a null day.

    Both tables are pre-aggregated by day and path, IP address or user, so high-traffic days do not cause task skew.
    """
    requests = access_log.select(
        parse_timestamp("ts").cast("date").alias("day"),
        "status",
        *(null_to_empty(name).alias(name) for name in ("ip", "path")),
    )
    by_path = requests.groupBy("day", "path").agg(*logs.error_counts())
    by_ip = requests.select("day", "ip").distinct()
    payment_amount = F.when(F.col("event_type") == "payment", finite_or_null("amount"))
    by_user = shop_events.groupBy(F.to_date("ts").alias("day"), "user_id").agg(
        F.count("event_id").alias("event_count"),
        F.sum(payment_amount).alias("paid_amount"),
    )
    partial_aggregates = by_path.unionByName(
        by_ip, allowMissingColumns=True
    ).unionByName(by_user, allowMissingColumns=True)
    return partial_aggregates.groupBy("day").agg(
        total("requests").alias("requests"),
        F.count("ip").alias("addresses"),
        F.coalesce(percent_of(F.sum("errors"), F.sum("requests")), F.lit(0.0)).alias(
            "error_pct"
        ),
        F.expr(
            "min_by(path, IF(path IS NULL, NULL, struct(-requests, path))) AS busiest_path"
        ),
        total("event_count").alias("event_count"),
        F.count("user_id").alias("shoppers"),
        total("paid_amount").alias("paid_amount"),
    )


def run_traffic_report(
    spark: SparkSession,
    source: str,
    event_source: str,
    output: str,
    time_column: str = "ts",
) -> DataFrame:
    """Write ``daily_traffic``, the full ``log_report`` and ``event_summary`` from log and event CSV files.

    Each input is parsed once, and a missing input fails the job. A rerun overwrites all three tables.
    Returns ``daily_traffic``.
    """
    store_parsed = partial(store, purpose="parsed")
    access_log, shop_events = run_concurrently(
        spark,
        lambda: scan_csv(
            spark, source, logs.log_schema(time_column), store_parsed
        ).withColumnRenamed(time_column, "ts"),
        lambda: scan_csv(spark, event_source, events.EVENT_SCHEMA, store_parsed),
    )
    daily_df, *_ = run_concurrently(
        spark,
        lambda: write_parquet(
            daily_traffic(access_log, shop_events), f"{output}/daily_traffic"
        ),
        lambda: write_parquet(logs.build_report(access_log), f"{output}/log_report"),
        lambda: write_parquet(
            events.build_verified_summary(shop_events), f"{output}/event_summary"
        ),
    )
    return daily_df
