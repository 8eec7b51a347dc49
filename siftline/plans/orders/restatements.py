"""Track how late-arriving orders and updated medians restate the daily sales already published by the monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.plans.orders.cleaning import nullify_invalid_prices
from siftline.plans.orders.digest import build_cumulative_digests
from siftline.plans.orders.monitor import build_daily_digest, get_valid_cells
from siftline.plans.orders.schema import parse_amounts
from siftline.workspace import store

DELIVERY_COLUMN = "delivery_no"
_RUN_SCHEMA = f"order_date date, orders bigint, sales double, {DELIVERY_COLUMN} bigint"


def daily_sales_by_run(deliveries: DataFrame) -> DataFrame:
    """Compute daily ``orders`` and ``sales`` as of each delivery, using medians of the rows received so far.

    The orders are scanned once, regardless of the number of deliveries.
    """
    orders = nullify_invalid_prices(parse_amounts(deliveries, keep=[DELIVERY_COLUMN]))
    digests = store(build_daily_digest(orders, runs=[DELIVERY_COLUMN]), "digest")
    valid_cells = get_valid_cells(
        build_cumulative_digests(digests, DELIVERY_COLUMN, overall_median=True),
        [DELIVERY_COLUMN],
    )
    return valid_cells.groupBy("order_date", DELIVERY_COLUMN).agg(
        F.sum("row_count").alias("orders"), F.sum("sales").alias("sales")
    )


def write_runs(deliveries: DataFrame, output: str) -> None:
    """Write each run as JSON to ``runs/delivery_no=<n>``, overwriting only that run's partition."""
    writer = (
        daily_sales_by_run(deliveries)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(DELIVERY_COLUMN).json(f"{output}/runs")


def compare_runs(spark: SparkSession, output: str) -> DataFrame:
    """Return each day's first and final totals across stored runs, and the delivery that completed its orders."""
    runs = spark.read.schema(_RUN_SCHEMA).json(f"{output}/runs")
    return runs.groupBy("order_date").agg(
        F.min(DELIVERY_COLUMN).alias("first_delivery"),
        F.min_by("orders", DELIVERY_COLUMN).alias("first_orders"),
        F.min_by("sales", DELIVERY_COLUMN).alias("first_sales"),
        # A day's order count never decreases, so its final count is also its maximum.
        F.min_by(DELIVERY_COLUMN, F.struct(-F.col("orders"), DELIVERY_COLUMN)).alias(
            "complete_delivery"
        ),
        F.max_by("orders", DELIVERY_COLUMN).alias("final_orders"),
        F.max_by("sales", DELIVERY_COLUMN).alias("final_sales"),
    )


def run_sales_restatements(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write daily sales as of each delivery in a Parquet orders table, then compare all stored runs."""
    write_runs(spark.read.parquet(source), output)
    return compare_runs(spark, output)
