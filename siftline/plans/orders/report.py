"""Sales report: key metrics, sales by category and top regions for orders cleaned with the report preset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.numeric import is_close, round_half_even, total, truncate_sum
from siftline.functions.parsing import parse_date
from siftline.operators.ranking import top_rows, with_row_number
from siftline.plans.orders.cleaning import (
    FillPrices,
    clean_for_report,
    preprocess_for_report,
    prepare_orders,
)
from siftline.plans.orders.digest import (
    build_cumulative_digests,
    build_order_digest,
    impute_cell_prices,
)
from siftline.plans.orders.schema import scan_orders
from siftline.sources.snapshots import (
    RUN_COLUMN,
    Snapshot,
    SnapshotStore,
    end_of_day_timestamp,
)
from siftline.workspace import store

TOP_REGIONS = 5
REPORT_TABLE = "report"
MONTH_END_TABLE = "month_end_report"


def build_report_digest(raw: DataFrame) -> DataFrame:
    return build_order_digest(preprocess_for_report(prepare_orders(raw)), ["region"])


def build_report(
    digest: DataFrame, top_regions: int = TOP_REGIONS, runs: Sequence[str] = ()
) -> DataFrame:
    """Build the report from a stored digest, as one table with ``total``, ``category`` and ``region`` sections.

    ``orders`` counts all rows in the total section, and rows with an order ID elsewhere. ``place`` ranks by
    unrounded sales. Category sales are then rounded half up to cents, using a decimal sum so that the result
    is independent of row order. The total quantity is truncated.
    """
    cells = impute_cell_prices(digest, FillPrices.for_report, runs)
    aggregates = [
        total("quantity").alias("quantity"),
        total("sales").alias("sales"),
        total("decimal_sales").alias("decimal_sales"),
        F.try_divide(F.sum("sales"), F.sum("priced_rows")).alias("average_order"),
    ]
    grand_totals = cells.groupBy(*runs).agg(
        F.lit("total").alias("section"),
        F.lit("all").alias("label"),
        total("row_count").alias("orders"),
        *aggregates,
    )
    measures = ["id_count", "quantity", "sales", "decimal_sales", "priced_rows"]
    subtotals = (
        cells.unpivot([*runs, *measures], ["category", "region"], "section", "label")
        .where(F.isnotnull("label"))
        .groupBy(*runs, "section", "label")
        .agg(total("id_count").alias("orders"), *aggregates)
    )
    section = F.col("section")
    fits_decimal = is_close(
        F.col("decimal_sales").cast("double"), "sales", relative=1e-9, absolute=1e-3
    )
    rounded_sales = F.when(
        fits_decimal, F.round("decimal_sales", 2).cast("double")
    ).otherwise(round_half_even("sales", 2))
    return (
        with_row_number(
            grand_totals.unionByName(subtotals),
            [F.desc("sales"), "label"],
            [*runs, "section"],
        )
        .where((section != "region") | (F.col("place") <= top_regions))
        .select(
            *runs,
            "section",
            "label",
            "place",
            "orders",
            F.when(section == "total", truncate_sum("quantity"))
            .otherwise(F.col("quantity"))
            .alias("quantity"),
            F.when(section == "category", rounded_sales)
            .otherwise(F.col("sales"))
            .alias("sales"),
            "average_order",
        )
    )


def build_month_end_reports(
    raw: DataFrame, top_regions: int = TOP_REGIONS
) -> DataFrame:
    """Build a point-in-time report for the last day (``as_of``) of every month that has orders.

    Each run, including its medians, uses only the orders dated on or before ``as_of``. The input is scanned once.
    """
    orders = preprocess_for_report(prepare_orders(raw)).withColumn(
        "as_of", F.last_day(parse_date("order_date"))
    )
    monthly_digests = store(
        build_order_digest(orders, ["region"], runs=["as_of"]), "digest"
    ).where(F.isnotnull("as_of"))
    return build_report(
        build_cumulative_digests(monthly_digests, "as_of"), top_regions, runs=["as_of"]
    )


def largest_orders(raw: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` rows by sales amount under the report preset, breaking ties on the other columns."""
    columns = ["order_id", "region", "category", "quantity", "unit_price", "discount"]
    sort_order = [F.desc_nulls_last("sales_amount"), *map(F.asc_nulls_last, columns)]
    top_orders = top_rows(clean_for_report(raw).drop("order_date"), sort_order, count)
    return top_orders.where(F.isnotnull("sales_amount")).select(
        "place", *columns, "sales_amount"
    )


def run_sales_report(
    spark: SparkSession, source: str, output: str, top_regions: int = TOP_REGIONS
) -> Snapshot:
    """Build the sales report from order CSV files and save it as a new snapshot, preserving earlier ones."""
    digest = scan_orders(
        spark, source, lambda raw: store(build_report_digest(raw), "digest")
    )
    return SnapshotStore(spark, output).add(
        {REPORT_TABLE: build_report(digest, top_regions)}
    )


def run_report_backfill(
    raw: DataFrame, output: str, top_regions: int = TOP_REGIONS
) -> DataFrame:
    """Backfill a report for every month end, and return the key metrics of all stored reports.

    Months present in the input are overwritten, and all other stored months are preserved.
    """
    reports = build_month_end_reports(raw, top_regions).withColumn(
        RUN_COLUMN, end_of_day_timestamp("as_of")
    )
    history = SnapshotStore(raw.sparkSession, output).write_runs(
        MONTH_END_TABLE, reports
    )
    return history.where(F.col("section") == "total").select(
        "as_of",
        "orders",
        F.col("quantity").try_cast("bigint").alias("total_quantity"),
        F.col("sales").alias("total_sales"),
        "average_order",
    )
