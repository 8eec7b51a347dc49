"""Summaries of fully cleaned orders, and the job that cleans a delivery and writes every summary."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import VerificationError
from siftline.functions.numeric import to_fixed_point, round_half_even, total
from siftline.operators.guards import require_columns
from siftline.operators.joins import attach_scalars, prepare_lookup, lookup_join
from siftline.operators.outliers import audit_clamped_rows
from siftline.operators.pivot import Pivot
from siftline.operators.ranking import with_row_number
from siftline.plans.orders.cleaning import (
    WINSORIZED_COLUMNS,
    FULLY_CLEANED_COLUMNS,
    FullCleaning,
    clean_fully,
    prepare_orders,
)
from siftline.plans.orders.schema import scan_orders
from siftline.sources.csv_files import write_csv
from siftline.sources.metrics import report_metrics
from siftline.sources.tables import write_parquet
from siftline.workspace import Measured, materialize, run_concurrently, store

CATEGORY_DETAIL_COLUMNS = ("category_name_ko", "category_group")
METRICS_SCHEMA = "input_rows bigint, saved_rows bigint, unmatched_rows bigint, clamped_rows bigint, outliers_left bigint"

# Decimal places for the numeric columns in the CSV summaries.
OUTPUT_DECIMAL_PLACES = {
    "average_unit_price": 2,
    "average_discount": 4,
    "total_sales": 2,
}


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned orders read back from storage, and the job's metrics."""

    orders: DataFrame
    metrics: dict[str, int]


def build_category_lookup(categories: DataFrame) -> Measured:
    """Build a lookup of each category's display name and group. Fails on duplicate categories."""
    require_columns(categories, ["category", *CATEGORY_DETAIL_COLUMNS])
    return prepare_lookup(
        categories.select("category", *CATEGORY_DETAIL_COLUMNS), ["category"]
    )


def compute_segment_totals(cleaned_df: DataFrame) -> Measured:
    """Aggregate orders by region and category, including null categories. All summaries derive from this result."""
    return materialize(
        cleaned_df.groupBy("region", "category").agg(
            F.count("*").alias("order_rows"),
            F.count("order_id").alias("order_count"),
            total("quantity").alias("total_quantity"),
            F.avg("unit_price").alias("average_unit_price"),
            F.avg("discount").alias("average_discount"),
            _round_to_cents(total("sales_amount")).alias("total_sales"),
        )
    )


def region_category_summary(segments: Measured) -> DataFrame:
    """Return totals by region and non-null category, ranked by descending sales."""
    categorized_df = segments.frame.where(F.isnotnull("category")).drop("order_rows")
    return with_row_number(
        segments.derive(categorized_df), [F.desc("total_sales"), "region", "category"]
    )


def sales_pivot(segments: Measured) -> Pivot:
    """Pivot sales by region and category, with row and column totals."""
    return Pivot.of(
        segments.frame.withColumnRenamed("total_sales", "sales"),
        "region",
        "category",
        "sales",
        places=2,
    )


def category_group_summary(segments: Measured, lookup: Measured) -> DataFrame:
    """Return totals by category group, ranked by descending sales. Categories not in the lookup are excluded."""
    group_totals = (
        lookup_join(segments.frame, lookup, ["category"])
        .where(F.isnotnull("category_group"))
        .groupBy("category_group")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_quantity").alias("total_quantity"),
            _round_to_cents(F.sum("total_sales")).alias("total_sales"),
        )
    )
    return with_row_number(
        lookup.derive(group_totals), [F.desc("total_sales"), "category_group"]
    )


def compute_lookup_coverage(segments: Measured, lookup: Measured) -> DataFrame:
    """Return one row counting all ``order_rows`` and the ``unmatched_rows`` with no display name in the lookup."""
    return lookup_join(segments.frame, lookup, ["category"]).agg(
        total("order_rows").alias("order_rows"),
        total(F.when(F.isnull("category_name_ko"), F.col("order_rows"))).alias(
            "unmatched_rows"
        ),
    )


def write_region_category_summary(segments: Measured, output: str) -> DataFrame:
    """Write the summary as CSV with its averages rounded for display, and return it unrounded."""
    summary = region_category_summary(segments)
    _write_summary(summary, f"{output}/region_category_summary")
    return summary


def write_sales_pivot(segments: Measured, output: str) -> DataFrame:
    """Write the pivot as CSV in wide format, and return it in long format."""
    pivot = sales_pivot(segments)
    pivot.write_wide(f"{output}/sales_pivot")
    return pivot.long()


def write_category_group_summary(
    segments: Measured, lookup: Measured, output: str
) -> DataFrame:
    summary = category_group_summary(segments, lookup)
    _write_summary(summary, f"{output}/category_group_summary")
    return summary


def run_sales_cleaning(
    spark: SparkSession, source: str, categories: DataFrame, output: str
) -> CleaningResult:
    """Fully clean order CSV files, join the category lookup, and write the table and its three summaries.

    The CSV input is parsed once into a table shared by all tasks. Clamping is audited directly on the clamped rows.
    A single read of the output table both verifies its row count and produces the summaries.
    """
    orders = scan_orders(
        spark, source, lambda raw_df: store(prepare_orders(raw_df), "orders")
    )
    lookup = build_category_lookup(categories)
    cleaner = FullCleaning.learn(orders)
    cleaned_df = lookup_join(
        cleaner.apply(orders), lookup, ["category"], cleaner.observed.counts
    )
    audit = audit_clamped_rows(
        cleaner.clamp(orders), cleaner.fences, WINSORIZED_COLUMNS, ["was_clamped"]
    )
    saved_df, audit, input_rows = run_concurrently(
        spark,
        lambda: write_csv(
            cleaned_df.select(*FULLY_CLEANED_COLUMNS, *CATEGORY_DETAIL_COLUMNS),
            f"{output}/cleaned_orders",
        ),
        partial(materialize, audit),
        orders.count,
    )
    segments = compute_segment_totals(saved_df)

    def report_cleaning_metrics() -> dict[str, int]:
        clamping_metrics = audit.frame.agg(
            F.lit(input_rows).alias("input_rows"),
            F.zeroifnull(F.max("was_clamped")).alias("clamped_rows"),
            total("outside_after").alias("outliers_left"),
        )
        coverage = compute_lookup_coverage(segments, lookup).withColumnRenamed(
            "order_rows", "saved_rows"
        )
        return report_metrics(attach_scalars(clamping_metrics, coverage), output)

    metrics, *_ = run_concurrently(
        spark,
        report_cleaning_metrics,
        lambda: write_region_category_summary(segments, output),
        lambda: write_sales_pivot(segments, output),
        lambda: write_category_group_summary(segments, lookup, output),
    )
    if metrics["saved_rows"] != metrics["input_rows"]:
        raise VerificationError(
            f"Cleaned {metrics['input_rows']} orders, but read back {metrics['saved_rows']}"
        )
    return CleaningResult(saved_df, metrics)


def run_monthly_sales(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the fully cleaned orders partitioned by year and month, and return monthly totals by region.

    Orders without a date are kept in the null year and month partition. A rerun overwrites the table.
    """
    partition_columns = ("order_year", "order_month")
    saved_df = write_parquet(
        clean_fully(raw_df), f"{output}/orders_by_month", partition_by=partition_columns
    )
    return saved_df.groupBy(*partition_columns, "region").agg(
        F.count("*").alias("order_rows"),
        total("quantity").alias("total_quantity"),
        _round_to_cents(total("sales_amount")).alias("total_sales"),
    )


def _write_summary(summary: DataFrame, path: str) -> None:
    rounded_columns = {
        name: to_fixed_point(name, places)
        for name, places in OUTPUT_DECIMAL_PLACES.items()
        if name in summary.columns
    }
    write_csv(summary.withColumns(rounded_columns).orderBy("place"), path)


def _round_to_cents(amount: Column) -> Column:
    return round_half_even(amount, 2)
