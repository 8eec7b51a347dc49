"""Cleaning and sales reporting queries over ``raw_orders``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.plans.orders import cleaning, report, summaries
from siftline.sources.metrics import read_metrics, report_metrics
from siftline.sources.replay import write_scratch_csv, replay
from siftline.sources.tables import read_table
from siftline.streaming import sales as streams
from siftline.workspace import Measured, scratch_folder


def sales_clean_full(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaning job's output: parsed, imputed and winsorized orders with sales amounts and category names."""
    return _run_cleaning(spark, tables, scratch_folder(spark, "sales")).orders


def sales_cleaning_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaning job's metrics: input, read-back, unmatched and clamped row counts, and remaining outliers."""
    output = scratch_folder(spark, "sales")
    _run_cleaning(spark, tables, output)
    return read_metrics(spark, output, summaries.METRICS_SCHEMA)


def region_category_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate fully cleaned orders by region and category, ranked by descending sales."""
    return summaries.write_region_category_summary(
        _compute_segment_totals(spark, tables), scratch_folder(spark, "sales")
    )


def sales_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Return fully cleaned sales for every region and category combination, with totals for both dimensions."""
    return summaries.write_sales_pivot(
        _compute_segment_totals(spark, tables), scratch_folder(spark, "sales")
    )


def category_group_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate fully cleaned orders by category group and report the number of unmatched rows."""
    lookup = summaries.build_category_lookup(read_table(spark, tables, "category_info"))
    segment_totals = _compute_segment_totals(spark, tables)
    report_metrics(
        summaries.compute_lookup_coverage(segment_totals, lookup),
        scratch_folder(spark, "sales"),
    )
    return summaries.category_group_summary(segment_totals, lookup)


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate sales by month and region from fully cleaned orders stored in monthly partitions."""
    return summaries.run_monthly_sales(
        _read_raw_orders(spark, tables), scratch_folder(spark, "sales")
    )


def sales_clean_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return all orders with prices imputed and sales amounts computed, retaining outliers."""
    return cleaning.clean_for_report(_read_raw_orders(spark, tables))


def largest_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 order rows by sales amount, which contribute most to the report's totals."""
    return report.largest_orders(_read_raw_orders(spark, tables))


def sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the sales report and return key metrics, sales by category and the top five regions from its snapshot."""
    snapshot = report.run_sales_report(
        spark,
        write_scratch_csv(_read_raw_orders(spark, tables)),
        scratch_folder(spark, "sales"),
    )
    return snapshot.tables[report.REPORT_TABLE]


def report_snapshot_history(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill month-end report snapshots and read back their key metrics."""
    return report.run_report_backfill(
        _read_raw_orders(spark, tables), scratch_folder(spark, "sales")
    )


def stream_report_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Replay orders as a stream and return the latest report snapshot."""
    output = replay(
        _read_raw_orders(spark, tables), partial(streams.start_report_refresh, spark)
    )
    return streams.read_latest_report(spark, output)


def _read_raw_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_orders")


def _run_cleaning(
    spark: SparkSession, tables: str, output: str
) -> summaries.CleaningResult:
    source = write_scratch_csv(_read_raw_orders(spark, tables))
    categories = read_table(spark, tables, "category_info")
    return summaries.run_sales_cleaning(spark, source, categories, output)


def _compute_segment_totals(spark: SparkSession, tables: str) -> Measured:
    return summaries.compute_segment_totals(
        cleaning.clean_fully(_read_raw_orders(spark, tables))
    )
