"""Data quality queries that profile ``raw_orders`` and audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from siftline.operators.joins import find_duplicate_keys
from siftline.operators.profiling import profile_columns, value_counts
from siftline.plans.orders import outliers, quality
from siftline.plans.orders.schema import PARSERS, order_text
from siftline.sources.export import run_verified_export
from siftline.sources.tables import read_table
from siftline.workspace import scratch_folder


def orders_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each order column: its target type and missing value counts before and after parsing."""
    return profile_columns(order_text(_read_raw_orders(spark, tables)), PARSERS)


def orders_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics for raw quantity, price and discount, with exact quartiles."""
    return quality.describe_orders(_read_raw_orders(spark, tables))


def orders_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences of each raw region, category and discount value, most frequent first."""
    return value_counts(
        order_text(_read_raw_orders(spark, tables)), ["region", "category", "discount"]
    )


def orders_column_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the raw orders' date range, missing or unparseable dates and invalid prices."""
    return quality.column_checks(_read_raw_orders(spark, tables))


def repeated_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate order IDs, which make ``order_id`` unsafe as a join key."""
    return find_duplicate_keys(
        order_text(_read_raw_orders(spark, tables)), ["order_id"]
    )


def unmatched_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Find categories that appear only in the orders or only in the lookup table."""
    return quality.unmatched_categories(
        _read_raw_orders(spark, tables), read_table(spark, tables, "category_info")
    )


def order_rule_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return orders that fail a required-field, type, range or allowed-value check."""
    categories = read_table(spark, tables, "category_info")
    output = scratch_folder(spark, "orders")
    return quality.run_order_quarantine(
        _read_raw_orders(spark, tables), categories, output
    ).quarantine


def verified_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export orders to CSV and Parquet and verify that they round-trip unchanged."""
    return run_verified_export(
        _read_raw_orders(spark, tables), scratch_folder(spark, "export")
    )


def category_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact per-category median price and quantity used for imputation."""
    return outliers.category_medians(_read_raw_orders(spark, tables))


def iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Report the IQR fences for quantity and price, and check that no outliers remain after clamping."""
    return outliers.build_fence_report(_read_raw_orders(spark, tables))


def winsorized_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the orders changed by winsorization, with their original and clamped values."""
    return outliers.clamped_rows(_read_raw_orders(spark, tables))


def winsorize_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Write orders winsorized per category and return each category's IQR fences and their effect."""
    return outliers.run_winsorize_by_category(
        _read_raw_orders(spark, tables), scratch_folder(spark, "orders")
    )


def approx_category_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median prices in bounded memory, write the imputed orders and return the medians."""
    return outliers.run_approx_price_imputation(
        _read_raw_orders(spark, tables), scratch_folder(spark, "orders")
    )


def approx_winsorize(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate IQR fences in bounded memory, write the winsorized orders and return the fences."""
    return outliers.run_approx_winsorize(
        _read_raw_orders(spark, tables), scratch_folder(spark, "orders")
    )


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Compare metrics for raw and fully cleaned orders to confirm what cleaning changed."""
    return quality.cleaning_audit(_read_raw_orders(spark, tables))


def cleaning_preset_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare key metrics across the three cleaning presets."""
    return quality.compare_cleanings(_read_raw_orders(spark, tables))


def order_totals_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the orders that account for the discrepancy between sales report and sales monitor totals."""
    return quality.find_mismatched_orders(_read_raw_orders(spark, tables))


def _read_raw_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_orders")
