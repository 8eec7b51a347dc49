"""Data quality checks for raw orders, and comparisons of the cleaning presets."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import is_close, total
from siftline.functions.parsing import parse_date
from siftline.operators import validation
from siftline.operators.aggregation import aggregate_rows, fill_missing_keys
from siftline.operators.distribution import COLUMN_NAME, Distribution, describe
from siftline.operators.joins import lookup_join, find_unmatched_keys
from siftline.operators.reconcile import verdict
from siftline.operators.validation import (
    DATE,
    NOT_BLANK,
    NUMBER,
    TEXT,
    Field,
    Rule,
    between,
    greater_than,
)
from siftline.plans.orders import cleaning
from siftline.plans.orders.cleaning import FullCleaning
from siftline.plans.orders.schema import (
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    order_text,
    parse_amounts,
    parse_orders,
)
from siftline.sources.metrics import report_metrics
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently

# Validation rules for raw orders. ``in_lookup`` comes from a join with the category lookup.
ORDER_RULES = (
    Field("order_id", TEXT),
    Field("order_date", DATE),
    Field("region", TEXT, [NOT_BLANK]),
    Field(
        "category",
        TEXT,
        [Rule(lambda _: F.isnotnull("in_lookup"), "must be in the category lookup")],
    ),
    Field("quantity", NUMBER, [greater_than(0)]),
    Field("unit_price", NUMBER, [greater_than(0)]),
    Field("discount", NUMBER, [between(0, 1)], required=False),
)


@dataclass(frozen=True)
class QuarantineResult:
    """Both output tables, read back from storage, and the ``total``, ``valid`` and ``invalid`` row counts."""

    accepted: DataFrame
    quarantine: DataFrame
    metrics: dict[str, int]


def describe_orders(raw: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column before cleaning."""
    stats = describe(Distribution.of_columns(parse_amounts(raw), NUMBER_COLUMNS))
    return fill_missing_keys(stats, COLUMN_NAME, NUMBER_COLUMNS, zero=["n"])


def column_checks(raw: DataFrame) -> DataFrame:
    """Return one row with the date range and the counts of missing or invalid dates and prices."""
    return parse_orders(raw).selectExpr(
        "count(1) AS row_count",
        "min(order_date) AS first_date",
        "max(order_date) AS last_date",
        "count_if(order_date IS NULL) AS unknown_dates",
        "count_if(unit_price IS NULL) AS missing_prices",
        "count_if(unit_price <= 0) AS nonpositive_prices",
        "min(unit_price) AS min_price",
    )


def unmatched_categories(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the categories found only in the orders or only in the lookup, with their order row counts."""
    return find_unmatched_keys(order_text(raw), categories, "category").selectExpr(
        "category",
        "IF(in_lookup, 'lookup_only', 'orders_only') AS side",
        "fact_rows AS order_rows",
    )


def split_by_rules(
    raw: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into valid and invalid rows, preserving raw values. Invalid rows include an ``errors`` column."""
    category_lookup = categories.select(
        "category", F.lit(True).alias("in_lookup")
    ).distinct()
    validated = validation.check_text(
        lookup_join(raw, category_lookup, ["category"]), ORDER_RULES
    )
    is_valid = validation.is_valid()
    errors = validation.error_labels().alias("errors")
    return validated.where(is_valid).select(*ORDER_COLUMNS), validated.where(
        ~is_valid
    ).select(*ORDER_COLUMNS, errors)


def run_order_quarantine(
    raw: DataFrame, categories: DataFrame, output_path: str
) -> QuarantineResult:
    """Write valid orders to ``accepted`` and invalid orders to ``quarantine``.

    Each write validates the input independently, which is cheaper than materializing a shared validated copy.
    """
    valid_orders, invalid_orders = split_by_rules(raw, categories)
    accepted, quarantine = run_concurrently(
        raw.sparkSession,
        lambda: write_parquet(valid_orders, f"{output_path}/accepted"),
        lambda: write_parquet(invalid_orders, f"{output_path}/quarantine"),
    )
    row_errors = quarantine.select("errors").union(accepted.select(F.array()))
    return QuarantineResult(
        accepted,
        quarantine,
        report_metrics(row_errors.agg(*validation.validity_counts()), output_path),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return row counts, null counts, max quantity and min price for the parsed and the fully cleaned orders."""
    audited_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    parsed_struct = F.struct(*audited_columns).withField(
        "order_date", parse_date("order_date")
    )
    orders = cleaning.nullify_invalid_prices(
        parse_amounts(raw).withColumn("raw", parsed_struct)
    )
    stages = cleaning.apply_cleanings_as_structs(
        orders, clean=FullCleaning.learn(orders).apply
    )

    def build_audit_aggregates(stage: str) -> list[Column]:
        return [
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(f"{stage}.{name}")).alias(f"missing_{name}")
                for name in audited_columns
            ),
            F.max(f"{stage}.quantity").cast("double").alias("max_quantity"),
            F.min(f"{stage}.unit_price").alias("min_unit_price"),
        ]

    return aggregate_rows(stages, map(build_audit_aggregates, ["raw", "clean"]))


def compare_cleanings(raw: DataFrame) -> DataFrame:
    """Compare key metrics across the three presets. One scan computes their statistics, and another applies them."""
    orders = cleaning.prepare_orders(raw)
    full_cleaner = FullCleaning.learn(orders)
    cleaned = _apply_report_and_monitor_cleanings(
        cleaning.apply_cleanings_as_structs(orders, full=full_cleaner.apply),
        full_cleaner.prices(),
    )
    preset_filters = {
        "full": F.lit(True),
        "report": F.lit(True),
        "monitor": F.isnotnull("monitor.sales_amount"),
    }

    def build_preset_aggregates(preset: str) -> list[Column]:
        row_filter = preset_filters[preset]
        amount_column = f"{preset}.sales_amount"
        return [
            F.lit(preset).alias("preset"),
            F.count_if(row_filter).alias("orders"),
            F.count(amount_column).alias("priced_orders"),
            total(F.when(row_filter, F.col(f"{preset}.quantity").cast("double"))).alias(
                "total_quantity"
            ),
            total(amount_column).alias("total_sales"),
            F.avg(amount_column).alias("average_order"),
        ]

    return aggregate_rows(cleaned, map(build_preset_aggregates, preset_filters))


def find_mismatched_orders(raw: DataFrame) -> DataFrame:
    """Return the orders whose sales differ between the report and monitor presets, or are null in only one.

    Both presets are applied to each row in the same pass, so this needs one shuffle by order ID and no self-join.
    """
    orders = cleaning.prepare_orders(raw)
    cleaned = _apply_report_and_monitor_cleanings(
        orders.where(F.isnotnull("order_id")), cleaning.price_distribution(orders)
    )
    presets = ("report", "monitor")
    totals = cleaned.groupBy("order_id").agg(
        *(
            F.sum(f"{preset}.sales_amount").alias(f"{preset}_sales")
            for preset in presets
        )
    )
    match_status = verdict(
        "report_sales",
        "monitor_sales",
        is_close("report_sales", "monitor_sales"),
        presets,
    )
    return totals.withColumn("verdict", match_status).where(F.col("verdict") != "match")


def _apply_report_and_monitor_cleanings(
    orders: DataFrame, prices: Distribution
) -> DataFrame:
    return cleaning.apply_cleanings_as_structs(
        orders,
        report=partial(cleaning.apply_report_cleaning, prices=prices),
        monitor=partial(cleaning.apply_monitor_cleaning, prices=prices),
    )
