"""Three order cleaning presets. Their totals differ substantially, so each report specifies which it uses.

report   Light. Imputes prices and keeps every row, including outliers.
monitor  Strict. Imputes prices in two stages, clamps discounts and drops rows that remain invalid.
full     Imputes and winsorizes prices and quantities, and rounds the amounts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import clip, positive_or_null, round_half_even
from siftline.functions.parsing import parse_date
from siftline.functions.text import blank_to_null, format_date, null_to_unknown
from siftline.operators.cleaning import impute_medians, winsorize
from siftline.operators.distribution import COLUMN_NAME, Distribution
from siftline.operators.joins import attach_statistics, lookup_join
from siftline.operators.outliers import iqr_fences
from siftline.plans.orders.schema import ORDER_COLUMNS, parse_amounts
from siftline.workspace import Measured, materialize

WINSORIZED_COLUMNS = ("quantity", "unit_price")
FULLY_CLEANED_COLUMNS = (
    "order_id",
    "order_date",
    "order_date_display",
    "order_year",
    "order_month",
    "region",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "sales_amount",
)


def nullify_invalid_prices(parsed_orders: DataFrame) -> DataFrame:
    """Replace non-positive prices with null."""
    return parsed_orders.withColumn("unit_price", positive_or_null("unit_price"))


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Parse amounts and nullify invalid prices, producing the ``orders`` input shared by all three presets."""
    return nullify_invalid_prices(parse_amounts(raw))


def sales_amount() -> Column:
    return F.expr("quantity * unit_price * (1 - discount)")


def price_distribution(orders: DataFrame) -> Distribution:
    return Distribution.of(orders, "unit_price", ["category"])


@dataclass(frozen=True)
class FillPrices:
    """Imputes missing prices with the category median, or the run's ``fallback`` median if there is none."""

    medians: Measured
    prices: Distribution
    fallback: DataFrame | None = None

    @classmethod
    def for_report(cls, prices: Distribution) -> "FillPrices":
        """Use category medians only. Missing prices stay null if the category is null or has no prices."""
        return cls(prices.where(F.isnotnull("category")).medians(), prices)

    @classmethod
    def for_monitor(cls, prices: Distribution) -> "FillPrices":
        """Treat unknown as its own category, and fall back to the overall median after per-category imputation."""
        prices = prices.relabelled("category", null_to_unknown("category"))
        medians = prices.medians()
        return cls(
            medians,
            prices,
            prices.filled(medians)
            .pooled(*_get_run_columns(prices))
            .quantiles(fallback=0.5)
            .drop("n"),
        )

    def attach(self, frame: DataFrame) -> DataFrame:
        """Add the ``fill_price`` column."""
        join_keys = self.prices.groups
        lookup = self.medians.derive(
            self.medians.frame.select(*join_keys, F.col("median").alias("fill_price"))
        )
        joined = lookup_join(frame, lookup, join_keys, self.prices.counts)
        if self.fallback is None:
            return joined
        joined = attach_statistics(
            joined, self.fallback, _get_run_columns(self.prices), self.prices.counts
        )
        return joined.withColumn(
            "fill_price", F.coalesce("fill_price", "fallback")
        ).drop("fallback")

    def price(self, orders: DataFrame) -> DataFrame:
        """Impute missing prices and add ``sales_amount``."""
        imputed = self.attach(orders).withColumn(
            "unit_price", F.coalesce("unit_price", "fill_price")
        )
        return imputed.drop("fill_price").withColumn("sales_amount", sales_amount())


def preprocess_for_report(orders: DataFrame) -> DataFrame:
    """Apply the row-level transformations of the report preset."""
    return orders.withColumns(
        {"discount": _discount_or_zero(), "region": null_to_unknown("region")}
    )


def apply_report_cleaning(orders: DataFrame, prices: Distribution) -> DataFrame:
    return FillPrices.for_report(prices).price(preprocess_for_report(orders))


def clean_for_report(raw: DataFrame) -> DataFrame:
    """Clean raw orders with the report preset, keeping every row."""
    orders = prepare_orders(raw)
    return apply_report_cleaning(orders, price_distribution(orders))


def preprocess_for_monitor(orders: DataFrame) -> DataFrame:
    """Apply the row-level transformations of the monitor preset.

    No rows are dropped yet. Rows with a null date get a null quantity, so their sales amount is always null.
    """
    return orders.withColumn("order_date", parse_date("order_date")).withColumns(
        {
            "region": null_to_unknown("region"),
            "category": null_to_unknown("category"),
            "quantity": F.when(F.isnotnull("order_date"), positive_or_null("quantity")),
            "discount": clip(_discount_or_zero(), 0.0, 1.0),
        }
    )


def apply_monitor_cleaning(orders: DataFrame, prices: Distribution) -> DataFrame:
    """Apply the monitor preset without its final filter. Invalid rows remain, with a null ``sales_amount``."""
    return FillPrices.for_monitor(prices).price(preprocess_for_monitor(orders))


def clean_for_monitor(raw: DataFrame) -> DataFrame:
    """Clean raw orders with the monitor preset and drop invalid rows, which still count toward the medians."""
    orders = prepare_orders(raw)
    return apply_monitor_cleaning(orders, price_distribution(orders)).dropna(
        subset=["sales_amount"]
    )


def sort_by_date(orders: DataFrame) -> DataFrame:
    """Sort by date, breaking ties by source partition ID to spread skewed dates across tasks."""
    return (
        orders.withColumn("_source", F.spark_partition_id())
        .orderBy("order_date", "_source")
        .drop("_source")
    )


@dataclass(frozen=True)
class FullCleaning:
    """Fitted statistics and transformations for the full cleaning preset.

    A single scan computes quantity and price value counts per category. These yield both the medians and
    the quartiles of the imputed columns, avoiding a second pass over the orders.
    """

    observed: Distribution

    @classmethod
    def learn(cls, orders: DataFrame) -> "FullCleaning":
        return cls(Distribution.of_columns(orders, WINSORIZED_COLUMNS, ["category"]))

    @cached_property
    def medians(self) -> Measured:
        return self.observed.where(F.isnotnull("category")).medians()

    @cached_property
    def fences(self) -> Measured:
        return materialize(iqr_fences(self.filled_columns()))

    def prices(self) -> Distribution:
        """Return the ``price_distribution`` of the orders used for fitting."""
        return self.observed.where(F.col(COLUMN_NAME) == "unit_price").pooled(
            "category"
        )

    def filled_by_category(self) -> Distribution:
        return self.observed.filled(self.medians)

    def filled_columns(self) -> Distribution:
        return self.filled_by_category().pooled(COLUMN_NAME)

    def impute(self, orders: DataFrame) -> DataFrame:
        """Impute missing quantities and prices with the category median."""
        return impute_medians(
            orders, self.medians, WINSORIZED_COLUMNS, ["category"], self.observed.counts
        )

    def clamp(self, orders: DataFrame) -> DataFrame:
        """Impute, then winsorize to each column's global IQR fences.

        Unclamped values are kept as ``..._before``, and ``was_clamped`` flags the rows that changed. The
        comparison is null-safe, so a value that stays null counts as unchanged.
        """
        imputed = self.impute(orders).withColumns(
            {f"{name}_before": F.col(name) for name in WINSORIZED_COLUMNS}
        )
        was_clamped = F.expr(
            " OR ".join(
                f"NOT ({name} <=> {name}_before)" for name in WINSORIZED_COLUMNS
            )
        )
        return winsorize(imputed, self.fences, WINSORIZED_COLUMNS).withColumn(
            "was_clamped", was_clamped
        )

    def apply(self, orders: DataFrame) -> DataFrame:
        return _finish_full_cleaning(self.clamp(orders))


def clean_fully(raw: DataFrame) -> DataFrame:
    """Clean raw orders with the full preset, keeping every row."""
    orders = prepare_orders(raw)
    return FullCleaning.learn(orders).apply(orders).select(*FULLY_CLEANED_COLUMNS)


def apply_cleanings_as_structs(
    orders: DataFrame, **cleanings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply several cleaning functions in one scan, adding each result as a struct column named by its keyword."""
    df = orders.withColumn("_given", F.struct(*ORDER_COLUMNS))
    for name, clean_fn in cleanings.items():
        extra_columns = [column for column in df.columns if column not in ORDER_COLUMNS]
        df = clean_fn(df).select(
            "_given.*",
            *extra_columns,
            F.struct(*ORDER_COLUMNS, "sales_amount").alias(name),
        )
    return df.drop("_given")


def _finish_full_cleaning(clamped_orders: DataFrame) -> DataFrame:
    """Normalize fields, round the quantity, and add the sales amount and date parts."""
    normalized = clamped_orders.withColumns(
        {
            "order_date": parse_date("order_date"),
            "region": null_to_unknown(blank_to_null("region")),
            "quantity": round_half_even("quantity").try_cast("bigint"),
            "discount": _discount_or_zero(),
        }
    )
    return normalized.withColumns(
        {
            "order_date_display": format_date("order_date"),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "sales_amount": round_half_even(sales_amount(), 2),
        }
    )


def _get_run_columns(prices: Distribution) -> list[str]:
    """Return the grouping columns that identify a run, if the distribution covers multiple runs."""
    return [column for column in prices.groups if column != "category"]


def _discount_or_zero() -> Column:
    return F.coalesce("discount", F.lit(0.0))
