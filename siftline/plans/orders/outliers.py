"""Medians and IQR fences for order cleaning, with exact, per-category and approximate variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import total
from siftline.operators.aggregation import fill_missing_keys
from siftline.operators.cleaning import impute_medians, winsorize
from siftline.operators.distribution import COLUMN_NAME
from siftline.operators.joins import lookup_join
from siftline.operators.outliers import (
    summarize_clamping,
    iqr_fences,
    audit_clamped_rows,
    with_fences,
)
from siftline.operators.sketches import DEFAULT_RANK_ERROR, approx_quantiles
from siftline.plans.orders.cleaning import (
    WINSORIZED_COLUMNS,
    FullCleaning,
    prepare_orders,
)
from siftline.sources.tables import write_parquet
from siftline.workspace import materialize

_FENCE_COLUMNS = ("lower_fence", "upper_fence")


def category_medians(raw_orders: DataFrame) -> DataFrame:
    """Return the row count, and the count and exact median of prices and quantities, per non-null category."""
    cleaner = FullCleaning.learn(prepare_orders(raw_orders))
    keys = cleaner.observed.groups
    row_counts = (
        cleaner.observed.counts.where(F.isnotnull("category"))
        .groupBy(*keys)
        .agg(F.sum("weight").alias("rows"))
    )

    def get_statistic(column: str, statistic: str) -> Column:
        return F.when(F.col(COLUMN_NAME) == column, F.col(statistic))

    return (
        row_counts.join(cleaner.medians.frame, list(keys), "left")
        .groupBy("category")
        .agg(
            F.max("rows").alias("row_count"),
            total(get_statistic("unit_price", "n")).alias("prices"),
            F.max(get_statistic("unit_price", "median")).alias("median_price"),
            total(get_statistic("quantity", "n")).alias("quantities"),
            F.max(get_statistic("quantity", "median")).alias("median_quantity"),
        )
    )


def build_fence_report(raw_orders: DataFrame) -> DataFrame:
    """Report the IQR fences of imputed quantity and price, with outlier counts before and after clamping."""
    orders = prepare_orders(raw_orders)
    cleaner = FullCleaning.learn(orders)
    stats_before = summarize_clamping(cleaner.filled_columns(), cleaner.fences)
    stats_after = audit_clamped_rows(
        cleaner.clamp(orders), cleaner.fences, WINSORIZED_COLUMNS
    )
    report = stats_before.select(
        COLUMN_NAME, "n", "q1", "q3", *_FENCE_COLUMNS, "below", "above"
    ).join(stats_after, COLUMN_NAME)
    return fill_missing_keys(
        report,
        COLUMN_NAME,
        WINSORIZED_COLUMNS,
        zero=["n", "below", "above", "outside_after"],
    )


def clamped_rows(raw_orders: DataFrame) -> DataFrame:
    """Return the orders clamped by the full preset, with quantity and price before and after clamping."""
    orders = prepare_orders(raw_orders)
    clamped_orders = FullCleaning.learn(orders).clamp(orders).where("was_clamped")
    comparison_exprs = (
        expr
        for name in WINSORIZED_COLUMNS
        for expr in (f"{name}_before", f"{name} AS {name}_after")
    )
    return clamped_orders.selectExpr("order_id", "category", *comparison_exprs)


def run_winsorize_by_category(raw_orders: DataFrame, output_path: str) -> DataFrame:
    """Write all orders winsorized to per-category fences, and return a summary of the changes.

    Global fences would cap a high-priced category at the limits of the cheaper ones. Orders with a
    null category are not clamped.
    """
    orders = prepare_orders(raw_orders)
    cleaner = FullCleaning.learn(orders)
    imputed_distribution = cleaner.filled_by_category().where(F.isnotnull("category"))
    fences = materialize(iqr_fences(imputed_distribution))
    write_parquet(
        winsorize(cleaner.impute(orders), fences, WINSORIZED_COLUMNS, ["category"]),
        f"{output_path}/clamped_orders",
    )
    return summarize_clamping(imputed_distribution, fences).selectExpr(
        "category",
        COLUMN_NAME,
        "n",
        *_FENCE_COLUMNS,
        "below + above AS outliers",
        "mean_before",
        "mean_after",
    )


def run_approx_price_imputation(
    raw_orders: DataFrame, output_path: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Impute missing or invalid prices with approximate category medians, write all orders and return the estimates."""
    orders = prepare_orders(raw_orders)
    approx_medians = materialize(
        orders.where(F.isnotnull("category"))
        .groupBy("category")
        .agg(
            F.lit("unit_price").alias(COLUMN_NAME),
            F.count("*").alias("rows"),
            F.count("unit_price").alias("n"),
            *approx_quantiles("unit_price", {"median": 0.5}, rank_error),
        )
    )
    write_parquet(
        impute_medians(orders, approx_medians, ["unit_price"], ["category"]),
        f"{output_path}/filled_orders",
    )
    filled_rows_expr = "IF(n > 0, rows - n, 0) AS filled_rows"
    return approx_medians.frame.selectExpr(
        "category", "n", "median AS median_price", filled_rows_expr
    )


def run_approx_winsorize(
    raw_orders: DataFrame, output_path: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Write all orders winsorized using approximate quartiles, and return the fences with exact outlier counts."""
    orders = prepare_orders(raw_orders)
    unpivoted = orders.unpivot([], list(WINSORIZED_COLUMNS), COLUMN_NAME, "value")
    quartiles = unpivoted.groupBy(COLUMN_NAME).agg(
        F.count("value").alias("n"),
        *approx_quantiles("value", {"q1": 0.25, "q3": 0.75}, rank_error),
    )
    fences = materialize(with_fences(quartiles))
    write_parquet(
        winsorize(orders, fences, WINSORIZED_COLUMNS), f"{output_path}/clamped_orders"
    )
    outlier_counts = (
        lookup_join(unpivoted, fences, [COLUMN_NAME])
        .groupBy(*fences.frame.columns)
        .agg(
            F.expr(
                "count_if(value NOT BETWEEN lower_fence AND upper_fence) AS outliers"
            )
        )
    )
    return fill_missing_keys(
        outlier_counts, COLUMN_NAME, WINSORIZED_COLUMNS, zero=["n", "outliers"]
    )
