"""Additive order aggregates (digests) from which sales can be computed once the imputed prices are known.

Naive median imputation takes two passes over the orders, and a full recompute whenever a new order
changes a median. However, a group's sales are ``priced_sales + fill_price * unpriced_units``, and a
median needs only a count per price. A digest stores both: ``is_price`` rows hold price counts per category,
and the other rows are aggregate cells, one per category and combination of the chosen dimensions.

Digests are built in one scan and merged by summing. This lets batch reports read their input once,
streams avoid rereading old orders, and backfills compute all month ends together.

The number of price rows grows with the orders. A *bucketed* digest stays small by merging them into buckets under 1% wide.
It identifies the buckets that contain the medians, so restoring exact prices for only those buckets gives exact medians.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.operators.distribution import Distribution
from siftline.operators.joins import lookup_join
from siftline.operators.ranking import with_row_number
from siftline.plans.orders.cleaning import FillPrices, sales_amount
from siftline.workspace import Measured, materialize, measure_table, store

PRICE_BUCKET_COLUMN = "band"
# Buckets per unit of log(price). The entire double range spans fewer than 200,000 buckets.
_BUCKETS_PER_LOG_UNIT = 128

# Decimal sums are independent of row order, which keeps rounding to cents deterministic.
_CELL_MEASURES = {
    "id_count": "count(order_id)",
    "quantity": "sum(quantity)",
    "priced_rows": "count(_amount)",
    "priced_sales": "sum(_amount)",
    "unpriced_rows": "count(_units)",
    "unpriced_units": "sum(_units)",
    "decimal_sales": "try_sum(try_cast(_amount AS decimal(28, 6)))",
    "decimal_units": "try_sum(try_cast(_units AS decimal(28, 12)))",
}
_MEASURES = ("row_count", *_CELL_MEASURES)


def build_order_digest(
    orders: DataFrame, dimensions: Sequence[str], runs: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders, before price imputation, into one digest per distinct value of the ``runs`` columns."""
    keys = [*runs, "category"]
    is_price = F.grouping("unit_price") == 0
    amounts = {
        "_amount": sales_amount(),
        "_units": F.expr("IF(unit_price IS NULL, quantity * (1 - discount), NULL)"),
    }
    return (
        orders.withColumns(amounts)
        .groupingSets(
            [[*keys, "unit_price"], [*keys, *dimensions]],
            *keys,
            "unit_price",
            *dimensions,
        )
        .agg(
            is_price.alias("is_price"),
            F.count("*").alias("row_count"),
            *(
                F.when(~is_price, F.expr(agg_expr)).alias(name)
                for name, agg_expr in _CELL_MEASURES.items()
            ),
        )
    )


def merge_digests(digests: DataFrame) -> DataFrame:
    """Merge several digests into one by summing their measures per key."""
    keys = [name for name in digests.columns if name not in _MEASURES]
    return digests.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))


def price_bucket(price_column: str = "unit_price") -> Column:
    return F.floor(F.log(price_column) * _BUCKETS_PER_LOG_UNIT)


def build_bucketed_digest(digests: DataFrame) -> DataFrame:
    """Merge digests after replacing each price with its bucket midpoint."""
    midpoint = F.least(
        F.exp((price_bucket() + 0.5) / _BUCKETS_PER_LOG_UNIT), F.lit(sys.float_info.max)
    )
    return merge_digests(
        digests.withColumn("unit_price", F.when(F.isnotnull("unit_price"), midpoint))
    )


def select_exact_prices(digest: DataFrame) -> DataFrame:
    """Return the price rows that ``build_bucketed_digest`` approximates, with their bucket in ``band``."""
    return digest.where(F.isnotnull("unit_price")).withColumn(
        PRICE_BUCKET_COLUMN, price_bucket()
    )


def restore_exact_prices(
    coarse: DataFrame, exact: DataFrame, bands: Sequence[int]
) -> DataFrame:
    """Restore exact prices for the given buckets of a bucketed digest. The bucket filter is pushed down to the scan."""
    remaining_rows = coarse.where(~price_bucket().isin(*bands).eqNullSafe(True))
    return remaining_rows.unionByName(
        exact.where(F.col(PRICE_BUCKET_COLUMN).isin(*bands)).select(*coarse.columns)
    )


def with_exact_medians(
    refine_digest: Callable[[Sequence[int]], DataFrame],
    runs: Sequence[str] = (),
    overall_median: bool = False,
) -> DataFrame:
    """Return ``refine_digest(buckets)`` for the buckets needed to make each category's median exact.

    ``overall_median`` also makes the overall median after imputation exact, which depends on the category medians.
    """
    buckets = _find_median_buckets(
        _price_counts(refine_digest([]), runs), [*runs, "category"]
    )
    if overall_median:
        prices = _build_price_distribution(measure_table(refine_digest(buckets)), runs)
        buckets += _find_median_buckets(prices.filled(prices.medians()).counts, runs)
    return refine_digest(buckets)


def build_cumulative_digests(
    digests: DataFrame, run_column: str, overall_median: bool = False
) -> DataFrame:
    """Build a cumulative digest for each run from stored digests, one per value of ``run_column``.

    Only the bucketed rows, and the exact prices in buckets that contain a median, are carried forward to later runs.
    """
    runs = materialize(digests.select(run_column).distinct())
    runs = runs.derive(with_row_number(runs, [run_column], name="run_no"))
    numbered = lookup_join(digests, runs, [run_column]).drop(run_column)
    bucketed_digest = materialize(build_bucketed_digest(numbered)).frame
    exact_prices = select_exact_prices(numbered)

    def refine_and_accumulate(bands: Sequence[int]) -> DataFrame:
        return accumulate_digests(
            restore_exact_prices(bucketed_digest, exact_prices, bands),
            "run_no",
            runs.rows,
        )

    cumulative = with_exact_medians(refine_and_accumulate, ["run_no"], overall_median)
    return store(lookup_join(cumulative, runs, ["run_no"]).drop("run_no"), "digest")


def accumulate_digests(
    digests: DataFrame, index_column: str, last_index: int
) -> DataFrame:
    """Convert digests numbered 1 to ``last_index`` into cumulative digests, each including all earlier ones.

    A row's running sums are forward-filled until its keys next occur, so the cost is linear in the output size.
    """
    keys = [name for name in digests.columns if name not in (index_column, *_MEASURES)]
    window = Window.partitionBy(*keys).orderBy(index_column)
    running_sums = {name: F.sum(name).over(window) for name in _MEASURES}
    cumulative = digests.withColumns(
        {
            **running_sums,
            "_until": F.lead(index_column, 1, last_index + 1).over(window) - 1,
        }
    )
    return cumulative.withColumn(
        index_column, F.explode(F.sequence(index_column, "_until"))
    ).drop("_until")


def impute_cell_prices(
    digest: DataFrame,
    imputer_factory: Callable[[Distribution], FillPrices],
    runs: Sequence[str] = (),
) -> DataFrame:
    """Return the cells of a stored digest with missing prices imputed.

    Each has its keys, ``row_count``, ``id_count`` (rows with an order ID), ``quantity``, ``priced_rows``
    (rows with an amount), ``sales``, and ``decimal_sales``, which excludes amounts that overflow the decimal type.
    """
    digest = measure_table(digest)
    imputer = imputer_factory(_build_price_distribution(digest, runs))
    cell_keys = [
        name
        for name in digest.frame.columns
        if name not in ("unit_price", "is_price", *_MEASURES)
    ]
    return imputer.attach(digest.frame.where("NOT is_price")).selectExpr(
        *cell_keys,
        "row_count",
        "id_count",
        "quantity",
        "priced_rows + IF(fill_price IS NULL, 0, unpriced_rows) AS priced_rows",
        "coalesce(priced_sales, 0) + coalesce(fill_price * unpriced_units, 0) AS sales",
        "nvl(decimal_sales, 0) + nvl(try_cast(fill_price * decimal_units AS decimal(28, 6)), 0) AS decimal_sales",
    )


def _find_median_buckets(counts: DataFrame, group_columns: Sequence[str]) -> list[int]:
    """Return the buckets containing any group's middle values, given counts with ``value`` and ``weight`` columns."""
    by_bucket = counts.where(F.isnotnull("value")).groupBy(
        *group_columns, price_bucket("value").alias(PRICE_BUCKET_COLUMN)
    )
    window = Window.partitionBy(*group_columns).orderBy(PRICE_BUCKET_COLUMN)
    cumulative_weight = F.sum("weight").over(window)
    total_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    contains_median = total_weight.between(
        2 * (cumulative_weight - F.col("weight")), 2 * cumulative_weight
    )
    median_buckets = by_bucket.agg(F.sum("weight").alias("weight")).select(
        F.when(contains_median, F.col(PRICE_BUCKET_COLUMN)).alias(PRICE_BUCKET_COLUMN)
    )
    return median_buckets.agg(F.collect_set(PRICE_BUCKET_COLUMN)).first()[0]


def _price_counts(digest: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    return digest.where("is_price").selectExpr(
        *runs, "category", "unit_price AS value", "row_count AS weight"
    )


def _build_price_distribution(
    digest: Measured, runs: Sequence[str] = ()
) -> Distribution:
    return Distribution.from_counts(
        digest.derive(_price_counts(digest.frame, runs)), (*runs, "category")
    )
