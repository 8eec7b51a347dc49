"""Schema, readers and parsers for raw orders, where every column is a string."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siftline.functions.parsing import parse_date, parse_number
from siftline.functions.text import empty_to_null
from siftline.operators.guards import require_columns
from siftline.sources.csv_files import read_csv, scan_csv

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "quantity",
    "unit_price",
    "discount",
)
NUMBER_COLUMNS = ("quantity", "unit_price", "discount")
ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
PARSERS = {"order_date": parse_date, **dict.fromkeys(NUMBER_COLUMNS, parse_number)}


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read raw orders from CSV files that share a header. Fails if the path or any order column is missing."""
    return read_csv(spark, path, ORDER_SCHEMA)


def scan_orders[Result](
    spark: SparkSession, path: str, consume: Callable[[DataFrame], Result]
) -> Result:
    """Run ``scan_csv`` with the raw order schema."""
    return scan_csv(spark, path, ORDER_SCHEMA, consume)


def order_text(raw_df: DataFrame) -> DataFrame:
    """Select the order columns, converting empty strings to null."""
    require_columns(raw_df, ORDER_COLUMNS)
    return raw_df.select(*(empty_to_null(name).alias(name) for name in ORDER_COLUMNS))


def parse_amounts(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``order_text``, but parse quantity, price and discount as numbers.

    Columns in ``keep`` are passed through. The date remains a string.
    """
    require_columns(raw_df, ORDER_COLUMNS)
    converters = {
        name: parse_number if name in NUMBER_COLUMNS else empty_to_null
        for name in ORDER_COLUMNS
    }
    return raw_df.select(
        *(convert(name).alias(name) for name, convert in converters.items()), *keep
    )


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse the order columns to their target types. Unparseable values become null, and nothing is imputed."""
    return parse_amounts(raw_df).withColumn("order_date", parse_date("order_date"))
