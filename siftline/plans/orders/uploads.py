"""Parse and validate uploaded order files, given as ``file_id`` and ``content``. Schemas vary by sender."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.functions.parsing import parse_date, parse_integer, parse_number
from siftline.functions.text import na_values_to_null
from siftline.plans.orders.schema import ORDER_COLUMNS, PARSERS
from siftline.sources.csv_documents import (
    missing_columns,
    select_by_header,
    split_documents,
    split_fields,
)
from siftline.sources.tables import repartition_to_parallelism, write_parquet


def scan_as_text(files: DataFrame) -> DataFrame:
    """Return the seven order columns of every record as raw strings. Missing values are empty strings."""
    return select_by_header(_split_uploads(files), ORDER_COLUMNS, ["file_id"])


def scan_typed(files: DataFrame) -> DataFrame:
    """Return typed records from the files that contain all order columns.

    Null markers such as ``NA`` become null. ``bad_cells`` counts the other dates and numbers that failed to parse.
    """
    has_all_columns = F.size(missing_columns(ORDER_COLUMNS)) == 0
    documents = _split_uploads(files).withColumn(
        "records", F.when(has_all_columns, F.col("records"))
    )
    records = select_by_header(documents, ORDER_COLUMNS, ["file_id"])
    records = records.withColumns(
        {name: na_values_to_null(name) for name in ORDER_COLUMNS}
    )
    parsed_columns = {name: parse(name) for name, parse in PARSERS.items()}
    parse_error_count = reduce(
        add,
        (
            (F.isnotnull(name) & F.isnull(value)).cast("int")
            for name, value in parsed_columns.items()
        ),
    )
    return records.withColumns({**parsed_columns, "bad_cells": parse_error_count})


def with_missing_columns(files: DataFrame) -> DataFrame:
    """Return each file unchanged, with a sorted array of the order columns missing from its header."""
    documents = split_documents(files.withColumn("_text", F.col("content")), "_text")
    return documents.select(
        "file_id", "content", missing_columns(ORDER_COLUMNS).alias("missing_columns")
    )


def run_upload_load(files: DataFrame, output: str) -> DataFrame:
    """Write the typed upload records to Parquet, and return the table read back from storage."""
    return write_parquet(scan_typed(files), f"{output}/uploaded_orders")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the record count, non-null count and narrowest compatible type for each column of each file."""
    # explode_outer keeps one null record for a header-only file, so its columns are still listed.
    records = _split_uploads(files).select(
        "file_id", "header", F.explode_outer("records").alias("record")
    )
    cells = records.withColumn("fields", split_fields("record")).select(
        "file_id", "fields", F.posexplode("header").alias("index", "column_name")
    )
    value = na_values_to_null(F.get("fields", F.col("index")))
    column_stats = cells.groupBy(
        "file_id", (F.col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        F.count("fields").alias("records"),
        F.count(value).alias("non_null"),
        F.count(parse_integer(value)).alias("integers"),
        F.count(parse_number(value)).alias("numbers"),
    )
    inferred_type = F.expr(
        "CASE non_null WHEN 0 THEN 'empty' WHEN integers THEN 'integer' WHEN numbers THEN 'float' ELSE 'text' END"
    )
    output_columns = ["file_id", "column_no", "column_name", "records", "non_null"]
    return column_stats.select(*output_columns, inferred_type.alias("inferred_type"))


def validate_for_monitor(files: DataFrame) -> DataFrame:
    """Check each file against the sales monitor's requirements: all order columns and at least one usable row.

    A row is usable if it has a valid date and a positive quantity, provided that the file contains at least one
    positive price from which to impute the others.
    """
    documents = _split_uploads(files).withColumn(
        "missing_columns", F.array_join(missing_columns(ORDER_COLUMNS), ", ")
    )
    group_keys = ["file_id", "missing_columns"]
    counts = (
        select_by_header(
            documents,
            ["order_date", "quantity", "unit_price"],
            group_keys,
            keep_empty=True,
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(
                F.isnotnull(parse_date("order_date")) & (parse_number("quantity") > 0)
            ).alias("dated_rows"),
            F.count_if(parse_number("unit_price") > 0).alias("prices"),
        )
    )
    usable_counts = counts.selectExpr(
        *group_keys,
        "IF(missing_columns = '', IF(prices > 0, dated_rows, 0), NULL) AS usable_rows",
    )
    verdict = F.when(F.isnull("usable_rows"), "missing_columns").when(
        F.col("usable_rows") == 0, "no_valid_rows"
    )
    return usable_counts.withColumn("verdict", verdict.otherwise("ok"))


def _split_uploads(files: DataFrame) -> DataFrame:
    return split_documents(
        repartition_to_parallelism(files.select("file_id", "content")), "content"
    )
