"""Check that approximate queries stay within their error bounds and that all other outputs are exact."""

import math
import statistics

import pytest

from siftline.operators.sketches import find_frequent_keys
from siftline.plans.orders import outliers
from siftline.queries import logs, order_quality
from siftline.queries.cleaning_sql import CLEANING_CTES
from siftline.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float = 0.001
) -> None:
    values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    max_rank = min(math.ceil((quantile + rank_error) * count) + 1, count)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_response_size_statistics(spark, tables):
    query = """
        SELECT coalesce(status, ''), list(bytes::BIGINT)
        FROM access_log WHERE regexp_full_match(bytes, '[0-9]{1,18}') GROUP BY 1"""
    sizes_by_status = dict(run_sql(query, tables)[1])
    summary_rows = logs.approx_bytes_describe(spark, tables).collect()
    assert sorted(row["status"] for row in summary_rows) == sorted(sizes_by_status)
    for status, count, mean, stddev, min_size, *quartiles, max_size in summary_rows:
        values = sizes_by_status[status]
        expected_stddev = statistics.stdev(values) if len(values) > 1 else None
        expected = (
            len(values),
            statistics.fmean(values),
            expected_stddev,
            min(values),
            max(values),
        )
        assert_same_rows([(count, mean, stddev, min_size, max_size)], [expected])
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, values, quantile)


def test_approx_median_prices(spark, tables):
    query = f"WITH {CLEANING_CTES} SELECT category, list(unit_price) FROM screened WHERE category NOTNULL GROUP BY 1"
    prices_by_category = dict(run_sql(query, tables)[1])
    estimates = order_quality.approx_category_medians(spark, tables).collect()
    assert sorted(row["category"] for row in estimates) == sorted(prices_by_category)
    for category, count, median, imputed_count in estimates:
        non_null_prices = [
            price for price in prices_by_category[category] if price is not None
        ]
        if non_null_prices:
            assert (count, imputed_count) == (
                len(non_null_prices),
                prices_by_category[category].count(None),
            )
            assert_near_quantile(median, non_null_prices, 0.5)
        else:
            assert (count, median, imputed_count) == (0, None, 0)


def test_approx_iqr_fences(spark, tables, empty_tables):
    for (
        name,
        count,
        q1,
        q3,
        lower,
        upper,
        outlier_count,
    ) in order_quality.approx_winsorize(spark, tables).collect():
        _, [(values,)] = run_sql(
            f"WITH {CLEANING_CTES} SELECT list({name}) FROM screened WHERE {name} NOTNULL",
            tables,
        )
        assert_near_quantile(q1, values, 0.25)
        assert_near_quantile(q3, values, 0.75)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (count, outlier_count) == (
            len(values),
            sum(not lower <= value <= upper for value in values),
        )
    expected_for_empty = [
        (name, 0, None, None, None, None, 0) for name in ("quantity", "unit_price")
    ]
    assert_same_rows(
        order_quality.approx_winsorize(spark, empty_tables), expected_for_empty
    )


def test_written_orders_are_consistent_with_returned_estimates(
    spark, odd_tables, tmp_path
):
    raw_df = read_table(spark, odd_tables, "raw_orders").repartition(4)
    estimates_df = outliers.run_approx_winsorize(raw_df, str(tmp_path), rank_error=0.05)
    fences = estimates_df.where("column_name = 'quantity'").first()
    winsorized_df = spark.read.parquet(f"{tmp_path}/clamped_orders")
    stats = winsorized_df.selectExpr(
        "count(1)", "count(quantity)", "max(quantity)"
    ).first()
    assert stats == (raw_df.count(), fences["n"], fences["upper_fence"])

    toy_stats = (
        outliers.run_approx_price_imputation(raw_df, str(tmp_path), rank_error=0.05)
        .where("category = 'Toys'")
        .first()
    )
    imputed_df = spark.read.parquet(f"{tmp_path}/filled_orders").where(
        "category = 'Toys'"
    )
    prices = [row["unit_price"] for row in imputed_df.collect()]
    assert (
        None not in prices
        and prices.count(toy_stats["median_price"]) > toy_stats["filled_rows"] > 0
    )


def test_approx_frequent_ips(spark, tables, empty_tables):
    query = """
        SELECT coalesce(ip, ''), count(*) AS requests, (SELECT count(*) FROM access_log) AS everything
        FROM access_log GROUP BY 1 HAVING requests * 1000 >= (SELECT count(*) FROM access_log)"""
    assert_same_rows(logs.approx_frequent_ips(spark, tables), run_sql(query, tables)[1])
    assert logs.approx_frequent_ips(spark, empty_tables).isEmpty()


def test_finds_key_exactly_at_min_share_among_many_rare_keys(spark):
    keys_df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "string(IF(id % 100 = 0, -1, id)) AS key"
    )
    assert find_frequent_keys(keys_df, "key", min_share=0.01).collect() == [
        ("-1", 500, 50_000)
    ]
