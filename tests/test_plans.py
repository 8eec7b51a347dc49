"""Tests for query plan properties that determine job cost on large inputs."""

import pytest

from siftline.operators.joins import find_duplicate_keys
from siftline.plans import logs
from siftline.plans.orders import cleaning, quality, report
from siftline.plans.orders.monitor import SalesMonitor
from siftline.sources.tables import read_table


def track_rows_read(df, rows_read):
    """Return the rows unchanged, adding their count to an accumulator each time they are read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize(
    ("name", "job", "passes"),
    [
        ("access_log", logs.build_report, 1),
        ("access_log", logs.top_addresses_per_path, 1),
        ("access_log", logs.response_size_box_stats_by_path, 1),
        ("raw_orders", report.build_month_end_reports, 1),
        ("raw_orders", lambda raw_df: SalesMonitor.of(raw_df).briefing(), 1),
        ("raw_orders", cleaning.clean_fully, 2),
        ("raw_orders", quality.compare_cleanings, 2),
        ("raw_orders", quality.find_mismatched_orders, 2),
        ("raw_orders", lambda raw_df: find_duplicate_keys(raw_df, ["order_id"]), 1),
    ],
)
def test_input_scan_count(spark, odd_tables, name, job, passes, either_plan):
    source_df = read_table(spark, odd_tables, name)
    rows_read = spark.sparkContext.accumulator(0)
    job(track_rows_read(source_df, rows_read)).collect()
    assert rows_read.value == passes * source_df.count()


def test_weekly_comparison_prunes_columns_and_pushes_down_date_filter(
    spark, odd_tables, capsys
):
    logs.address_period_changes(read_table(spark, odd_tables, "access_log")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(ts," in plan
        and "ReadSchema: struct<ip:string,ts:string>" in plan
    )


def test_cleaning_avoids_shuffles_python_udfs_and_nested_loop_joins(
    spark, odd_tables, capsys
):
    cleaning.clean_fully(read_table(spark, odd_tables, "raw_orders")).explain()
    plan = capsys.readouterr().out
    assert (
        "partitioning" not in plan and "Python" not in plan and "NestedLoop" not in plan
    )
