"""End-to-end tests for the order jobs, using inputs small enough to verify by hand."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from siftline.errors import InputError, VerificationError
from siftline.plans.orders import (
    cleaning,
    outliers,
    quality,
    report,
    restatements,
    summaries,
)
from siftline.plans.orders.monitor import SalesMonitor, health_status, run_sales_monitor
from siftline.plans.orders.schema import ORDER_COLUMNS, ORDER_SCHEMA
from siftline.sources.csv_files import read_csv, write_csv
from siftline.sources.snapshots import SnapshotStore
from siftline.sources.tables import read_table
from tests.support import assert_same_rows, write_csv_file

LOOKUP_SCHEMA = "category string, category_name_ko string, category_group string"
THREE_ORDERS = [
    ("A", "2025-01-01", "North", "Food", "1", "1000", "0"),
    ("B", "2025-01-02", None, "Food", "2", "-1", "0.1"),
    ("C", "2025-01-03", "South", "Home", "1", "3000", None),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_csv_file(tmp_path / "orders.csv", ORDER_COLUMNS, THREE_ORDERS)


def make_january_date(day: int) -> datetime.date:
    return datetime.date(2025, 1, day)


def test_monitor_imputes_by_category_then_from_imputed_column(table):
    missing_price_order = ("D", "2025-01-01", "North", None, "1", None, "7")
    invalid_date_order = ("E", "soon", "North", "Home", "1", "5000", "0")
    cleaned = cleaning.clean_for_monitor(
        table(ORDER_SCHEMA, *THREE_ORDERS, missing_price_order, invalid_date_order)
    )
    rows = {row["order_id"]: row[2:] for row in cleaned.collect()}
    assert rows.keys() == set("ABCD")
    assert rows["B"] == ("Unknown", "Food", 2, 1000, 0.1, 1800)
    assert rows["D"] == ("North", "Unknown", 1, 2000, 1, 0)


def test_cleaned_orders_are_sorted_by_date(spark, odd_tables):
    orders = cleaning.clean_for_monitor(
        read_table(spark, odd_tables, "raw_orders").repartition(5)
    )
    dates = [row["order_date"] for row in cleaning.sort_by_date(orders).collect()]
    assert dates == sorted(dates)


def test_monitor_job_end_to_end(spark, source, tmp_path):
    snapshot = run_sales_monitor(
        spark, source, str(tmp_path / "out"), period_days=2, z_limit=2
    )

    assert re.fullmatch(r"\d{8}_\d{6}", snapshot.stamp)
    periods = (
        make_january_date(2),
        make_january_date(3),
        datetime.date(2024, 12, 31),
        make_january_date(1),
    )
    assert_same_rows(
        snapshot.tables["summary"],
        [(3, 5800.0, 5800 / 3, *periods, 4800.0, 1000.0, 380.0, 0, "normal")],
    )
    z_scores = [
        round(row["z_score"], 3)
        for row in snapshot.tables["daily_sales"].orderBy("order_date").collect()
    ]
    assert z_scores == [-0.927, -0.132, 1.060]
    assert [
        row["sentence"]
        for row in snapshot.tables["briefing"].orderBy("line_no").collect()
    ] == [
        "Sales rose in the last 2 days: +380.0% against the 2 days before.",
        "Food moved best among the categories, at +80.0%.",
        "Days with unusual sales: 0.",
    ]
    assert snapshot.tables["period_changes"].count() == 5
    assert snapshot.tables["discount_effect"].count() == 2


def test_first_period_has_no_baseline(table):
    briefing = SalesMonitor.of(
        table(ORDER_SCHEMA, *THREE_ORDERS), breakdowns=()
    ).briefing()
    assert_same_rows(
        briefing.drop("sentence"),
        [(1, "no_baseline", None, None), (2, "anomalies", None, 0.0)],
    )


def test_health_status_at_thresholds(table):
    cases = [
        (-20.0, 0, "danger"),
        (None, 3, "danger"),
        (-19.9, 2, "warning"),
        (5.0, 1, "warning"),
        (0.0, 0, "normal"),
        (None, 0, "normal"),
    ]
    metrics_df = table("change double, days int, status string", *cases)
    assert_same_rows(
        metrics_df.withColumn("status", health_status(F.col("change"), F.col("days"))),
        cases,
    )


def test_monitor_raises_descriptive_errors_for_invalid_input(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        run_sales_monitor(spark, str(tmp_path / "nothing.csv"), output)
    with pytest.raises(
        InputError, match="Missing columns: category, discount, quantity, unit_price$"
    ):
        run_sales_monitor(
            spark,
            write_csv_file(tmp_path / "narrow.csv", ORDER_COLUMNS[:3], []),
            output,
        )
    with pytest.raises(InputError, match="No order"):
        run_sales_monitor(
            spark,
            write_csv_file(tmp_path / "unpriced.csv", ORDER_COLUMNS, THREE_ORDERS[1:2]),
            output,
        )


def test_each_report_run_adds_a_snapshot(spark, source, tmp_path):
    output = str(tmp_path / "out")
    first, second = (
        report.run_sales_report(spark, source, output, top_regions).stamp
        for top_regions in (1, 2)
    )
    regions = (
        SnapshotStore(spark, output)
        .history(report.REPORT_TABLE)
        .where("section = 'region'")
    )
    expected = [
        (first, "South", 3000.0),
        (second, "South", 3000.0),
        (second, "Unknown", 1800.0),
    ]
    assert_same_rows(regions.select("run", "label", "sales"), expected)


def test_backfill_rerun_preserves_other_months(table, tmp_path):
    march_order = ("D", "2025-03-05", "North", "Food", "1", "3000", "0")
    report.run_report_backfill(
        table(ORDER_SCHEMA, *THREE_ORDERS, march_order), str(tmp_path)
    )
    history = report.run_report_backfill(
        table(ORDER_SCHEMA, *THREE_ORDERS[:2]), str(tmp_path)
    )
    # As of March the median Food price is 2000, which also changes the imputed price of January's order B.
    expected = [
        (make_january_date(31), 2, 3, 2800.0, 1400.0),
        (datetime.date(2025, 3, 31), 4, 5, 10_600.0, 2650.0),
    ]
    assert_same_rows(history, expected)


def test_each_run_matches_full_recompute_of_cumulative_deliveries(spark, data_folder):
    deliveries = read_table(spark, str(data_folder / "sf0.001"), "order_deliveries")
    runs = restatements.daily_sales_by_run(deliveries).collect()
    for delivery_no in sorted({row["delivery_no"] for row in runs})[::6]:
        cleaned = cleaning.clean_for_monitor(
            deliveries.where(F.col("delivery_no") <= delivery_no)
        )
        expected = cleaned.groupBy("order_date").agg(
            F.lit(delivery_no), F.count("*"), F.sum("sales_amount")
        )
        assert_same_rows(
            [row for row in runs if row["delivery_no"] == delivery_no], expected
        )


def test_late_orders_and_median_changes_restate_published_days(spark, table, tmp_path):
    orders = [
        (1, "Toys", None, 5),
        (1, "Food", "10", 7),
        (2, "Food", "10.02", 8),
        (1, "Food", "10.04", 9),
    ]
    rows = [
        ("a", f"2025-01-0{day}", None, category, "1", price, None, delivery_no)
        for day, category, price, delivery_no in orders
    ]
    deliveries = table(f"{ORDER_SCHEMA}, delivery_no bigint", *rows)
    restatements.write_runs(deliveries, str(tmp_path))
    restatements.write_runs(deliveries.where("delivery_no <= 7"), str(tmp_path))
    # Toys never has a price, so it is imputed with the cumulative median of all prices: 10, then 10.01, then 10.02.
    expected = [
        (make_january_date(1), 7, 2, 20.0, 9, 3, 30.06),
        (make_january_date(2), 8, 1, 10.02, 8, 1, 10.02),
    ]
    assert_same_rows(restatements.compare_runs(spark, str(tmp_path)), expected)


def test_cleaning_job_end_to_end(spark, table, tmp_path):
    quantities = [3, 3, 3, 5, 5, 8, 8, 8, 900]
    orders = [
        (str(n), "2025-01-01", " ", "Toys" if n else "Kites", q, 10, 0)
        for n, q in enumerate(quantities)
    ]
    source = write_csv_file(tmp_path / "orders.csv", ORDER_COLUMNS, orders)
    output = str(tmp_path / "out")
    original_bytes = (tmp_path / "orders.csv").read_bytes()

    result = summaries.run_sales_cleaning(
        spark, source, table(LOOKUP_SCHEMA, ("Toys", "놀잇감", "Leisure")), output
    )

    assert result.metrics == dict(
        input_rows=9, saved_rows=9, unmatched_rows=1, clamped_rows=1, outliers_left=0
    )
    # The upper IQR fence is 15.5, which becomes 16 with half-even rounding.
    assert result.orders.where("order_id = 8").first()[5:] == (
        "Unknown",
        "Toys",
        16,
        10,
        0,
        160,
        "놀잇감",
        "Leisure",
    )
    wide_df = read_csv(spark, f"{output}/sales_pivot")
    assert wide_df.columns == ["region", "Kites", "Toys", "Total"]
    assert wide_df.collect() == [
        (region, "30.00", "560.00", "590.00") for region in ("Unknown", "Total")
    ]
    assert read_csv(spark, f"{output}/category_group_summary").collect() == [
        ("Leisure", "8", "56", "560.00", "1")
    ]
    top_row = read_csv(spark, f"{output}/region_category_summary").first()
    assert top_row == ("Unknown", "Toys", "8", "56", "10.00", "0.0000", "560.00", "1")
    assert (tmp_path / "orders.csv").read_bytes() == original_bytes


def test_counts_remaining_outliers_when_winsorization_is_broken(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "winsorize", lambda df, *_: df)
    orders = [
        ("A", "2025-01-01", "North", "Toys", quantity, "10", "0")
        for quantity in [*"33355888", "900"]
    ]
    source = write_csv_file(tmp_path / "orders.csv", ORDER_COLUMNS, orders)
    result = summaries.run_sales_cleaning(
        spark, source, table(LOOKUP_SCHEMA), str(tmp_path / "out")
    )
    assert (result.metrics["outliers_left"], result.metrics["clamped_rows"]) == (1, 0)
    fences = outliers.build_fence_report(table(ORDER_SCHEMA, *orders)).select(
        "column_name", "max_after", "outside_after"
    )
    assert_same_rows(fences, [("quantity", 900.0, 1), ("unit_price", 10.0, 0)])


def test_cleaning_job_detects_row_count_mismatch(
    spark, table, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        summaries, "write_csv", lambda df, path: write_csv(df, path).limit(2)
    )
    with pytest.raises(VerificationError, match="Cleaned 3 orders, but read back 2"):
        summaries.run_sales_cleaning(
            spark, source, table(LOOKUP_SCHEMA), str(tmp_path / "out")
        )


def test_cleaning_job_rejects_duplicate_lookup_categories(
    spark, table, source, tmp_path
):
    with pytest.raises(InputError, match="Repeated category"):
        summaries.run_sales_cleaning(
            spark,
            source,
            table(LOOKUP_SCHEMA, *[("Food", "a", "b")] * 2),
            str(tmp_path),
        )


def test_rerun_overwrites_monthly_partitions(table, tmp_path):
    summaries.run_monthly_sales(table(ORDER_SCHEMA, *THREE_ORDERS), str(tmp_path))
    assert (tmp_path / "orders_by_month/order_year=2025/order_month=1").is_dir()
    totals = summaries.run_monthly_sales(
        table(ORDER_SCHEMA, ("D", "?", "North", None, "2", "5", "0")), str(tmp_path)
    )
    assert_same_rows(totals, [(None, None, "North", 1, 2, 10.0)])


def test_winsorize_by_category_preserves_expensive_and_null_categories(
    spark, table, tmp_path
):
    prices = [("Cheap", 1)] * 6 + [("Cheap", 50), ("Dear", 900), (None, 7_000)]
    orders = table(
        ORDER_SCHEMA,
        *[
            ("A", None, None, category, "1", str(price), None)
            for category, price in prices
        ],
    )
    outliers.run_winsorize_by_category(orders, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/clamped_orders").select(
        "category", "unit_price"
    )
    assert_same_rows(written, [("Cheap", 1.0)] * 7 + [("Dear", 900.0), (None, 7_000.0)])


def test_union_of_accepted_and_quarantined_orders_equals_input(
    spark, odd_tables, tmp_path
):
    raw_df = read_table(spark, odd_tables, "raw_orders")
    result = quality.run_order_quarantine(
        raw_df, read_table(spark, odd_tables, "category_info"), str(tmp_path)
    )
    assert_same_rows(result.accepted.union(result.quarantine.drop("errors")), raw_df)
    assert result.metrics == dict(
        total=raw_df.count(),
        valid=result.accepted.count(),
        invalid=result.quarantine.count(),
    )
