"""Tests for stream recovery after restarts and batch replays. Full-table results are tested against reference SQL."""

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftline.plans.orders.report import REPORT_TABLE
from siftline.plans.orders.schema import ORDER_COLUMNS
from siftline.queries.monitor import stream_monitor_alerts
from siftline.queries.monitor_sql import MONITOR_SUMMARY
from siftline.queries.sales import sales_report, stream_report_refresh
from siftline.sources.replay import assign_delivery_by_date
from siftline.sources.snapshots import SnapshotStore
from siftline.streaming import logs, sales, uploads
from siftline.streaming.runner import TriggerConfig, get_skipped_files
from tests.support import assert_same_rows, run_sql, write_csv_file

LOG_COLUMNS = ("ip", "ts", "method", "path", "status", "bytes", "user_agent")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def simulate_failure_before_commit(output: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing its output and committing it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(output, "checkpoint/commits", name).unlink()


def make_request_row(time: str, status: str = "200") -> tuple:
    return "10.0.0.1", f"2026-03-01T{time}:00", "GET", "/", status, "1", "agent"


def make_order_row(day: int, price: str | None) -> tuple:
    return "A", f"2025-01-{day:02d}", "North", "Food", "1", price, "0"


def test_late_rows_and_old_files_update_hourly_counts_exactly_once(
    spark, inbox, output
):
    def process_available_files():
        logs.start_hourly_errors(spark, str(inbox), output).awaitTermination()
        return logs.read_hourly_errors(spark, output)

    nine_am, ten_am = (datetime.datetime(2026, 3, 1, hour) for hour in (9, 10))
    write_csv_file(
        inbox / "first.csv",
        LOG_COLUMNS,
        [make_request_row("09:15"), make_request_row("10:00")],
    )
    assert_same_rows(
        process_available_files(), [(nine_am, 1, 0, 0.0), (ten_am, 1, 0, 0.0)]
    )

    os.utime(
        write_csv_file(
            inbox / "late.csv", LOG_COLUMNS, [make_request_row("09:59", "503")]
        ),
        (1e9, 1e9),
    )
    expected = [(nine_am, 2, 1, 50.0), (ten_am, 1, 0, 0.0)]
    assert_same_rows(process_available_files(), expected)
    simulate_failure_before_commit(output, 1)
    assert_same_rows(process_available_files(), expected)


def test_stream_reads_reordered_columns_and_skips_invalid_files(spark, inbox, output):
    header = [name.replace("ts", "timestamp") for name in LOG_COLUMNS]
    write_csv_file(inbox / "usual.csv", header, [make_request_row("09:15")])
    write_csv_file(
        inbox / "reordered.csv",
        header[::-1],
        [("two\nlines", *make_request_row("09:20", "500")[-2::-1])],
    )
    write_csv_file(inbox / "unfit.csv", ["ip", "path"], [("10.0.0.1", "/")])
    stream = logs.start_hourly_errors(
        spark, str(inbox), output, time_column="timestamp"
    )
    stream.awaitTermination()
    assert_same_rows(
        logs.read_hourly_errors(spark, output),
        [(datetime.datetime(2026, 3, 1, 9), 2, 1, 50.0)],
    )
    (error_message,) = get_skipped_files(stream)
    assert error_message.endswith("unfit.csv: status, timestamp")


def test_each_upload_is_loaded_or_quarantined_exactly_once(spark, table, inbox, output):
    reordered_csv = f"{','.join(ORDER_COLUMNS[::-1])}\n0,2.5,4,Toys,East,2025-01-02,a\nNA,cheap,-1,Toys,East,soon,b\n"
    missing_columns_csv = f"{','.join(ORDER_COLUMNS[2:])}\nEast,Toys,1,1,0"
    uploads_df = table(
        uploads.UPLOAD_SCHEMA,
        (1, reordered_csv),
        (2, ",".join(ORDER_COLUMNS)),
        (3, missing_columns_csv),
        (4, None),
    )
    uploads_df.write.parquet(str(inbox / "uploads"))
    uploads.start_upload_ingestion(spark, str(inbox), output).awaitTermination()
    simulate_failure_before_commit(output, 0)
    uploads.start_upload_ingestion(spark, str(inbox), output).awaitTermination()
    expected = [
        (1, "loaded", [], 2, 2, 10.0, datetime.date(2025, 1, 2)),
        (2, "loaded", [], 0, 0, 0.0, None),
        (3, "set_aside", ["order_date", "order_id"], 0, 0, 0.0, None),
        (4, "set_aside", sorted(ORDER_COLUMNS), 0, 0, 0.0, None),
    ]
    assert_same_rows(uploads.read_file_outcomes(spark, output), expected)
    assert_same_rows(
        uploads.read_ingestion_table(spark, output, "set_aside").select("content"),
        [(missing_columns_csv,), (None,)],
    )


def test_report_refresh_updates_imputed_prices_and_keeps_one_snapshot_per_batch(
    spark, inbox, output
):
    write_csv_file(
        inbox / "first.csv",
        ORDER_COLUMNS,
        [make_order_row(1, "10"), make_order_row(1, None)],
    )
    stream = sales.start_report_refresh(
        spark, str(inbox), output, TriggerConfig(interval_seconds=0.2)
    )
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()

    write_csv_file(inbox / "second.csv", ORDER_COLUMNS, [make_order_row(2, "30")])
    sales.start_report_refresh(spark, str(inbox), output).awaitTermination()
    simulate_failure_before_commit(output, 1)
    sales.start_report_refresh(spark, str(inbox), output).awaitTermination()

    totals = (
        SnapshotStore(spark, output).history(REPORT_TABLE).where("section = 'total'")
    )
    assert totals.orderBy("run").select("orders", "sales").collect() == [
        (2, 10 + 10),
        (3, 10 + 20 + 30),
    ]
    assert spark.read.parquet(f"{output}/digest/prices/batch_id=1").select(
        "unit_price"
    ).collect() == [(30,)]


def test_streaming_report_matches_batch_report_exactly(spark, data_folder):
    reports = (
        query(spark, str(data_folder / "sf0.01"))
        for query in (sales_report, stream_report_refresh)
    )
    batch_rows, stream_rows = (
        df.where("section = 'category'").select("label", "sales").collect()
        for df in reports
    )
    assert dict(batch_rows) == dict(stream_rows)


def test_outlier_date_does_not_shift_delivery_boundaries(table):
    days = [datetime.date(2025, 1, day) for day in range(1, 10) for _ in range(5)] + [
        datetime.date(1970, 1, 1),
        None,
    ]
    dates_df = table("day date", *zip(days))
    delivery_by_day = dict(
        dates_df.select(
            "day", assign_delivery_by_date(dates_df, F.col("day"))
        ).collect()
    )
    assert [delivery_by_day[day] for day in dict.fromkeys(days)] == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        1,
        1,
    ]


def test_monitor_alerts_once_per_status_escalation(spark, inbox, output):
    def process_available_files():
        sales.start_sales_monitor(
            spark, str(inbox), output, TriggerConfig(files_per_batch=1), period_days=1
        ).awaitTermination()

    write_csv_file(inbox / "unusable.csv", ORDER_COLUMNS, [make_order_row(99, "1")])
    process_available_files()
    assert sales.read_latest_summary(spark, output).isEmpty()

    deliveries = [
        [make_order_row(1, "100"), make_order_row(2, "90")],
        [make_order_row(3, "85")],
        [make_order_row(4, "10")],
    ]
    for i, orders in enumerate(deliveries):
        os.utime(
            write_csv_file(inbox / f"{i}.csv", ORDER_COLUMNS, orders), (1e9, 1e9 + i)
        )
    process_available_files()
    simulate_failure_before_commit(output, 3)
    process_available_files()

    alerts = sales.read_alerts(spark, output).select(
        "batch_id", "previous_status", "status"
    )
    assert_same_rows(alerts, [(1, "normal", "warning"), (3, "warning", "danger")])


def test_monitor_writes_all_tables_when_details_are_enabled(spark, inbox, output):
    write_csv_file(
        inbox / "orders.csv",
        ORDER_COLUMNS,
        [make_order_row(1, "10"), make_order_row(2, "20")],
    )
    sales.start_sales_monitor(
        spark, str(inbox), output, details=True
    ).awaitTermination()
    expected_counts = {
        "summary": 1,
        "daily_sales": 2,
        "period_changes": 2,
        "discount_effect": 1,
        "briefing": 2,
    }
    assert {
        name: SnapshotStore(spark, output).latest(name).count()
        for name in expected_counts
    } == expected_counts


def test_last_alert_matches_full_table_status(spark, odd_tables):
    _, [summary] = run_sql(MONITOR_SUMMARY, odd_tables)
    assert summary[-1] == "danger"
    assert (
        stream_monitor_alerts(spark, odd_tables)
        .orderBy("batch_id")
        .collect()[-1]["status"]
        == "danger"
    )
