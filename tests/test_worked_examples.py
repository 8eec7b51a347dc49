"""Test the reports on small synthetic tables against hand-calculated expected values."""

import datetime
import json
import math

import pytest

from siftline.operators import fetch
from siftline.operators.joins import find_duplicate_keys
from siftline.plans import events, logs
from siftline.plans.churn import analysis
from siftline.plans.orders import outliers, quality, report
from siftline.plans.orders.monitor import SalesMonitor
from siftline.plans.orders.schema import ORDER_SCHEMA
from tests.support import assert_same_rows

# Absolute z-score of a single outlier alongside five equal values, using the sample standard deviation.
ONE_IN_SIX_Z_SCORE = 5 / math.sqrt(6)


@pytest.fixture
def orders(table):
    """Return raw orders with quantities 1, 2, 2.5, 3, 50 and prices 10, 20, 20, 20, 30 after imputation."""
    return table(
        ORDER_SCHEMA,
        ("a", "2025-01-01", "East", "Toys", "1", "10", "0"),
        ("a", "2025-01-03", "East", "Toys", "2", "20", "0.5"),
        ("b", "soon", "", "Toys", "3", "30", None),
        ("c", "2025-01-02", "West", "Toys", "50", "-5", "2"),
        ("d", None, "East", "Toys", "few", None, "0"),
    )


def make_request_row(
    ip: str = "a", hour: int = 0, path: str | None = "/", status: str | None = "200"
) -> tuple:
    return ip, f"2026-03-01T{hour:02d}:30:00", path, status


def event(event_type, amount=0.0, user_id=1, day=1, event_id=1) -> tuple:
    return event_id, user_id, event_type, datetime.datetime(2026, 3, day), amount


def test_error_rates_by_path(table):
    log_df = table(
        logs.log_schema(),
        *(make_request_row(status=code) for code in ("200", "301", "503", None)),
        make_request_row(path=None),
    )
    assert_same_rows(
        logs.path_error_rates(log_df),
        [("/", 4, 1, 1, 0, 1, 1, 25.0), ("", 1, 1, 0, 0, 0, 0, 0.0)],
    )


def test_detects_hourly_error_spike(table):
    log_df = table(
        logs.log_schema(),
        *(make_request_row(hour=hour) for hour in range(6)),
        make_request_row(hour=2, status="500"),
    )
    expected = [
        (datetime.datetime(2026, 3, 1, 2), 2, 1, 50.0, ONE_IN_SIX_Z_SCORE, "spike")
    ]
    assert_same_rows(logs.find_anomalous_error_hours(log_df), expected)


def test_ranks_top_ip_addresses_per_path(table):
    log_df = table(
        logs.log_schema(),
        *map(make_request_row, "ccba"),
        make_request_row("z", path="/x"),
    )
    expected = [
        ("/", 1, "c", 2, 50.0),
        ("/", 2, "a", 1, 25.0),
        ("/x", 1, "z", 1, 100.0),
    ]
    assert_same_rows(logs.top_addresses_per_path(log_df, count=2), expected)


def test_compares_event_summary_definitions(table):
    rows = [
        event("payment", 4.0),
        event("payment", 2.0, event_id=None),
        event("browse"),
        event("", 1.0),
    ]
    expected = [
        ("payment", 1, 2, 6.0, 6.0, 3.0, 3.0, "differs"),
        ("browse", 1, 1, 0.0, 0.0, 0.0, 0.0, "match"),
        (None, None, 1, None, 1.0, None, 1.0, "right_only"),
    ]
    assert_same_rows(
        events.compare_definitions(table(events.EVENT_SCHEMA, *rows)), expected
    )


def test_pivots_events_by_user(table):
    rows = [
        event("payment", 5.0),
        event("payment", math.nan),
        event("reversal", 2.0),
        event("Browse"),
        event(None),
    ]
    pivoted_df = events.pivot_by_user(
        table(events.EVENT_SCHEMA, *rows, event("search", user_id=None))
    )
    assert_same_rows(pivoted_df, [(1, 0, 0, 0, 2, 1, 2, 5, 5.0, 2.0)])


def test_detects_daily_count_drop_per_event_type(table):
    rows = [event("search", day=day) for day in [*range(1, 7), *range(2, 7)]] + [
        event("browse")
    ]
    expected = [("search", datetime.date(2026, 3, 1), 1, -ONE_IN_SIX_Z_SCORE, "drop")]
    assert_same_rows(
        events.find_anomalous_days(table(events.EVENT_SCHEMA, *rows)), expected
    )


def test_order_column_quality_checks(orders):
    min_date = datetime.date(2025, 1, 1)
    max_date = datetime.date(2025, 1, 3)
    assert_same_rows(
        quality.column_checks(orders), [(5, min_date, max_date, 2, 1, 1, -5.0)]
    )


def test_finds_duplicate_order_ids(orders):
    assert_same_rows(
        find_duplicate_keys(
            orders.union(orders.where("unit_price = '10'")), ["order_id"]
        ),
        [("a", 3, 2)],
    )


def test_unmatched_categories(orders, table):
    unmatched_df = quality.unmatched_categories(
        orders, table("category string", ("Kites",))
    )
    assert_same_rows(
        unmatched_df, [("Toys", "orders_only", 5), ("Kites", "lookup_only", 0)]
    )


def test_reports_iqr_fences_and_outlier_counts(orders):
    expected = [
        ("quantity", 5, 2.0, 3.0, 0.5, 4.5, 0, 1, 1.0, 4.5, 0),
        ("unit_price", 5, 20.0, 20.0, 20.0, 20.0, 1, 1, 20.0, 20.0, 0),
    ]
    assert_same_rows(outliers.build_fence_report(orders), expected)


def test_clamped_rows(orders):
    expected = [
        ("a", 1.0, 1.0, 10.0, 20.0),
        ("b", 3.0, 3.0, 30.0, 20.0),
        ("c", 50.0, 4.5, 20.0, 20.0),
    ]
    assert_same_rows(outliers.clamped_rows(orders).drop("category"), expected)


def test_cleaning_audit_compares_raw_and_clean_orders(orders):
    expected = [
        ("raw", 5, 2, 1, 0, 1, 1, 1, 50.0, -5.0),
        ("clean", 5, 2, 0, 0, 0, 0, 0, 4.0, 20.0),
    ]
    assert_same_rows(quality.cleaning_audit(orders), expected)


def test_compares_cleaning_strategies(orders):
    expected = [
        ("full", 5, 5, 1.0 + 2 + 3 + 4 + 2, 20.0 + 20 + 60 - 80 + 40, 12.0),
        ("report", 5, 4, 56.0, 10.0 + 20 + 90 - 1_000, -220.0),
        ("monitor", 3, 3, 53.0, 10.0 + 20 + 0, 10.0),
    ]
    assert_same_rows(quality.compare_cleanings(orders), expected)


def test_finds_order_mismatches_between_report_and_monitor(orders):
    expected = [("b", 90.0, None, "report_only"), ("c", -1_000.0, 0.0, "differs")]
    assert_same_rows(quality.find_mismatched_orders(orders), expected)


def test_ranks_largest_orders(orders):
    expected = [
        (1, "b", "Unknown", "Toys", 3.0, 30.0, 0.0, 90.0),
        (2, "a", "East", "Toys", 2.0, 20.0, 0.5, 20.0),
    ]
    assert_same_rows(report.largest_orders(orders, count=2), expected)


def test_detects_daily_revenue_spike_per_segment(table):
    rows = [
        ("a", f"2025-01-0{day}", "East", "Toys", "1", "70" if day == 4 else "10", "0")
        for day in range(1, 7)
    ]
    monitor = SalesMonitor.of(
        table(ORDER_SCHEMA, *rows, ("b", "2025-01-04", "West", "Toys", "1", "10", "0"))
    )
    expected = [
        ("East", "Toys", datetime.date(2025, 1, 4), 70.0, ONE_IN_SIX_Z_SCORE, "spike")
    ]
    assert_same_rows(monitor.segment_anomalies(), expected)


def test_failures_by_error(table):
    rows = [
        (True, 2, "{}", None),
        (False, 3, None, "timeout"),
        (False, 3, None, "timeout"),
        (False, 1, None, "gone"),
    ]
    failures_df = fetch.failures_by_error(table(fetch.OUTCOME_COLUMNS, *rows))
    assert_same_rows(failures_df, [("timeout", 2, 6, True), ("gone", 1, 1, False)])


def test_contract_churn_crosstab(table):
    rows = (
        [("month", 1)] * 3
        + [("month", 0)]
        + [("year", 0)] * 2
        + [("year", None), (None, 1)]
    )
    crosstab_df = analysis.contract_crosstab(table("contract string, churn int", *rows))
    assert_same_rows(crosstab_df, [("month", 1, 3, 2.0, 2.0), ("year", 2, 0, 1.0, 1.0)])
