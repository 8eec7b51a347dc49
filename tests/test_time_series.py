"""Tests for anomaly detection and period comparisons, checked against brute-force results."""

import datetime
import random
import statistics

import pytest

from siftline.operators.anomalies import (
    count_expanding_anomalies,
    find_anomalies_iteratively,
    with_z_scores,
)
from siftline.operators.periods import (
    Periods,
    best_and_worst_aggregates,
    compare_rolling_periods,
)
from tests.support import assert_same_rows

SERIES_SCHEMA = "time int, value double"
# The minimum and maximum are both exactly two sample standard deviations from the mean.
VALUES_AT_THRESHOLD = [10.0] * 7 + [4.0, 16.0]


def day(offset: int) -> datetime.date:
    return datetime.date(2025, 1, 1) + datetime.timedelta(offset)


def anomalies(values: list[float]) -> int:
    stddev = statistics.stdev(values) if len(values) > 1 else 0
    mean = statistics.mean(values)
    return sum(abs(value - mean) >= 2 * stddev for value in values) if stddev else 0


@pytest.mark.parametrize("values", [[5.0], [5.0] * 9, [0.6] * 8 + [0.1 + 0.2 + 0.3]])
def test_constant_series_has_no_anomalies(table, values):
    scored = with_z_scores(table(SERIES_SCHEMA, *enumerate(values)), "value")
    assert set(scored.select("z_score", "direction").collect()) == {(0.0, None)}


def test_z_score_threshold_is_inclusive(table):
    scored = with_z_scores(
        table(SERIES_SCHEMA, *enumerate(VALUES_AT_THRESHOLD)), "value"
    ).dropna()
    assert_same_rows(scored, [(7, 4.0, -2.0, "drop"), (8, 16.0, 2.0, "spike")])


def test_expanding_window_anomaly_counts_match_brute_force(table):
    rng = random.Random(2)
    values = VALUES_AT_THRESHOLD + [
        round(10 + rng.gauss(0, 2) ** 3, 0) for _ in range(247)
    ]
    expected = [(time, anomalies(values[: time + 1])) for time in range(len(values))]
    assert_same_rows(
        count_expanding_anomalies(
            table(SERIES_SCHEMA, *enumerate(values)), "time", "value"
        ),
        expected,
    )


def test_iterative_detection_finds_spike_masked_by_larger_outlier(table):
    values = [10.0, 11.0] * 15 + [40.0, 10_000.0]
    series = table(
        "name string, value double",
        *[("a", value) for value in values],
        ("flat", 1.0),
        ("flat", 1.0),
    )
    anomalies_df = find_anomalies_iteratively(
        series, "value", ["name"], limit=3
    ).select("value", "round_no")
    assert_same_rows(anomalies_df, [(10_000.0, 1), (40.0, 2)])


def test_periods_end_on_latest_date_with_inclusive_bounds(table):
    sales = table(
        "date date, sales int", *[(day(n), 10**n) for n in range(5)], (None, 7)
    )
    comparison = Periods.ending_with(sales, "date", days=2).compare(
        sales, "date", "sales"
    )
    assert_same_rows(comparison, [(11_000, 110, 9_900.0)])


def test_rolling_period_comparison_skips_missing_dates(table):
    daily_sales = table("date date, sales int", (day(0), 4), (day(2), 6), (day(9), 1))
    expected = [(day(0), 4, 0, None), (day(2), 6, 4, 50.0), (day(9), 1, 0, None)]
    assert_same_rows(
        compare_rolling_periods(daily_sales, "date", "sales", days=2), expected
    )


def test_best_and_worst_break_ties_by_higher_sales_then_name(table):
    rows = [
        ("a", 1.0, 9.0),
        ("b", 2.0, 9.0),
        ("d", 1.0, -5.0),
        ("c", 1.0, -5.0),
        ("new", 99.0, None),
    ]
    top_movers = table(
        "name string, current_sales double, change_pct double", *rows
    ).agg(*best_and_worst_aggregates("name", "sales"))
    assert_same_rows(top_movers, [("b", 9.0, "c", -5.0)])
