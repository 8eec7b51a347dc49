"""Sales monitoring queries over strictly cleaned ``raw_orders``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.functions.parsing import parse_date
from siftline.plans.orders import cleaning
from siftline.plans.orders.monitor import SUMMARY_TABLE, SalesMonitor, run_sales_monitor
from siftline.plans.orders.restatements import run_sales_restatements
from siftline.sources.replay import write_scratch_csv, assign_delivery_by_date, replay
from siftline.sources.tables import read_table, table_path
from siftline.streaming import sales as streams
from siftline.workspace import scratch_folder


def sales_clean_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned orders that are valid for monitoring, sorted by date."""
    return cleaning.sort_by_date(
        cleaning.clean_for_monitor(_read_raw_orders(spark, tables))
    )


def sales_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monitor and return its snapshot summary: last 30 days vs. the previous 30, anomaly days and status."""
    snapshot = run_sales_monitor(
        spark,
        write_scratch_csv(_read_raw_orders(spark, tables)),
        scratch_folder(spark, "monitor"),
    )
    return snapshot.tables[SUMMARY_TABLE]


def daily_sales_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily sales with spikes and drops flagged, scaled for a trend chart."""
    return _build_monitor(spark, tables).daily_trend()


def period_change_by_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the 30-day sales change by category and by region to show what drives it."""
    return _build_monitor(spark, tables, "region").changes_by_dimension()


def period_change_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 7-, 30- and 90-day sales changes, each with its best and worst category by percent change."""
    return _build_monitor(spark, tables).changes_by_length([7, 30, 90])


def discount_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Return the order count and average sales per discount level."""
    return _build_monitor(spark, tables, "discount_group").discount_effect()


def sales_briefing(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the monitor's findings in three plain-language sentences."""
    return _build_monitor(spark, tables).briefing()


def segment_anomaly_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find anomalous days per (region, category) segment, even when total sales were normal."""
    return _build_monitor(spark, tables, "region").segment_anomalies()


def anomaly_days_iterated(spark: SparkSession, tables: str) -> DataFrame:
    """Iteratively detect anomalous days per category, including those masked by larger spikes."""
    return _build_monitor(spark, tables).hidden_anomalies()


def monitor_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status the monitor would have reported as of each historical date."""
    return _build_monitor(spark, tables).backtest()


def sales_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Compare first-published and final daily sales, with one run per delivery in ``order_deliveries``."""
    return run_sales_restatements(
        spark, table_path(tables, "order_deliveries"), scratch_folder(spark, "monitor")
    )


def stream_sales_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Replay orders as an out-of-order stream and return the latest monitor summary."""
    output = replay(
        _read_raw_orders(spark, tables), partial(streams.start_sales_monitor, spark)
    )
    return streams.read_latest_summary(spark, output)


def stream_monitor_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Replay orders chronologically and return one alert for each delivery that worsened the status."""
    orders = _read_raw_orders(spark, tables)
    delivery = assign_delivery_by_date(orders, parse_date("order_date"))
    return streams.read_alerts(
        spark,
        replay(orders, partial(streams.start_sales_monitor, spark), delivery=delivery),
    )


def _read_raw_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_orders")


def _build_monitor(spark: SparkSession, tables: str, *breakdowns: str) -> SalesMonitor:
    return SalesMonitor.of(_read_raw_orders(spark, tables), breakdowns)
