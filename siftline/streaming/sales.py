"""Streaming sales report and sales monitor, refreshed over all orders to date as order files arrive.

A new order can shift a median, which changes the amounts of historical orders. The streams therefore maintain a
cumulative digest bucketed by price, and each batch appends its exact price counts. A refresh reads exact counts
only for the buckets that contain a median, and never rescans historical orders.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.operators.anomalies import DEFAULT_Z_LIMIT
from siftline.plans.orders import digest as digests
from siftline.plans.orders import monitor, report
from siftline.plans.orders.monitor import (
    PERIOD_DAYS,
    STATUSES,
    SUMMARY_TABLE,
    SalesMonitor,
)
from siftline.plans.orders.schema import ORDER_SCHEMA
from siftline.sources.snapshots import SnapshotStore
from siftline.sources.tables import create_literal_table, write_parquet
from siftline.streaming.runner import (
    TriggerConfig,
    read_file_stream,
    start_foreach_batch,
)
from siftline.streaming.tables import AppendTable, TieredTable
from siftline.workspace import measure_table, run_concurrently

_ALERT_SCHEMA = "as_of date, previous_status string, status string, change_pct double, anomaly_days bigint"


def start_report_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    top_regions: int = report.TOP_REGIONS,
) -> StreamingQuery:
    """Start a stream that writes a sales report snapshot after every batch."""

    def publish_snapshot(digest_df: DataFrame, batch_id: int) -> None:
        tables = {report.REPORT_TABLE: report.build_report(digest_df, top_regions)}
        SnapshotStore(spark, output).write(_format_batch_name(batch_id), tables)

    return _start_incremental_aggregation(
        spark, source, output, pace, report.build_report_digest, publish_snapshot
    )


def read_latest_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest report snapshot, or a report over zero orders if no snapshot exists."""
    latest_df = SnapshotStore(spark, output).latest(report.REPORT_TABLE)
    if latest_df is None:
        return report.build_report(
            report.build_report_digest(create_literal_table(spark, [], ORDER_SCHEMA))
        )
    return latest_df


def start_sales_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    period_days: int = PERIOD_DAYS,
    z_limit: float = DEFAULT_Z_LIMIT,
    details: bool = False,
) -> StreamingQuery:
    """Start a stream that snapshots the monitor summary after every batch and alerts when the status worsens.

    With ``details``, each snapshot includes all tables produced by the batch job. This option cannot be
    enabled later on a stream that started without it. No snapshot is written until a valid order arrives,
    and the status before the first snapshot is treated as normal.
    """
    snapshot_store = SnapshotStore(spark, output)

    def publish_snapshot(digest_df: DataFrame, batch_id: int) -> None:
        sales_monitor = SalesMonitor.from_digest(digest_df, period_days, z_limit)
        if sales_monitor.has_orders:
            snapshot = snapshot_store.write(
                _format_batch_name(batch_id),
                (
                    sales_monitor.tables()
                    if details
                    else {SUMMARY_TABLE: sales_monitor.summary()}
                ),
            )
            previous_summary_df = snapshot_store.latest(
                SUMMARY_TABLE, before=snapshot.stamp
            )
            _alert_if_status_worsened(
                _get_alerts_table(spark, output),
                previous_summary_df,
                snapshot.tables[SUMMARY_TABLE],
                batch_id,
            )

    breakdowns = monitor.BREAKDOWNS if details else ()
    build_digest = partial(monitor.build_monitor_digest, breakdowns=breakdowns)
    return _start_incremental_aggregation(
        spark, source, output, pace, build_digest, publish_snapshot, overall_median=True
    )


def read_latest_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest monitor summary, or an empty DataFrame if none exists."""
    latest_df = SnapshotStore(spark, output).latest(SUMMARY_TABLE)
    return (
        create_literal_table(spark, [], monitor.SUMMARY_SCHEMA)
        if latest_df is None
        else latest_df
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per batch in which the status worsened, including its ``batch_id``."""
    alerts_table = _get_alerts_table(spark, output)
    return alerts_table.read_batches(alerts_table.batch_ids())


def _start_incremental_aggregation(
    spark: SparkSession,
    source: str,
    output: str,
    pace: TriggerConfig,
    build_digest: Callable[[DataFrame], DataFrame],
    publish_snapshot: Callable[[DataFrame, int], None],
    overall_median: bool = False,
) -> StreamingQuery:
    """Start a stream that merges each batch into the stored digest and publishes a snapshot from the result.

    Batches alternate between two directories to keep replays idempotent. Only the latest batch is ever
    replayed, and the previous batch's digest is still intact at that point, so no order is double-counted.
    """

    def get_digest_path(batch_id: int) -> str:
        return f"{output}/digest/{batch_id % 2}"

    def process_batch(orders_df: DataFrame, batch_id: int) -> None:
        session = orders_df.sparkSession
        batch_digest_df = write_parquet(
            build_digest(orders_df), f"{output}/digest/latest_batch"
        )
        previous_digest_df = session.read.schema(batch_digest_df.schema).parquet(
            *([get_digest_path(batch_id - 1)] if batch_id else [])
        )
        batch_prices_df = digests.select_exact_prices(batch_digest_df)
        prices_table = TieredTable(
            AppendTable(
                session, f"{output}/digest/prices", batch_prices_df.schema.toDDL()
            ),
            digests.PRICE_BUCKET_COLUMN,
        )
        bucketed_digest_df, _ = run_concurrently(
            session,
            lambda: measure_table(
                write_parquet(
                    digests.build_bucketed_digest(
                        batch_digest_df.union(previous_digest_df)
                    ),
                    get_digest_path(batch_id),
                )
            ).frame,
            lambda: prices_table.add(batch_prices_df, batch_id),
        )
        restore_prices = partial(
            digests.restore_exact_prices,
            bucketed_digest_df,
            prices_table.read_through(batch_id),
        )
        publish_snapshot(
            digests.with_exact_medians(restore_prices, overall_median=overall_median),
            batch_id,
        )

    return start_foreach_batch(
        read_file_stream(spark, source, ORDER_SCHEMA, pace), output, pace, process_batch
    )


def _alert_if_status_worsened(
    alerts_table: AppendTable,
    previous_summary_df: DataFrame | None,
    summary_df: DataFrame,
    batch_id: int,
) -> None:
    previous_status = (
        STATUSES[0]
        if previous_summary_df is None
        else previous_summary_df.first()["status"]
    )
    current = summary_df.first()
    if STATUSES.index(current["status"]) > STATUSES.index(previous_status):
        alert = (
            current["current_end"],
            previous_status,
            current["status"],
            current["change_pct"],
            current["anomaly_days"],
        )
        alerts_table.append(
            create_literal_table(alerts_table.spark, [alert], _ALERT_SCHEMA), batch_id
        )


def _get_alerts_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/alerts", _ALERT_SCHEMA)


def _format_batch_name(batch_id: int) -> str:
    return f"batch_{batch_id:010d}"
