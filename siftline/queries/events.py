"""Queries over ``shop_events``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.plans import events
from siftline.sources.replay import write_scratch_csv, replay
from siftline.sources.tables import read_table
from siftline.streaming import events as streams


def event_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count, total and mean amount by event type from CSV files, verified against the equivalent SQL."""
    return events.run_event_summary(spark, write_scratch_csv(_events(spark, tables)))


def event_summary_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize events by type using only SQL, directly on the stored table."""
    return events.summarize_with_sql(_events(spark, tables))


def event_summary_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the summary that counts event IDs with the one that counts rows."""
    return events.compare_definitions(_events(spark, tables))


def event_user_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per user, with event counts by type and total payment and reversal amounts."""
    return events.pivot_by_user(_events(spark, tables))


def event_anomaly_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find the days on which an event type's count was unusually high or low."""
    return events.find_anomalous_days(_events(spark, tables))


def stream_event_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the events as a stream and return the stored summary by day and type."""
    output = replay(_events(spark, tables), partial(streams.start_daily_events, spark))
    return streams.read_daily_events(spark, output)


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_events")
