"""A daily event summary, updated incrementally as event files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.plans import events
from siftline.streaming.runner import TriggerConfig, read_file_stream
from siftline.streaming.tables import AppendTable, KeyedTable

_KEY_COLUMNS = ("event_date", "event_type")
_DAILY_EVENTS_SCHEMA = "event_date date, event_type string, event_count bigint, total_amount double, average_amount double"


def start_daily_events(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Aggregate events by date and type. Late events update the aggregates for their event date."""
    summary_df = events.summarize(
        read_file_stream(spark, source, events.EVENT_SCHEMA, pace), _KEY_COLUMNS
    )
    return _get_daily_events_table(spark, output).follow(summary_df, output, pace)


def read_daily_events(spark: SparkSession, output: str) -> DataFrame:
    return _get_daily_events_table(spark, output).read()


def _get_daily_events_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        AppendTable(spark, f"{output}/daily_events", _DAILY_EVENTS_SCHEMA), _KEY_COLUMNS
    )
