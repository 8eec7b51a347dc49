"""Helpers for reading file streams and running a handler on each micro-batch."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftline.sources import filesystem
from siftline.sources.csv_files import FILE_ERROR_COLUMN, read_with_per_file_headers

BatchHandler = Callable[[DataFrame, int], None]
_SKIPPED_FILES_METRIC = "skipped"

# Late rows are never dropped, so aggregation state is never evicted. RocksDB keeps it on disk, not on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. Without an interval, the job processes all available files and then stops."""

    interval_seconds: float | None = None
    files_per_batch: int | None = None


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    trigger: TriggerConfig,
    file_format: str = "csv",
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream with the given schema. Fails if the folder does not exist.

    CSV columns are matched by name in each file. Files with missing columns are skipped instead of failing the
    stream, and are reported by ``get_skipped_files``.
    """
    filesystem.require_input(spark, folder)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if file_format != "csv":
        return reader.format(file_format).schema(schema).load(folder)
    stream_df = read_with_per_file_headers(spark, reader, folder, schema)
    observed_df = stream_df.observe(
        _SKIPPED_FILES_METRIC, F.collect_set(FILE_ERROR_COLUMN).alias("files")
    )
    return observed_df.where(F.isnull(FILE_ERROR_COLUMN)).drop(FILE_ERROR_COLUMN)


def get_skipped_files(query: StreamingQuery) -> list[str]:
    """Return the errors for files skipped in recent batches. Spark's progress log and listeners also receive them."""
    batch_metrics = (
        json.loads(progress.json).get("observedMetrics", {})
        for progress in query.recentProgress
    )
    return [
        error
        for metrics in batch_metrics
        for error in metrics.get(_SKIPPED_FILES_METRIC, {}).get("files", [])
    ]


def create_stream_writer(
    stream_df: DataFrame, output: str, trigger: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer that uses the given trigger and checkpoints to ``<output>/checkpoint``."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    if trigger.interval_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{round(trigger.interval_seconds * 1000)} milliseconds"
    )


def start_foreach_batch(
    stream_df: DataFrame, output: str, trigger: TriggerConfig, handler: BatchHandler
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new rows and batch ID."""
    return (
        create_stream_writer(stream_df, output, trigger).foreachBatch(handler).start()
    )


def start_aggregate_updates(
    aggregate_df: DataFrame, output: str, trigger: TriggerConfig, handler: BatchHandler
) -> StreamingQuery:
    """Start an update-mode aggregation that calls ``handler`` with each micro-batch's changed groups and batch ID."""
    conf = aggregate_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONFIG if conf.get(key, None) is None]
    # A query copies the session config at startup, so these settings can be unset once it has started.
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONFIG[key])
        return (
            create_stream_writer(aggregate_df, output, trigger)
            .outputMode("update")
            .foreachBatch(handler)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
