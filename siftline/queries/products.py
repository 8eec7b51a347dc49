"""Queries over ``product_calls``, whose recorded responses simulate the product service."""

from pyspark.sql import DataFrame, SparkSession

from siftline.operators.fetch import FetchPolicy, failures_by_error, summarize_outcomes
from siftline.plans import products
from siftline.sources.metrics import read_metrics
from siftline.sources.recorded_calls import instant_playback, real_time_playback
from siftline.sources.tables import read_table
from siftline.workspace import scratch_folder

LIVE_CALLS_PER_CORE = 128

_PLAYBACK_LOOKUP = instant_playback(FetchPolicy.timeout_seconds)


def product_collection(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch every product key with a timeout and retries, and return all outcomes, including failures."""
    output = scratch_folder(spark, "products")
    return products.run_product_collection(
        _read_product_calls(spark, tables),
        _PLAYBACK_LOOKUP,
        output,
        _playback_policy(spark),
    ).outcomes


def fetch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return request, success, failure, retry and call counts for a collection run."""
    return summarize_outcomes(product_collection(spark, tables))


def fetch_failures_by_error(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed keys and their fetch attempts, grouped by final error."""
    return failures_by_error(product_collection(spark, tables))


def keyed_fetch_live(spark: SparkSession, tables: str) -> DataFrame:
    """Run the collection in real time, with recorded latencies, cancellation on timeout and exponential backoff.

    The concurrency limit is cluster-wide. Timeouts use wall-clock time, so the outcome is
    nondeterministic for responses whose latency is very close to the timeout.
    """
    policy = FetchPolicy(
        max_in_flight=LIVE_CALLS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    output = scratch_folder(spark, "products")
    return products.run_product_collection(
        _read_product_calls(spark, tables), real_time_playback, output, policy
    ).outcomes


def product_etl(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch and validate all products, and return the valid, normalized records that were written."""
    return _run_etl(spark, tables).products


def product_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return fetched products that fail validation, each with its raw response body and all its errors."""
    return _run_etl(spark, tables).quarantine


def product_etl_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a load halfway, resume it and return its metrics, which match those of an uninterrupted run."""
    calls = _read_product_calls(spark, tables)
    policy = _playback_policy(spark)
    output = scratch_folder(spark, "products")
    products.fetch_pending(
        calls, _PLAYBACK_LOOKUP, output, policy, chunks=2, stop_after=1
    )
    products.run_resumable_product_etl(
        calls, _PLAYBACK_LOOKUP, output, policy, chunks=2
    )
    return read_metrics(spark, output, products.LOAD_METRICS_SCHEMA)


def _read_product_calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_calls")


def _run_etl(spark: SparkSession, tables: str) -> products.LoadResult:
    output = scratch_folder(spark, "products")
    return products.run_product_etl(
        _read_product_calls(spark, tables),
        _PLAYBACK_LOOKUP,
        output,
        _playback_policy(spark),
    )


def _playback_policy(spark: SparkSession) -> FetchPolicy:
    """Build the policy for instant playback, which needs no backoff and saturates the cluster at one call per core."""
    return FetchPolicy(
        max_in_flight=spark.sparkContext.defaultParallelism, first_pause_seconds=0
    )
