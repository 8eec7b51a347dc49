"""Product ETL: fetch products by key from an unreliable service, then validate and save them."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.functions.text import strip_and_lower
from siftline.operators import fetch, validation
from siftline.operators.fetch import FetchPolicy, Lookup
from siftline.operators.joins import attach_scalars
from siftline.operators.validation import (
    INTEGER,
    NOT_BLANK,
    NUMBER,
    TEXT,
    Field,
    greater_than,
    min_length,
)
from siftline.sources import filesystem
from siftline.sources.export import export_table
from siftline.sources.json_documents import with_document
from siftline.sources.metrics import report_metrics
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently, scratch_folder, store

KEY_COLUMN = "item_id"
DEFAULT_CHUNKS = 16
LOAD_METRICS_SCHEMA = (
    "total bigint, valid bigint, invalid bigint, rows_saved bigint, failed bigint"
)

# Validation rules that a response body must pass to be saved as a product.
PRODUCT_FIELDS = (
    Field("id", INTEGER, [greater_than(0)]),
    Field("name", TEXT, [min_length(1)]),
    Field("category", TEXT, [NOT_BLANK], normalize=strip_and_lower),
    Field("price", NUMBER, [greater_than(0)]),
)


@dataclass(frozen=True)
class CollectionResult:
    """Each key's fetch outcome read back from storage, and the counts from ``fetch.summarize_outcomes``."""

    outcomes: DataFrame
    metrics: dict[str, int]


@dataclass(frozen=True)
class LoadResult:
    """The output tables read back from storage, and the load metrics.

    The metrics count the ``total`` items fetched, how many were ``valid`` and ``invalid``, the ``rows_saved`` and
    the keys that ``failed``.
    """

    products: DataFrame
    quarantine: DataFrame
    metrics: dict[str, int]


def validate_products(outcomes: DataFrame) -> DataFrame:
    """Validate each successfully fetched item, returning its raw ``body``, ``parsed`` values and ``errors``."""
    fetched_df = with_document(
        outcomes.where("ok").select(KEY_COLUMN, "body"), "body", "record"
    )
    return validation.check_json(fetched_df, "record", PRODUCT_FIELDS)


def run_product_collection(
    requests: DataFrame,
    lookup: Lookup,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
) -> CollectionResult:
    """Fetch every ``item_id``, and write all ``outcomes`` along with the ``retried`` and ``failed`` keys."""
    outcomes = _fetch_all(requests, lookup, output, policy)
    metrics, *_ = run_concurrently(
        requests.sparkSession,
        lambda: report_metrics(fetch.summarize_outcomes(outcomes), output),
        lambda: write_parquet(
            fetch.retried_keys(outcomes, KEY_COLUMN), f"{output}/retried"
        ),
        lambda: write_parquet(
            fetch.failed_keys(outcomes, KEY_COLUMN), f"{output}/failed"
        ),
    )
    return CollectionResult(outcomes, metrics)


def run_product_etl(
    requests: DataFrame,
    lookup: Lookup,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
) -> LoadResult:
    """Fetch every ``item_id`` and save the valid products as CSV and Parquet. A rerun overwrites the output."""
    return save_products(_fetch_all(requests, lookup, output, policy), output)


def run_resumable_product_etl(
    requests: DataFrame,
    lookup: Lookup,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
    chunks: int = DEFAULT_CHUNKS,
) -> LoadResult:
    """Like ``run_product_etl``, but a rerun fetches only the keys without a stored outcome.

    The product and quarantine tables are rebuilt from the stored outcomes, so restarting the job
    never duplicates an item.
    """
    fetch_pending(requests, lookup, output, policy, chunks)
    return save_products(read_stored_outcomes(requests, output), output)


def fetch_pending(
    requests: DataFrame,
    lookup: Lookup,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
    chunks: int = DEFAULT_CHUNKS,
    stop_after: int | None = None,
) -> None:
    """Fetch the keys without a stored outcome in ``chunks`` steps, committing each step before the next starts.

    ``stop_after`` limits the number of steps per run, for loads that must fit a quota or a time window.
    """
    spark = requests.sparkSession
    run_id = uuid.uuid4().hex
    staging_path = f"{scratch_folder(spark, 'products')}/pending"
    completed_keys = read_stored_outcomes(requests, output).select(KEY_COLUMN)
    # Salt the hash with the completed step count so the remaining keys are redistributed evenly on resume.
    salt = F.lit(len(_list_completed_steps(requests, output)))
    pending_df = requests.join(completed_keys, KEY_COLUMN, "left_anti").withColumn(
        "_chunk", F.pmod(F.xxhash64(KEY_COLUMN, salt), F.lit(chunks))
    )
    staged_df = write_parquet(pending_df, staging_path, partition_by=("_chunk",))
    non_empty_chunks = [
        chunk
        for chunk in range(chunks)
        if filesystem.exists(spark, f"{staging_path}/_chunk={chunk}")
    ]
    for chunk in non_empty_chunks[:stop_after]:
        outcomes = fetch.fetch_keys(
            staged_df.where(F.col("_chunk") == chunk).drop("_chunk"),
            KEY_COLUMN,
            lookup,
            policy,
        )
        # Write each step to its own directory: appending could commit partial files left by a killed run.
        outcomes.write.parquet(f"{output}/outcome_steps/{run_id}-{chunk}")


def read_stored_outcomes(requests: DataFrame, output: str) -> DataFrame:
    """Read the outcomes of all steps completed by ``fetch_pending``."""
    reader = requests.sparkSession.read.schema(
        fetch.outcome_schema(requests, KEY_COLUMN)
    )
    return reader.parquet(*_list_completed_steps(requests, output))


def save_products(outcomes: DataFrame, output: str) -> LoadResult:
    """Validate stored outcomes. Write valid rows to ``products`` (CSV and Parquet), invalid rows to ``quarantine``."""
    validated_df = store(validate_products(outcomes), "checked")
    valid_df, invalid_df = validation.split_valid(validated_df, [KEY_COLUMN])
    rejected_df = invalid_df.select(
        KEY_COLUMN, "body", validation.error_labels().alias("errors")
    )
    exports, quarantine, failed_count = run_concurrently(
        outcomes.sparkSession,
        lambda: export_table(valid_df, f"{output}/products"),
        lambda: write_parquet(rejected_df, f"{output}/quarantine"),
        fetch.failed_keys(outcomes, KEY_COLUMN).count,
    )
    products = exports["parquet"]
    load_counts = products.agg(
        F.count("*").alias("rows_saved"),
        F.lit(failed_count).cast("bigint").alias("failed"),
    )
    metrics_df = attach_scalars(
        validated_df.agg(*validation.validity_counts()), load_counts
    )
    return LoadResult(products, quarantine, report_metrics(metrics_df, output))


def _fetch_all(
    requests: DataFrame, lookup: Lookup, output: str, policy: FetchPolicy
) -> DataFrame:
    """Fetch every key into ``outcomes``, ignoring earlier runs. The policy sets the number of committed steps."""
    num_steps = policy.steps_for(requests.count())
    if num_steps == 1:
        return write_parquet(
            fetch.fetch_keys(requests, KEY_COLUMN, lookup, policy), f"{output}/outcomes"
        )
    scratch_path = scratch_folder(requests.sparkSession, "products")
    fetch_pending(requests, lookup, scratch_path, policy, num_steps)
    return write_parquet(
        read_stored_outcomes(requests, scratch_path), f"{output}/outcomes"
    )


def _list_completed_steps(requests: DataFrame, output: str) -> list[str]:
    return filesystem.list_completed_folders(
        requests.sparkSession, f"{output}/outcome_steps/*"
    )
