"""Helpers for building document keys and joining operator results back to documents."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.key_filter import MAX_USEFUL_KEYS, split_by_bloom_filter
from siftline.operators.joins import join_null_safe
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import Measured, materialize

# Ids may be null or non-unique, so results use a composite key of the id and a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``DOCUMENT_KEY`` and ``text``, plus any ``extra_cols`` expressions."""
    return documents.select(*key_columns(), text_or_empty().alias("text"), *extra_cols)


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def assign_fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def size_aware_join(
    left: DataFrame,
    right: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe join, broadcasting ``right`` if its measured size allows, to avoid shuffling ``left``.

    Otherwise fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    right = materialize(right)
    right_df = F.broadcast(right.frame) if right.fits_broadcast else right.frame
    return join_null_safe(left, right_df, keys, how)


def join_document_results(
    documents: DataFrame,
    results: DataFrame | Measured,
    how: str = "inner",
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Run a null-safe join of ``results`` to full documents, minimizing the amount of text shuffled.

    The join ``keys`` must have the same types on both sides. If ``results`` is too large to broadcast, a Bloom filter
    of its keys is broadcast instead, and only rows that pass the filter are shuffled. Left and anti joins read the
    remaining rows in a second scan, so ``documents`` must be deterministic.
    """
    results = materialize(results)
    if results.fits_broadcast or results.rows > MAX_USEFUL_KEYS:
        return size_aware_join(documents, results, keys, how)
    candidates, unmatched = split_by_bloom_filter(documents, results, keys)
    joined = size_aware_join(candidates, results, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def map_texts(
    texts: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    keep_partitions: bool = False,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in small batches.

    A scan with fewer splits than cores is repartitioned first, unless ``keep_partitions`` is set.
    """
    configure_arrow_batch_size(texts.sparkSession)
    return (texts if keep_partitions else repartition_to_parallelism(texts)).mapInArrow(
        func, schema
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes rather than 10,000 rows, unless the session already sets a byte limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definitions, using cloudpickle.

    A plain broadcast requires those classes to be installed on the executors.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def parts(total_size: float, size_per_part: float) -> int:
    """Return the number of parts (at least one) needed to keep each within ``size_per_part``."""
    return max(1, math.ceil(total_size / size_per_part))
