"""Exact deduplication that resolves the most frequent texts (heavy hitters) without a shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and selects the row to keep
for each, and the result is broadcast. Only the remaining digests are shuffled, and none of them accounts for more than
``1 / (counters + 1)`` of the rows. Everything runs in Spark SQL.

Texts are compared byte for byte, with null treated as the empty string. Among duplicates, the row with the largest
``doc_id`` is kept. Null ids rank last, and exactly one row is kept in a tie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.llm.documents import parts, text_or_empty
from siftline.workspace import checkpoint, materialize, store

DEFAULT_COUNTERS = 4_096
# Approximate ratio of input entries to retained entries in each summary.
_FAN_IN = 32


def mark_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return each document's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and SHA-256 ``digest``.

    The texts are read once and never shuffled.
    """
    numbered = documents.select(
        "doc_id",
        _text_digest().alias("digest"),
        F.monotonically_increasing_id().alias("number"),
    )
    digests = store(numbered, "digests").withColumn(
        "claim", F.struct("doc_id", "number")
    )
    heavy_hitters = F.broadcast(_resolve_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.max("claim").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_rows)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("winner.number") == F.col("number")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate by text, preserving all input columns. Duplicates of heavy hitters are dropped map-side."""
    hashed = documents.select(
        _text_digest().alias("digest"),
        F.col("doc_id").alias("claim"),
        F.struct("*").alias("row"),
    )
    heavy_hitters = F.broadcast(
        _resolve_heavy_hitters(store(hashed.drop("row"), "digests"), counters)
    )
    candidates = hashed.join(heavy_hitters, "digest", "left").where(
        F.isnull("group_size") | F.equal_null("claim", "winner")
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("claim"))
    )
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") == 1)
        .select("row.*")
    )


def misra_gries(df: DataFrame, key: Column, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``key``, including all that occur in over 1 / (counters + 1) of the rows.

    Each value's ``weight`` underestimates its true count by at most that fraction of the rows. Chunks of rows are
    summarized independently and merged in a tree, which preserves the error bound (Agarwal et al., "Mergeable
    summaries", 2012).
    """
    chunk_size = _FAN_IN * counters
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {chunk_size}")
    entries = df.select(
        chunk_id.alias("summary"), key.alias("key"), F.lit(1).alias("weight")
    )
    while True:
        summaries = materialize(_merge_summaries(entries, counters))
        num_groups = parts(summaries.rows, chunk_size)
        entries = summaries.frame.withColumn(
            "summary", F.pmod(F.xxhash64("summary"), F.lit(num_groups))
        )
        if num_groups == 1:
            return _merge_summaries(entries, counters).drop("summary")


def _merge_summaries(entries: DataFrame, counters: int) -> DataFrame:
    """Sum the weights by key in each summary, then decrement them all until at most ``counters`` are positive."""
    totals = entries.groupBy("summary", "key").agg(F.sum("weight").alias("weight"))
    by_weight_desc = Window.partitionBy("summary").orderBy(F.desc("weight"))
    unbounded_window = by_weight_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("weight", counters + 1).over(unbounded_window), F.lit(0)
    )
    return totals.withColumn("weight", F.col("weight") - decrement).where(
        F.col("weight") > 0
    )


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``group_size`` and the maximum ``claim`` for each verified heavy hitter (at most ``counters`` rows)."""
    short_digest = F.xxhash64("digest")
    candidates = F.broadcast(misra_gries(digests, short_digest, counters))
    verified = (
        digests.join(candidates, short_digest == F.col("key"), "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max("claim").alias("winner"))
        .where(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    return checkpoint(verified)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
