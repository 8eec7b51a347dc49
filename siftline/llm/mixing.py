"""Resample sources to target weights using Poisson replication in Spark SQL.

A source's repetition rate is its target size in the mix divided by its input size. Each document's copy count is drawn
from a Poisson distribution with that mean. Sampling uses a hash of the seed, id, source and text, so reruns and task
retries produce the same mix in the same order. A row that occurs n times is sampled once with n times the mean, which
is distributed like the sum of n independent samples, and its copies are shuffled like any others.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.errors import InputError
from siftline.llm.documents import join_document_results, parts, text_or_empty
from siftline.operators.joins import lookup_join
from siftline.sources.tables import create_literal_table
from siftline.workspace import TASK_BYTES, materialize, store

_COPIES_PER_BUNDLE = 1_024
# The probability mass beyond this many standard deviations from the mean is below double precision.
_TAIL_DEVIATIONS = 9
_STIRLING_THRESHOLD = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share and return the documents in random global order.

    See ``compute_repetition_rates`` for the targets. The result has the columns of ``documents``. If ``copy_column``
    is given, it holds each document's zero-based copy index, replacing any column of that name. Identical rows share
    one index sequence. Ids may be null or duplicated, null text stays null, and empty input gives an empty result.
    """
    rates = materialize(
        compute_repetition_rates(documents, weights, smoothing, epochs, size)
    )
    mix_bytes, max_rate = (
        rates.frame.agg(F.sum(F.col("rate") * F.col("bytes")), F.max("rate"))
        .fillna(0)
        .first()
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, parts(mix_bytes, TASK_BYTES))

    distinct_rows, max_repeats = _deduplicate_with_counts(documents, seed)
    mean = F.col("rate") * F.col("repeats")
    copy_counts = lookup_join(
        distinct_rows, rates.derive(rates.frame.select("source", "rate")), ["source"]
    ).select(
        "row",
        "draw",
        poisson_quantile(_hash_to_unit_interval(F.col("draw")), mean).alias("copies"),
    )
    # Generate copies in bundles so that a document repeated millions of times is spread across tasks.
    bundle_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_BUNDLE)),
    )
    bundles = copy_counts.withColumn("first", F.explode(bundle_starts))
    if max_rate * max_repeats > _COPIES_PER_BUNDLE:
        bundles = bundles.repartition(num_partitions, "draw", "first")
    last_copy = F.least(F.col("first") + _COPIES_PER_BUNDLE, F.col("copies")) - 1
    copies = bundles.withColumn("copy", F.explode(F.sequence("first", last_copy)))

    # Hashes are uniform, so equal-width ranges give balanced partitions and the sort needs no sampling pass.
    with_sort_key = copies.select(
        "row", "copy", _hash_to_unit_interval(F.xxhash64("draw", "copy")).alias("place")
    )
    partition_id = F.floor(F.col("place") * num_partitions).cast("int")
    shuffled = with_sort_key.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("place")
    row = (
        F.col("row")
        if copy_column is None
        else F.col("row").withField(f"`{copy_column}`", F.col("copy"))
    )
    return shuffled.select(row.alias("row")).select("row.*")


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``bytes``, ``target_share`` and required mean repetition ``rate``.

    ``size`` measures a document, e.g. in tokens. It defaults to 1, and null or negative sizes count as 0. The mix is
    ``epochs`` times the input size. ``weights`` are relative: sources without a weight are excluded, and the weight of
    a missing or zero-size source is redistributed. Without ``weights``, a source's weight is its size to the power
    ``smoothing``, so 1 preserves the input shares and 0 makes them uniform. Null is treated as a regular source.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, smoothing, *(weights or {}).values()]
    ):
        raise InputError(
            "Weights, smoothing and epochs must be finite and not negative"
        )
    doc_size = (
        F.lit(1.0)
        if size is None
        else F.greatest(F.nanvl(size.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    row_bytes = F.octet_length(text_or_empty()) + 8 * len(documents.columns)
    sources = materialize(
        documents.groupBy("source").agg(
            F.sum(doc_size).alias("size"), F.sum(row_bytes).alias("bytes")
        )
    )
    if weights is None:
        weighted = sources.frame.withColumn("weight", F.pow("size", smoothing))
    else:
        weight_lookup = create_literal_table(
            documents.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = lookup_join(sources.frame, weight_lookup, ["source"])
    weighted = weighted.withColumn("weight", F.when(F.col("size") > 0, F.col("weight")))
    total_size, total_weight = (
        weighted.agg(F.sum("size"), F.sum("weight")).fillna(0).first()
    )
    share = F.coalesce(F.try_divide("weight", F.lit(total_weight)), F.lit(0.0))
    rate = F.coalesce(
        F.try_divide(share * epochs * total_size, F.col("size")), F.lit(0.0)
    )
    return weighted.select(
        "source", "size", "bytes", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Summation starts in the lower tail rather than at 0, where the first term would underflow for a large mean.
    """
    margin = _TAIL_DEVIATIONS * (F.sqrt(mean) + 1)
    min_count = F.when(
        mean - margin >= _STIRLING_THRESHOLD, F.floor(mean - margin)
    ).otherwise(F.lit(0).cast("long"))
    count = min_count.cast("double")
    log_factorial = (
        (count + 0.5) * F.log(count)
        - count
        + math.log(math.tau) / 2
        + (1 - count**-2 / 30) / (12 * count)
    )
    first_term = F.exp(
        F.when(min_count > 0, count * F.log(mean) - log_factorial).otherwise(0.0) - mean
    )

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * mean / count
        return F.when(acc["total"] >= probability, acc).otherwise(
            make_state(count, term, acc["total"] + term)
        )

    counts = F.sequence(min_count + 1, F.ceil(mean + margin))
    return F.aggregate(
        counts,
        make_state(min_count, first_term, first_term),
        add_term,
        lambda acc: acc["count"],
    )


def _deduplicate_with_counts(documents: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each distinct ``row`` with its ``source``, ``draw`` hash and ``repeats``, plus the maximum ``repeats``.

    Only rows that share an id can be duplicates, so only those are shuffled, after map-side aggregation.
    """
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "source", text_or_empty())
    rows = documents.select(
        "doc_id", "source", sampling_hash.alias("draw"), F.struct("*").alias("row")
    )
    rows = rows.withColumn("repeats", F.lit(1))
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().where(F.col("count") > 1).drop("count")
    )
    if not duplicate_ids.rows:
        return rows.drop("doc_id"), 1
    deduplicated = store(
        join_document_results(rows, duplicate_ids, "left_semi", ["doc_id"])
        .groupBy(
            "source",
            F.sha2(F.to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS), 256).alias(
                "digest"
            ),
        )
        .agg(F.any_value("row").alias("row"), F.sum("repeats").alias("repeats"))
        .select(
            "source", F.xxhash64(F.lit(seed), "digest").alias("draw"), "row", "repeats"
        ),
        "repeated-rows",
    )
    unique_id_rows = join_document_results(
        rows, duplicate_ids, "left_anti", ["doc_id"]
    ).drop("doc_id")
    return (
        unique_id_rows.unionByName(deduplicated),
        deduplicated.agg(F.max("repeats")).first()[0],
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)
