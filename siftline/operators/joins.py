"""Joins from a large table to lookup tables or statistics, with handling for key skew and large lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.operators.guards import require_unique
from siftline.workspace import Measured, checkpoint, materialize

# A key with more than 1 / HOT_KEYS of the rows is salted, so there are at most HOT_KEYS salted keys.
HOT_KEYS = 2_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prepare_lookup(lookup: DataFrame, keys: Sequence[str]) -> Measured:
    """Materialize a lookup table for ``lookup_join`` and validate that its keys are unique."""
    materialized = materialize(lookup)
    require_unique(materialized.frame, keys)
    return materialized


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``facts`` to a lookup table with one row per key, using null-safe equality.

    Small lookups are broadcast. Larger ones use a shuffle join, with hot keys salted across several tasks.
    Detecting hot keys requires a scan of ``facts``, unless ``key_counts`` provides the keys with their
    row counts in a ``weight`` column. Streaming input is not salted.
    """
    lookup = materialize(lookup)
    if lookup.fits_broadcast:
        return join_null_safe(facts, F.broadcast(lookup.frame), keys, "left")
    if facts.isStreaming:
        return join_null_safe(facts, lookup.frame, keys, "left")

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    weighted_keys = (
        facts.select(*keys, F.lit(1).alias("weight"))
        if key_counts is None
        else key_counts
    )
    weights = checkpoint(
        weighted_keys.groupBy(key_hash.alias("_key_hash")).agg(
            F.sum("weight").alias("weight")
        )
    )
    rows_per_salt = (weights.agg(F.sum("weight")).first()[0] or 1) / HOT_KEYS
    # Safe to broadcast: at most HOT_KEYS rows of two numbers, regardless of key length.
    hot_keys = weights.select(
        "_key_hash", F.ceil(F.col("weight") / rows_per_salt).alias("_salts")
    ).where("_salts > 1")

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_lookup = add_salt(
        lookup.frame, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(
        add_salt(facts, F.spark_partition_id() % num_salts),
        salted_lookup,
        [*keys, "_salt"],
        "left",
    ).drop("_salt")


def attach_scalars(frame: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the values of a single-row aggregate to every row as literals, avoiding a join."""
    scalars = one_row.first()
    return frame.withColumns(
        {
            field.name: F.lit(scalars[field.name]).cast(field.dataType)
            for field in one_row.schema
        }
    )


def attach_statistics(
    frame: DataFrame,
    statistics: DataFrame | Measured,
    groups: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add per-group statistics to each row, or global statistics if ``groups`` is empty."""
    if groups:
        return lookup_join(frame, statistics, groups, key_counts)
    return attach_scalars(
        frame, statistics.frame if isinstance(statistics, Measured) else statistics
    )


def find_unmatched_keys(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the keys present on only one side, with an ``in_lookup`` flag and a ``fact_rows`` count."""
    fact_counts = facts.groupBy(key).agg(F.count("*").alias("fact_rows"))
    lookup_keys = lookup.select(key, F.lit(True).alias("in_lookup")).distinct()
    unmatched = fact_counts.join(lookup_keys, key, "full").where(
        F.isnull("fact_rows") | F.isnull("in_lookup")
    )
    return unmatched.fillna({"fact_rows": 0, "in_lookup": False})


def find_duplicate_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and distinct row count (``variants``).

    Uses a single scan. Identical rows are combined before the shuffle and the rest are partitioned by all
    columns, so hot keys do not cause task skew.
    """
    variants = frame.groupBy(*frame.columns).agg(F.count("*").alias("_rows"))
    counts = variants.groupBy(*keys).agg(
        F.sum("_rows").alias("copies"), F.count("*").alias("variants")
    )
    return counts.where(F.col("copies") > 1)
