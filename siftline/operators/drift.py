"""Exact feature drift metrics between training data and new data, computed without binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import finite_or_null, percent_of, total
from siftline.operators.aggregation import fill_missing_keys
from siftline.operators.joins import lookup_join
from siftline.operators.ranking import with_running_totals
from siftline.workspace import materialize

_SIDES = ("train", "new")


def compute_feature_drift(
    train_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``feature`` with its ``kind``, missing percentage in each dataset, and drift ``distance``.

    Uses the Kolmogorov-Smirnov distance for numeric features and the total variation distance for categorical ones,
    ignoring null and non-finite values. The distance is null if either dataset has no valid values. ``unseen_rows``
    counts the new rows whose category is absent from the training data. Each table is scanned once, and no column
    is sorted in a single task.
    """

    def to_feature_struct(name: str) -> Column:
        number, text = (
            (finite_or_null(name), F.lit(None))
            if name in numeric_cols
            else (F.lit(None), F.col(name))
        )
        return F.struct(F.lit(name), number.cast("double"), text.cast("string")).cast(
            "struct<feature: string, number: double, text: string>"
        )

    features = [*numeric_cols, *categorical_cols]
    combined = train_df.select(*features, F.lit("train").alias("side")).union(
        new_df.select(*features, F.lit("new"))
    )
    counts = materialize(
        combined.select("side", F.inline(F.array(*map(to_feature_struct, features))))
        .groupBy("feature", "number", "text")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    )
    has_value = F.isnotnull("number") | F.isnotnull("text")
    missing_counts = {side: total(F.when(~has_value, F.col(side))) for side in _SIDES}
    sizes = counts.frame.groupBy("feature").agg(
        *(
            (F.sum(side) - missing_counts[side]).alias(f"{side}_values")
            for side in _SIDES
        ),
        *(
            percent_of(missing_counts[side], F.sum(side)).alias(f"{side}_missing_pct")
            for side in _SIDES
        ),
    )
    cumulative_cols = {
        f"{side}_so_far": F.when(has_value, F.col(side)).otherwise(0) for side in _SIDES
    }
    values = lookup_join(
        with_running_totals(counts, ["number", "text"], cumulative_cols, ["feature"]),
        sizes,
        ["feature"],
    )

    def proportion_diff(train_col: str, new_col: str) -> Column:
        return F.when(
            has_value,
            F.abs(
                F.try_divide(train_col, "train_values")
                - F.try_divide(new_col, "new_values")
            ),
        )

    is_numeric = F.col("feature").isin(*numeric_cols)
    distance = F.when(is_numeric, F.max(proportion_diff(*cumulative_cols))).otherwise(
        F.sum(proportion_diff(*_SIDES)) / 2
    )
    drift_df = values.groupBy("feature", "train_missing_pct", "new_missing_pct").agg(
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        total(F.when(has_value & (F.col("train") == 0), F.col("new"))).alias(
            "unseen_rows"
        ),
    )
    return fill_missing_keys(
        drift_df, "feature", features, zero=["unseen_rows"]
    ).select(
        "feature",
        F.when(is_numeric, "numeric").otherwise("categorical").alias("kind"),
        "train_missing_pct",
        "new_missing_pct",
        "distance",
        F.when(~is_numeric, F.col("unseen_rows")).alias("unseen_rows"),
    )
