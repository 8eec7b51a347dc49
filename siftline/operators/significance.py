"""Hypothesis tests of multiple features against a binary label. Rows whose label is not 0 or 1 are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import finite_or_null
from siftline.functions.probability import (
    chi_square_p_value,
    student_t_two_sided_p_value,
)
from siftline.operators.aggregation import fill_missing_keys
from siftline.workspace import materialize


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Unpivot labelled rows into ``feature``, ``value`` and ``label`` columns, keeping only finite values."""
    numeric_columns = (
        finite_or_null(F.col(name).cast("double")).alias(name) for name in features
    )
    return _unpivot_features(df.select(label, *numeric_columns), features, label)


def welch_tests(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run a two-sided Welch's t-test (unequal variances) for each feature.

    ``n_1``, ``mean_1``, ``n_0`` and ``mean_0`` describe the finite values in each class, and the
    statistic is for label 1 minus label 0. The statistic, ``dof`` and ``p_value`` are null if either class
    has fewer than two values or both have zero variance.
    """
    aggregates = []
    for label_value in (1, 0):
        values = F.when(F.col("label") == label_value, F.col("value"))
        aggregates += [
            F.count(values).alias(f"n_{label_value}"),
            F.avg(values).alias(f"mean_{label_value}"),
            F.try_divide(F.var_samp(values), F.count(values)).alias(
                f"error_{label_value}"
            ),
        ]
    moments = (
        unpivot_numeric_features(df, features, label)
        .groupBy("feature")
        .agg(*aggregates)
    )
    test_stats = moments.withColumn(
        "error", F.expr("nullif(error_1 + error_0, 0)")
    ).withColumns(
        {
            "t_statistic": F.expr("(mean_1 - mean_0) / sqrt(error)"),
            "dof": F.expr(
                "1 / (try_divide(pow(error_1 / error, 2), n_1 - 1) + try_divide(pow(error_0 / error, 2), n_0 - 1))"
            ),
        }
    )
    p_value = student_t_two_sided_p_value("t_statistic", "dof").alias("p_value")
    results = test_stats.select(
        "feature", "n_1", "n_0", "mean_1", "mean_0", "t_statistic", "dof", p_value
    )
    return fill_missing_keys(results, "feature", features, zero=["n_1", "n_0"])


def contingency_tables(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute observed and expected counts per class for each ``feature`` and non-null ``value``.

    Expected counts are derived from the marginal totals, assuming the feature and label are independent.
    """
    string_features = df.select(
        label, *(F.col(name).cast("string") for name in features)
    )
    observed = materialize(
        _unpivot_features(string_features, features, label)
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(label = 0) AS observed_0"),
            F.expr("count_if(label = 1) AS observed_1"),
        )
    ).frame
    margins = observed.groupBy("feature").agg(
        F.sum("observed_0").alias("all_0"), F.sum("observed_1").alias("all_1")
    )
    # The marginal totals have one row per feature, so they are safe to broadcast.
    return observed.join(F.broadcast(margins), "feature").selectExpr(
        *observed.columns,
        "double(observed_0 + observed_1) * all_0 / (all_0 + all_1) AS expected_0",
        "double(observed_0 + observed_1) * all_1 / (all_0 + all_1) AS expected_1",
    )


def chi_square_tests(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run Pearson's chi-square independence test of each feature against the label, over its ``n`` non-null rows.

    Yates's continuity correction applies only at one degree of freedom. With zero degrees of freedom, the
    statistic is 0 and the p-value is 1. Both are null if there are no rows.
    """
    sums = (
        contingency_tables(df, features, label)
        .groupBy("feature")
        .agg(
            F.expr("sum(observed_0 + observed_1) AS n"),
            F.expr(
                "int(IF(sum(observed_0) > 0 AND sum(observed_1) > 0, count(1) - 1, 0)) AS dof"
            ),
            F.expr(f"sum({_pearson_terms(0.0)}) AS plain"),
            F.expr(f"sum({_pearson_terms(0.5)}) AS corrected"),
        )
    )
    statistic = F.expr("CASE dof WHEN 0 THEN 0 WHEN 1 THEN corrected ELSE plain END")
    p_value = F.when(F.col("dof") == 0, 1.0).otherwise(
        chi_square_p_value(statistic, "dof")
    )
    results = sums.select(
        "feature",
        "n",
        "dof",
        statistic.alias("chi2_statistic"),
        p_value.alias("p_value"),
    )
    return fill_missing_keys(results, "feature", features, zero=["n"])


def _unpivot_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    unpivoted = df.where(F.col(label).isin(0, 1)).unpivot(
        label, list(features), "feature", "value"
    )
    return unpivoted.withColumnRenamed(label, "label").where(F.isnotnull("value"))


def _pearson_terms(correction: float) -> str:
    return " + ".join(
        f"try_divide(pow(greatest(abs(observed_{label} - expected_{label}) - {correction}D, 0), 2), expected_{label})"
        for label in (0, 1)
    )
