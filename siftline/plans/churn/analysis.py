"""Churn rates by segment, and tests of association between customer attributes and churn."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.numeric import finite_or_null
from siftline.ml.metrics import roc_auc
from siftline.operators import significance
from siftline.operators.aggregation import fill_missing_keys
from siftline.operators.outliers import box_stats
from siftline.operators.ranking import with_row_number
from siftline.plans.churn.schema import (
    CATEGORICAL_ATTRIBUTES,
    LABEL,
    NUMERIC_ATTRIBUTES,
    is_labelled,
    labelled,
)

# Charges have cent precision, so an IQR fence often equals a charge up to floating-point error.
FENCE_TOLERANCE = 1e-9


def churn_rate() -> Column:
    """Return an aggregate for the fraction of labelled customers who churned."""
    return F.avg(F.when(is_labelled(), F.col(LABEL))).alias("churn_rate")


def segment_rates(subscribers: DataFrame) -> DataFrame:
    """Compute customer count, churn rate and mean charges overall, by contract (highest rate first) and by gender."""
    aggregates = [
        F.count("*").alias("customers"),
        churn_rate(),
        F.avg(finite_or_null("monthly_charges")).alias("avg_monthly_charges"),
    ]
    overall = subscribers.agg(
        F.lit("total").alias("dimension"), F.lit("all").alias("segment"), *aggregates
    )
    segments = (
        subscribers.unpivot(
            [LABEL, "monthly_charges"], ["contract", "gender"], "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*aggregates)
    )
    highest_rate_first = F.when(
        F.col("dimension") == "contract", F.col("churn_rate")
    ).desc_nulls_last()
    return with_row_number(
        overall.union(segments),
        [highest_rate_first, F.asc_nulls_last("segment")],
        ["dimension"],
    )


def contract_crosstab(subscribers: DataFrame) -> DataFrame:
    """Count retained and churned customers per contract, along with the counts expected under independence."""
    crosstab = significance.contingency_tables(subscribers, ["contract"], LABEL).drop(
        "feature"
    )
    return crosstab.toDF(
        "contract", "stayed", "churned", "expected_stayed", "expected_churned"
    )


def charge_boxes(subscribers: DataFrame) -> DataFrame:
    """Compute box plot statistics of monthly charges for churned and retained customers."""
    charges = labelled(subscribers).withColumn(
        "monthly_charges", finite_or_null("monthly_charges")
    )
    return box_stats(charges, "monthly_charges", [LABEL], FENCE_TOLERANCE)


def mean_differences(
    subscribers: DataFrame, attributes: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Run Welch's t-test for each attribute (churned mean minus retained mean)."""
    column_renames = {
        "n_1": "n_churned",
        "n_0": "n_stayed",
        "mean_1": "mean_churned",
        "mean_0": "mean_stayed",
    }
    return significance.welch_tests(subscribers, attributes, LABEL).withColumnsRenamed(
        column_renames
    )


def independence_tests(
    subscribers: DataFrame, attributes: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Run a chi-square test of independence between each attribute and churn."""
    return significance.chi_square_tests(subscribers, attributes, LABEL)


def attribute_aucs(
    subscribers: DataFrame, attributes: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Compute each attribute's univariate ROC AUC for churn, as a baseline for the model."""
    aucs = roc_auc(
        significance.unpivot_numeric_features(subscribers, attributes, LABEL),
        "label",
        "value",
        ["feature"],
    )
    return fill_missing_keys(
        aucs, "feature", attributes, zero=["positives", "negatives"]
    )
