"""Churn jobs: analysis and training on labelled customers, and batch scoring with the saved model."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.operators.joins import attach_scalars
from siftline.plans.churn import analysis
from siftline.plans.churn.model import (
    MAX_TRAINING_ROWS,
    Experiment,
    load_model,
    save_model,
    score,
)
from siftline.plans.churn.schema import CUSTOMER_SCHEMA, KEY, LABELLED_SCHEMA
from siftline.sources.csv_files import scan_csv
from siftline.sources.metrics import report_metrics
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently, store

METRICS_SCHEMA = (
    "customers bigint, churn_rate double, t_statistic double, t_pvalue double, "
    "chi2_statistic double, chi2_pvalue double, roc_auc double"
)


@dataclass(frozen=True)
class StudyResult:
    model_path: str
    metrics: dict[str, float]


def run_churn_study(
    spark: SparkSession,
    source: str,
    output: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> StudyResult:
    """Run the churn study on customer CSV files. Fails if the path or a column is missing.

    Writes ``segment_rates``, ``charge_boxes``, the fitted ``model``, and ``metrics``: a t-test of charges for
    churned versus retained customers, a chi-square test of contract against churn, and the held-out AUC.
    """
    # The study scans its input many times, a few columns at a time, so store it to parse the CSV only once.
    subscribers = scan_csv(
        spark, source, LABELLED_SCHEMA, lambda parsed: store(parsed, "subscribers")
    )

    def train_model() -> list:
        experiment = Experiment(subscribers, max_training_rows=max_training_rows)
        forest = experiment.forest
        return run_concurrently(
            spark, lambda: save_model(spark, forest, output), experiment.forest_auc
        )

    (model_path, auc), summary_metrics, *_ = run_concurrently(
        spark,
        train_model,
        lambda: _compute_summary_metrics(subscribers),
        lambda: write_parquet(
            analysis.segment_rates(subscribers), f"{output}/segment_rates"
        ),
        lambda: write_parquet(
            analysis.charge_boxes(subscribers), f"{output}/charge_boxes"
        ),
    )
    return StudyResult(
        model_path, report_metrics(attach_scalars(summary_metrics, auc), output)
    )


def run_churn_scoring(
    spark: SparkSession, source: str, model_path: str, output: str
) -> DataFrame:
    """Score the customers in CSV files with a saved model, and write their ``scores``."""
    model = load_model(model_path)

    def write_scores(customers: DataFrame) -> DataFrame:
        return write_parquet(
            score(model, customers).select(KEY, "probability"), f"{output}/scores"
        )

    return scan_csv(spark, source, CUSTOMER_SCHEMA, write_scores)


def _compute_summary_metrics(subscribers: DataFrame) -> DataFrame:
    charges_t_test = analysis.mean_differences(subscribers, ["monthly_charges"])
    contract_chi2_test = analysis.independence_tests(subscribers, ["contract"])
    test_results = [
        charges_t_test.selectExpr("t_statistic", "p_value AS t_pvalue"),
        contract_chi2_test.selectExpr("chi2_statistic", "p_value AS chi2_pvalue"),
    ]
    return reduce(
        attach_scalars,
        test_results,
        subscribers.agg(F.count("*").alias("customers"), analysis.churn_rate()),
    )
