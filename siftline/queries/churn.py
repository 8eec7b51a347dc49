"""Queries over ``subscribers``, and over the ``new_subscribers`` that the model scores."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from siftline.ml.features import feature_statistics, split_by_type
from siftline.operators.drift import compute_feature_drift
from siftline.plans.churn import analysis, model
from siftline.plans.churn.model import Experiment
from siftline.plans.churn.schema import KEY, LABEL, labelled, model_features
from siftline.plans.churn.study import METRICS_SCHEMA, run_churn_study
from siftline.sources.metrics import read_metrics
from siftline.sources.replay import write_scratch_csv, replay
from siftline.sources.tables import read_table, repartition_to_parallelism
from siftline.streaming import churn as streams
from siftline.workspace import scratch_folder


def churn_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the study and return its saved metrics: churn rate, two hypothesis tests and random forest holdout AUC."""
    output = scratch_folder(spark, "churn")
    run_churn_study(spark, write_scratch_csv(_read_subscribers(spark, tables)), output)
    return read_metrics(spark, output, METRICS_SCHEMA)


def churn_segment_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute customer count, churn rate and average monthly charges overall, by contract and by gender."""
    return analysis.segment_rates(_read_subscribers(spark, tables))


def churn_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Count retained and churned customers by contract, with the expected counts under independence."""
    return analysis.contract_crosstab(_read_subscribers(spark, tables))


def churn_charge_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of monthly charges for churned and retained customers."""
    return analysis.charge_boxes(_read_subscribers(spark, tables))


def churn_welch_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each numeric feature's mean between churned and retained customers using Welch's t-test."""
    return analysis.mean_differences(_read_subscribers(spark, tables))


def churn_chi_square_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and churn."""
    return analysis.independence_tests(_read_subscribers(spark, tables))


def churn_feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature as a baseline for the models."""
    return analysis.attribute_aucs(_read_subscribers(spark, tables))


def churn_stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign labelled customers to an 80/20 train/holdout split, stratified by class."""
    return model.split_customers(_read_subscribers(spark, tables)).select(
        KEY, LABEL, "split"
    )


def churn_feature_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the imputation values, scaling parameters and category lists fitted during preprocessing."""
    training_df = labelled(_read_subscribers(spark, tables))
    return feature_statistics(training_df, model_features(training_df))


def churn_feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build the imputed, scaled and one-hot encoded feature matrix for new customers."""
    return model.encode_customers(
        _read_subscribers(spark, tables), _read_new_customers(spark, tables)
    )


def churn_input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift between the training data and new customers, as a check before scoring."""
    training_df = labelled(_read_subscribers(spark, tables))
    numeric_features, categorical_features = split_by_type(
        training_df, model_features(training_df)
    )
    return compute_feature_drift(
        training_df,
        _read_new_customers(spark, tables),
        numeric_features,
        categorical_features,
    )


def churn_forest_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Return the random forest's churn probability for each customer in the holdout set."""
    return _build_experiment(spark, tables).held_out_scores()


def churn_threshold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Report true positives and false negatives at nine thresholds, to help choose one for a retention campaign."""
    return _build_experiment(spark, tables).forest_thresholds()


def churn_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by random forest importance. The importances sum to 1."""
    return _build_experiment(spark, tables).forest_importances()


def churn_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Rank random forest, logistic regression and gradient boosting by AUC on the same holdout set."""
    return _build_experiment(spark, tables).compare(model.candidate_classifiers())


def churn_logistic_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each feature's effect on the odds of churn, holding the other features constant."""
    return model.logistic_odds(_read_subscribers(spark, tables))


def churn_score_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score new customers with both the original model and a saved and reloaded copy."""
    fitted = _build_experiment(spark, tables).forest
    reloaded_model = _save_and_reload_model(spark, fitted)
    customers = repartition_to_parallelism(_read_new_customers(spark, tables))
    scored_df = model.score(
        fitted, model.score(reloaded_model, customers), "probability_before_save"
    )
    return scored_df.select(KEY, "probability", "probability_before_save")


def stream_churn_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Replay new customers as a stream and return their streaming scores alongside their batch scores."""
    reloaded_model = _save_and_reload_model(
        spark, _build_experiment(spark, tables).forest
    )
    customers = _read_new_customers(spark, tables)
    output = replay(
        customers,
        lambda source, output: streams.start_churn_scoring(
            spark, source, reloaded_model, output
        ),
    )
    batch_scores = model.score(
        reloaded_model, repartition_to_parallelism(customers), "batch_probability"
    ).select(KEY, "batch_probability")
    return streams.read_scores(spark, output).join(batch_scores, KEY, "left")


def _read_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "subscribers")


def _read_new_customers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "new_subscribers")


def _save_and_reload_model(spark: SparkSession, fitted: PipelineModel) -> PipelineModel:
    return model.load_model(
        model.save_model(spark, fitted, scratch_folder(spark, "churn"))
    )


def _build_experiment(spark: SparkSession, tables: str) -> Experiment:
    return Experiment(_read_subscribers(spark, tables))
