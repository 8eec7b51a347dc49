"""Validate significance tests against reference formulas and models by their held-out accuracy."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from siftline.operators import significance
from siftline.plans.churn import study
from siftline.plans.churn.schema import NUMERIC_ATTRIBUTES
from siftline.queries import churn
from siftline.sources.replay import write_scratch_csv
from siftline.sources.tables import read_table
from tests.support import assert_same_rows


def load_labelled_rows(tables: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{tables}/subscribers.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf[pdf["churn"].isin([0, 1])]


def compute_pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(margins).mean() + 1) / 2)


def integrate_student_t_tails(statistic: float, dof: float) -> float:
    grid = abs(statistic) + np.linspace(0, 40, 400_001)
    normalizer = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 2 * normalizer * np.trapezoid((1 + grid**2 / dof) ** (-(dof + 1) / 2), grid)


def chi_square_survival(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function using the finite series for integer degrees of freedom."""
    half_stat = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(-half_stat) * half_stat**power / math.gamma(power + 1)
        for power in powers
    )
    return series + dof % 2 * math.erfc(math.sqrt(half_stat))


def fit_reference_odds_ratios(terms: dict, labels: pd.Series) -> dict[str, float]:
    features = pd.DataFrame(terms).to_numpy()
    weights = np.zeros(len(terms))
    l2_penalty = np.diag([float(name != "intercept") for name in terms])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels.to_numpy()) + l2_penalty @ weights
        weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + l2_penalty, gradient
        )
    return dict(zip(terms, np.exp(weights)))


@pytest.fixture(scope="module")
def tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def baseline_auc(tables) -> float:
    """Return the AUC of a baseline that scores each customer by the churn rate of their contract type."""
    pdf = load_labelled_rows(tables)
    return compute_pairwise_auc(
        pdf["churn"], pdf.groupby("contract", dropna=False)["churn"].transform("mean")
    )


def test_welch_tests(spark, odd_tables):
    pdf = load_labelled_rows(odd_tables)
    results = churn.churn_welch_tests(spark, odd_tables).collect()
    assert sorted(result["feature"] for result in results) == sorted(NUMERIC_ATTRIBUTES)
    for feature, *actual in results:
        churned, retained = (
            pdf.loc[pdf["churn"] == label, feature].dropna() for label in (1, 0)
        )
        se_squared = [sample.var() / len(sample) for sample in (churned, retained)]
        statistic = (churned.mean() - retained.mean()) / math.sqrt(sum(se_squared))
        dof = sum(se_squared) ** 2 / (
            se_squared[0] ** 2 / (len(churned) - 1)
            + se_squared[1] ** 2 / (len(retained) - 1)
        )
        p_value = integrate_student_t_tails(statistic, dof)
        expected = [
            len(churned),
            len(retained),
            churned.mean(),
            retained.mean(),
            statistic,
            dof,
            p_value,
        ]
        assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_chi_square_tests(spark, odd_tables):
    pdf = load_labelled_rows(odd_tables)
    results = churn.churn_chi_square_tests(spark, odd_tables).collect()
    assert len(results) == 4
    for feature, count, dof, statistic, p_value in results:
        observed = pd.crosstab(pdf[feature], pdf["churn"]).to_numpy()
        expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        residuals = np.maximum(
            abs(observed - expected) - (0.5 if len(observed) == 2 else 0), 0
        )
        assert (count, dof, statistic) == pytest.approx(
            (observed.sum(), len(observed) - 1, (residuals**2 / expected).sum())
        )
        assert p_value == pytest.approx(
            chi_square_survival(statistic, dof), rel=1e-9, abs=0
        )
    assert max(result[2] for result in results) > 2


def test_degenerate_features_return_null_or_trivial_statistics(table):
    schema = "flat double, lone double, unseen double, label int"
    df = table(
        schema,
        (1.0, 1.0, None, 0),
        (1.0, 2.0, None, 0),
        (1.0, 5.0, None, 1),
        (1.0, None, None, 1),
    )
    assert_same_rows(
        significance.welch_tests(df, ["flat", "lone", "unseen"], "label"),
        [
            ("flat", 2, 2, 1.0, 1.0, None, None, None),
            ("lone", 1, 2, 5.0, 1.5, None, None, None),
            ("unseen", 0, 0, None, None, None, None, None),
        ],
    )
    assert_same_rows(
        significance.chi_square_tests(
            df.where("label = 0"), ["flat", "lone", "unseen"], "label"
        ),
        [
            ("flat", 2, 0, 0.0, 1.0),
            ("lone", 2, 0, 0.0, 1.0),
            ("unseen", 0, None, None, None),
        ],
    )


def test_drift_matches_ks_statistic_and_total_variation_distance(spark, odd_tables):
    new_pdf = pd.read_parquet(f"{odd_tables}/new_subscribers.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    expected = []
    for feature in new_pdf.columns[1:]:
        samples = load_labelled_rows(odd_tables)[feature], new_pdf[feature]
        freqs = [sample.value_counts(normalize=True) for sample in samples]
        diffs = freqs[0].sub(freqs[1], fill_value=0)
        null_pcts = [float(100 * sample.isna().mean()) for sample in samples]
        if feature in NUMERIC_ATTRIBUTES:
            expected.append(
                (
                    feature,
                    "numeric",
                    *null_pcts,
                    float(diffs.sort_index().cumsum().abs().max()),
                    None,
                )
            )
        else:
            unseen_count = int((~samples[1].dropna().isin(samples[0])).sum())
            expected.append(
                (
                    feature,
                    "categorical",
                    *null_pcts,
                    float(diffs.abs().sum() / 2),
                    unseen_count,
                )
            )
    assert_same_rows(churn.churn_input_drift(spark, odd_tables), expected)


def test_drift_is_null_for_empty_input(spark, empty_tables):
    expected = [("numeric", None, None, None, None)] * 5 + [
        ("categorical", None, None, None, 0)
    ] * 3
    assert_same_rows(
        churn.churn_input_drift(spark, empty_tables).drop("feature"), expected
    )


def test_odds_ratios_match_reference_solver(spark, odd_tables):
    pdf = load_labelled_rows(odd_tables)
    terms = {"intercept": 1.0}
    for name in NUMERIC_ATTRIBUTES:
        imputed = pdf[name].fillna(pdf[name].median())
        terms[name] = (imputed - imputed.mean()) / imputed.std(ddof=0)
    for name in ("gender", "contract", "payment_method"):
        non_reference_levels = set(pdf[name].dropna()) - {pdf[name].mode().min()}
        terms |= {
            f"{name}={value}": (pdf[name] == value).astype(float)
            for value in non_reference_levels
        }

    actual = dict(churn.churn_logistic_odds(spark, odd_tables).collect())
    assert actual == pytest.approx(
        fit_reference_odds_ratios(terms, pdf["churn"]), rel=1e-7
    )


def test_study_saves_model_that_scores_new_files(
    spark, odd_tables, tmp_path, monkeypatch
):
    subscribers_df, new_subscribers_df = (
        read_table(spark, odd_tables, name)
        for name in ("subscribers", "new_subscribers")
    )
    monkeypatch.setattr(churn, "scratch_folder", lambda *_: str(tmp_path))
    metrics = churn.churn_study(spark, odd_tables).first().asDict()

    (metrics_json,) = (
        line
        for path in tmp_path.glob("metrics/*.json")
        for line in path.read_text().splitlines()
    )
    assert json.loads(metrics_json) == metrics
    assert metrics["customers"] == subscribers_df.count() and metrics["roc_auc"] > 0.6
    contract_result = (
        churn.churn_chi_square_tests(spark, odd_tables)
        .where("feature = 'contract'")
        .first()
    )
    assert metrics["chi2_pvalue"] == pytest.approx(contract_result["p_value"], abs=0)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/segment_rates"),
        churn.churn_segment_rates(spark, odd_tables),
    )
    assert spark.read.parquet(f"{tmp_path}/charge_boxes").count() == 2

    scores_df = study.run_churn_scoring(
        spark, write_scratch_csv(new_subscribers_df), f"{tmp_path}/model", str(tmp_path)
    )
    assert (
        scores_df.where(F.col("probability").between(0, 1)).count()
        == new_subscribers_df.count()
    )


@pytest.mark.parametrize(
    "query", [churn.churn_score_saved_model, churn.stream_churn_scoring]
)
def test_model_persistence_and_streaming_preserve_scores(query, spark, odd_tables):
    scores = query(spark, odd_tables).collect()
    customer_ids = pd.read_parquet(f"{odd_tables}/new_subscribers.parquet")[
        "customer_id"
    ]
    assert sorted(row["customer_id"] for row in scores) == sorted(customer_ids)
    assert all(
        0 <= score_a <= 1 and math.isclose(score_a, score_b, abs_tol=1e-9)
        for _, score_a, score_b in scores
    )
