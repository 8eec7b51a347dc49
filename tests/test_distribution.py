"""Validate exact order statistics against NumPy."""

import numpy as np
import pytest

from siftline.operators.distribution import QUARTILES, Distribution, describe
from siftline.operators.outliers import box_stats
from siftline.workspace import TASK_ROWS_CONFIG_KEY
from tests.support import assert_same_rows

rng = np.random.default_rng(3)
GROUPS = {
    "hot": rng.lognormal(8, 2, 3000).round(),
    "crowded": 1e9 + rng.random(1500) * 1e-3,
    "around zero": rng.normal(0, 0.01, 800),
    "tiny": np.concatenate([rng.normal(0, 1e-200, 300), [0.0, 5e-324]]),
    "mostly one value": np.array([5.0] * 500 + [-1.0, 9.0]),
    "two clusters": np.concatenate([1 + rng.random(200) / 999, 1e6 + rng.random(200)]),
    "single": np.array([2.5]),
    None: np.array([1.0, 2.0, 3.0, 10.0]),
}


@pytest.fixture
def values(table):
    rows = [
        (name, float(value))
        for name, group_values in GROUPS.items()
        for value in group_values
    ]
    return table(
        "name string, amount double", *rows, ("hot", None), ("no values", None)
    )


def compute_quartiles(group_values) -> list[float]:
    return np.quantile(group_values, list(QUARTILES.values())).tolist()


def test_quantiles_are_exact_in_every_group(values, either_plan):
    actual = {
        row[0]: row[1:]
        for row in Distribution.of(values, "amount", ["name"])
        .quantiles(**QUARTILES)
        .collect()
    }
    assert actual.keys() == GROUPS.keys()
    for name, group_values in GROUPS.items():
        assert actual[name] == pytest.approx(
            (len(group_values), *compute_quartiles(group_values)), rel=1e-15, abs=0
        )


def test_quantile_of_dense_group_sorts_only_small_subset(spark, large_plans):
    dense_df = spark.range(200_000).selectExpr("1e12 + id AS amount")
    spark.conf.set(TASK_ROWS_CONFIG_KEY, 1_000)
    distribution = Distribution.of(dense_df, "amount")
    assert distribution._values_around([0.5]).count() < 1_000
    assert distribution.quantiles(median=0.5).first()["median"] == 1e12 + 99_999.5


def test_imputation_and_pooling_operate_directly_on_distribution(table):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("a", None), ("b", 9.0), ("c", None)]
    distribution = Distribution.of(
        table("name string, amount double", *rows), "amount", ["name"]
    )
    pooled = distribution.filled(distribution.medians()).pooled()
    assert_same_rows(
        pooled.quantiles(**QUARTILES), [(5, *compute_quartiles([1, 2, 1.5, 1.5, 9]))]
    )


def test_stddev_is_numerically_stable_with_large_offset(values):
    stats_by_group = {
        row["name"]: row
        for row in describe(Distribution.of(values, "amount", ["name"])).collect()
    }
    assert stats_by_group["crowded"]["stddev"] == pytest.approx(
        (GROUPS["crowded"] - 1e9).std(ddof=1), rel=1e-9
    )
    assert stats_by_group["hot"]["mean"] == pytest.approx(GROUPS["hot"].mean())
    assert stats_by_group["single"]["stddev"] is None


def test_value_on_iqr_fence_is_not_an_outlier(table):
    sizes_df = table("size bigint", *[(size,) for size in (-2, 2, 3, 4, 7)])
    assert_same_rows(box_stats(sizes_df, "size"), [(5, 2.0, 3.0, 4.0, 2, 7, 1)])
