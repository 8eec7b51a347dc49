"""DuckDB reference SQL for the churn queries that need neither a model nor a p-value."""

from siftline.queries.macros_sql import finite_or_null

_NUMERIC_FEATURES = (
    "senior",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_services",
)
_CATEGORICAL_FEATURES = ("gender", "contract", "payment_method")

_LABELLED_CTES = f"""
labelled AS (SELECT * FROM subscribers WHERE churn IN (0, 1)),
numbers AS (
    SELECT churn, unnest({list(_NUMERIC_FEATURES)}) AS feature,
           unnest([{", ".join(finite_or_null(name + "::DOUBLE") for name in _NUMERIC_FEATURES)}]) AS value
    FROM labelled),
texts AS (SELECT unnest({list(_CATEGORICAL_FEATURES)}) AS feature, unnest([{", ".join(_CATEGORICAL_FEATURES)}]) AS value FROM labelled)"""

_STATISTICS_CTES = f"""{_LABELLED_CTES},
filled AS (SELECT *, median(value) OVER (PARTITION BY feature) AS fill_number FROM numbers),
counted AS (SELECT feature, value, count(*) AS n FROM texts GROUP BY feature, value),
statistics AS (
    SELECT feature, 'numeric' AS kind, count(churn) - count(value) AS missing, fill_number,
           avg(coalesce(value, fill_number)) AS center,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, fill_number)) END AS scale,
           NULL::VARCHAR AS fill_text, NULL::VARCHAR[] AS categories
    FROM (SELECT unnest({list(_NUMERIC_FEATURES)}) AS feature) LEFT JOIN filled USING (feature) GROUP BY feature, fill_number
    UNION ALL
    SELECT feature, 'categorical', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT, NULL, NULL, NULL,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL),
           list(value ORDER BY value) FILTER (value IS NOT NULL)
    FROM (SELECT unnest({list(_CATEGORICAL_FEATURES)}) AS feature) LEFT JOIN counted USING (feature) GROUP BY feature)"""

_RATE_AGGREGATES = f"""
    count(*) AS customers, avg(churn) FILTER (churn IN (0, 1)) AS churn_rate,
    avg({finite_or_null("monthly_charges")}) AS avg_monthly_charges"""


def _feature_statistic(statistic: str, name: str) -> str:
    return f"(SELECT {statistic} FROM statistics WHERE feature = '{name}')"


def _scale_feature(name: str) -> str:
    imputed_value = f"coalesce({finite_or_null(name + '::DOUBLE')}, {_feature_statistic('fill_number', name)})"
    return f"({imputed_value} - {_feature_statistic('center', name)}) / {_feature_statistic('scale', name)} AS {name}"


def _one_hot_encode(name: str) -> str:
    indicators = f"list_transform(categories, lambda category: (category = coalesce(n.{name}, fill_text))::INT)"
    return f"{_feature_statistic(indicators, name)} AS {name}"


SEGMENT_RATES = f"""
WITH segments AS (
    SELECT 'total' AS dimension, 'all' AS segment, {_RATE_AGGREGATES} FROM subscribers
    UNION ALL SELECT 'contract', contract, {_RATE_AGGREGATES} FROM subscribers GROUP BY contract
    UNION ALL SELECT 'gender', gender, {_RATE_AGGREGATES} FROM subscribers GROUP BY gender)
SELECT *, (row_number() OVER (PARTITION BY dimension
                              ORDER BY CASE WHEN dimension = 'contract' THEN -churn_rate END, segment))::INT AS place
FROM segments
"""

CONTRACT_CROSSTAB = f"""
WITH {_LABELLED_CTES}, known AS (SELECT * FROM labelled WHERE contract IS NOT NULL)
SELECT contract, count(*) FILTER (churn = 0) AS stayed, count(*) FILTER (churn = 1) AS churned,
       count(*) * (SELECT avg(1 - churn) FROM known) AS expected_stayed,
       count(*) * (SELECT avg(churn) FROM known) AS expected_churned
FROM known GROUP BY contract
"""

CHARGE_BOX_STATS = f"""
WITH {_LABELLED_CTES},
charges AS (SELECT churn, value FROM numbers WHERE feature = 'monthly_charges' AND value IS NOT NULL),
boxes AS (
    SELECT churn, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM charges GROUP BY churn),
marked AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM charges JOIN boxes USING (churn))
SELECT churn, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM marked GROUP BY ALL
"""

FEATURE_AUCS = f"""
WITH {_LABELLED_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM numbers WHERE value IS NOT NULL)
SELECT feature, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
       (sum(midrank * churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT unnest({list(_NUMERIC_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature
"""

FEATURE_STATISTICS = f"WITH {_STATISTICS_CTES} SELECT * FROM statistics"

FEATURE_MATRIX = f"""
WITH {_STATISTICS_CTES}
SELECT customer_id, {", ".join([*map(_scale_feature, _NUMERIC_FEATURES), *map(_one_hot_encode, _CATEGORICAL_FEATURES)])} FROM new_subscribers n
"""
