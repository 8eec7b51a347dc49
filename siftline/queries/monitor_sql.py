"""DuckDB SQL equivalents of the sales monitor queries."""

from siftline.queries.cleaning_sql import CLEANING_CTES
from siftline.queries.macros_sql import ANOMALY_DIRECTION, percent_change, z_score

_DAILY_CTES = f"""{CLEANING_CTES},
aged AS (SELECT *, max(order_date) OVER () - order_date AS age FROM monitor_rows),
daily AS (SELECT order_date, sum(sales_amount) AS sales FROM monitor_rows GROUP BY order_date),
scored AS (SELECT *, {z_score("sales")} AS z_score FROM daily)"""

_STATUS_EXPR = """
CASE WHEN change_pct <= -20 OR anomaly_days >= 3 THEN 'danger'
     WHEN change_pct < 0 OR anomaly_days > 0 THEN 'warning' ELSE 'normal' END AS status"""


def _period_comparison(days: int, sales_col: str = "sales_amount") -> str:
    return f"""
    coalesce(sum({sales_col}) FILTER (age < {days}), 0) AS current_sales,
    coalesce(sum({sales_col}) FILTER (age >= {days} AND age < 2 * {days}), 0) AS previous_sales,
    {percent_change("current_sales", "previous_sales")} AS change_pct"""


def _change_with_movers(days: int) -> str:
    movers = f"(SELECT category, {_period_comparison(days)} FROM aged GROUP BY category) WHERE change_pct IS NOT NULL"
    return f"""
    SELECT {days} AS period_days, *,
           (SELECT category FROM {movers} ORDER BY change_pct DESC, current_sales DESC, 1 LIMIT 1) AS best_category,
           (SELECT max(change_pct) FROM {movers}) AS best_change_pct,
           (SELECT category FROM {movers} ORDER BY change_pct, current_sales DESC, 1 LIMIT 1) AS worst_category,
           (SELECT min(change_pct) FROM {movers}) AS worst_change_pct
    FROM (SELECT {_period_comparison(days)} FROM aged)"""


STRICTLY_CLEANED_ORDERS = (
    f"WITH {CLEANING_CTES} SELECT * FROM monitor_rows ORDER BY order_date"
)

MONITOR_SUMMARY = f"""
WITH {_DAILY_CTES}
SELECT *, {_STATUS_EXPR}
FROM (SELECT count(*) AS orders, sum(sales_amount) AS total_sales, avg(sales_amount) AS average_order,
             max(order_date) - 29 AS current_start, max(order_date) AS current_end,
             max(order_date) - 59 AS previous_start, max(order_date) - 30 AS previous_end, {_period_comparison(30)},
             (SELECT count(*) FROM scored WHERE abs(z_score) >= 2) AS anomaly_days
      FROM aged)
WHERE orders > 0
"""

DAILY_TREND = f"""
WITH {_DAILY_CTES}
SELECT *, {ANOMALY_DIRECTION} AS direction, percent_rank() OVER (ORDER BY order_date) AS x_scaled,
       coalesce((sales - min(sales) OVER ()) / nullif(max(sales) OVER () - min(sales) OVER (), 0), 0) AS y_scaled
FROM scored
"""

CHANGES_BY_DIMENSION = f"""
WITH {_DAILY_CTES},
changes AS (
    SELECT 'category' AS dimension, category AS label, {_period_comparison(30)} FROM aged WHERE age < 60 GROUP BY category
    UNION ALL SELECT 'region', region, {_period_comparison(30)} FROM aged WHERE age < 60 GROUP BY region)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY current_sales DESC, label))::INT AS place FROM changes
"""

CHANGES_BY_PERIOD_LENGTH = (
    f"WITH {_DAILY_CTES} {' UNION ALL '.join(map(_change_with_movers, [7, 30, 90]))}"
)

DISCOUNT_EFFECT = f"""
WITH {CLEANING_CTES}
SELECT *, (row_number() OVER (ORDER BY average_sales DESC, discount_group))::INT AS place
FROM (SELECT round_even(discount * 100, 0)::INT || '%' AS discount_group, count(order_id) AS orders,
             avg(sales_amount) AS average_sales, sum(sales_amount) AS total_sales
      FROM monitor_rows GROUP BY discount_group)
"""

BRIEFING_METRICS = f"""
WITH {_DAILY_CTES},
figures AS ({_change_with_movers(30)}),
candidates(position, kind, subject, figure) AS (
    SELECT 1, CASE WHEN change_pct >= 0 THEN 'rise' WHEN change_pct < 0 THEN 'fall' ELSE 'no_baseline' END,
           NULL, change_pct FROM figures
    UNION ALL SELECT 2, 'best', best_category, best_change_pct FROM figures WHERE best_category IS NOT NULL
    UNION ALL SELECT 3, 'worst', worst_category, worst_change_pct FROM figures WHERE worst_category <> best_category
    UNION ALL SELECT 4, 'anomalies', NULL, count(*) FROM scored WHERE abs(z_score) >= 2)
SELECT (row_number() OVER (ORDER BY position))::INT AS line_no, kind, subject, figure
FROM candidates QUALIFY line_no <= 3
"""

SEGMENT_ANOMALIES = f"""
WITH {CLEANING_CTES},
daily AS (SELECT region, category, order_date, sum(sales_amount) AS sales FROM monitor_rows GROUP BY ALL),
scored AS (SELECT *, {z_score("sales", "region, category")} AS z_score FROM daily)
SELECT *, {ANOMALY_DIRECTION} AS direction FROM scored WHERE abs(z_score) >= 2
"""

ITERATIVE_ANOMALIES = f"""
WITH RECURSIVE {CLEANING_CTES},
passes AS (
    SELECT category, order_date, 0 AS round_no, sum(sales_amount) AS sales, 0::DOUBLE AS z_score, true AS goes_on
    FROM monitor_rows GROUP BY category, order_date
    UNION ALL
    SELECT *, max(abs(z_score)) OVER (PARTITION BY category) >= 3
    FROM (SELECT category, order_date, round_no + 1, sales, {z_score("sales", "category")} AS z_score
          FROM passes WHERE goes_on AND abs(passes.z_score) < 3))
SELECT * EXCLUDE (goes_on) FROM passes WHERE abs(z_score) >= 3
"""

BACKTEST = f"""
WITH {_DAILY_CTES},
seen AS (
    SELECT as_of, as_of - order_date AS age, sales, {z_score("sales", "as_of")} AS z_score
    FROM daily JOIN (SELECT order_date AS as_of FROM daily) ON order_date <= as_of)
SELECT *, {_STATUS_EXPR}
FROM (SELECT as_of, {_period_comparison(30, "sales")}, count(*) FILTER (abs(z_score) >= 2) AS anomaly_days
      FROM seen GROUP BY as_of)
"""
