"""DuckDB SQL equivalents of the sales queries."""

from siftline.queries.cleaning_sql import CLEANING_CTES, round_to_cents, filled

_TOTAL_QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS total_quantity"
_TOTAL_SALES = f"{round_to_cents('coalesce(sum(sales_amount), 0)')} AS total_sales"
_REPORT_AGGREGATES = """
    coalesce(sum(quantity), 0) AS units, coalesce(sum(sales_amount), 0) AS amount, avg(sales_amount) AS average_order,
    coalesce(sum(sales_amount::DECIMAL(38, 6)), 0) AS decimal_amount"""

FULLY_CLEANED_ORDERS = f"""
WITH {CLEANING_CTES}
SELECT full_rows.*, category_name_ko, category_group FROM full_rows LEFT JOIN category_info USING (category)
"""

CLEANING_CHECKS = f"""
WITH {CLEANING_CTES}
SELECT count(*) AS input_rows, count(*) AS saved_rows, count(*) - count(category_group) AS unmatched_rows,
       count(*) FILTER (quantity <> quantity_after OR unit_price <> unit_price_after) AS clamped_rows,
       0::BIGINT AS outliers_left
FROM clamped LEFT JOIN category_info USING (category)
"""

REGION_CATEGORY_SUMMARY = f"""
WITH {CLEANING_CTES}
SELECT *, (row_number() OVER (ORDER BY total_sales DESC, region, category))::INT AS place
FROM (SELECT region, category, count(order_id) AS order_count, {_TOTAL_QUANTITY},
             avg(unit_price) AS average_unit_price, avg(discount) AS average_discount, {_TOTAL_SALES}
      FROM full_rows WHERE category IS NOT NULL GROUP BY region, category)
"""

SALES_PIVOT = f"""
WITH {CLEANING_CTES},
sums AS (
    SELECT region, category, {_TOTAL_SALES}
    FROM full_rows WHERE category IS NOT NULL GROUP BY CUBE (region, category) HAVING count(*) > 0),
grid AS (
    SELECT region, unnest((SELECT list(category) FROM sums WHERE region IS NULL)) AS category
    FROM sums WHERE sums.category IS NULL)
SELECT coalesce(g.region, 'Total') AS region, coalesce(g.category, 'Total') AS category,
       g.region IS NULL AS region_is_total, g.category IS NULL AS category_is_total, coalesce(total_sales, 0) AS sales
FROM grid g LEFT JOIN sums s ON g.region IS NOT DISTINCT FROM s.region AND g.category IS NOT DISTINCT FROM s.category
"""

CATEGORY_GROUP_SUMMARY = f"""
WITH {CLEANING_CTES}
SELECT *, (row_number() OVER (ORDER BY total_sales DESC, category_group))::INT AS place
FROM (SELECT category_group, count(order_id) AS order_count, {_TOTAL_QUANTITY}, {_TOTAL_SALES}
      FROM full_rows JOIN category_info USING (category) GROUP BY category_group)
"""

MONTHLY_SALES = f"""
WITH {CLEANING_CTES}
SELECT order_year, order_month, region, count(*) AS order_rows, {_TOTAL_QUANTITY}, {_TOTAL_SALES}
FROM full_rows GROUP BY order_year, order_month, region
"""

LIGHTLY_CLEANED_ORDERS = f"""
WITH {CLEANING_CTES}
SELECT order_id, date_text AS order_date, region, category, quantity, unit_price, discount, sales_amount
FROM report_rows
"""

LARGEST_ORDERS = f"""
WITH {CLEANING_CTES}
SELECT (row_number() OVER (ORDER BY sales_amount DESC, order_id, region, category, quantity, unit_price, discount)
       )::INT AS place, order_id, region, category, quantity, unit_price, discount, sales_amount
FROM report_rows WHERE sales_amount IS NOT NULL QUALIFY place <= 20
"""

SALES_REPORT = f"""
WITH {CLEANING_CTES},
sections AS (
    SELECT 'total' AS section, 'all' AS label, count(*) AS orders, {_REPORT_AGGREGATES} FROM report_rows
    UNION ALL SELECT 'region', region, count(order_id), {_REPORT_AGGREGATES} FROM report_rows GROUP BY region
    UNION ALL SELECT 'category', category, count(order_id), {_REPORT_AGGREGATES}
    FROM report_rows WHERE category IS NOT NULL GROUP BY category)
SELECT section, label, (row_number() OVER (PARTITION BY section ORDER BY amount DESC, label))::INT AS place, orders,
       CASE WHEN section = 'total' THEN trunc(units) ELSE units END AS quantity,
       CASE WHEN section = 'category' THEN round(decimal_amount, 2)::DOUBLE ELSE amount END AS sales, average_order
FROM sections QUALIFY section <> 'region' OR place <= 5
"""

MONTH_END_METRICS = f"""
WITH {CLEANING_CTES},
month_ends AS (SELECT DISTINCT last_day(order_date) AS as_of FROM screened),
seen AS (
    SELECT as_of, quantity, quantity * {filled("unit_price", run="as_of")} * (1 - discount) AS sales_amount
    FROM screened JOIN month_ends ON order_date <= as_of)
SELECT as_of, count(*) AS orders, trunc(coalesce(sum(quantity), 0))::BIGINT AS total_quantity,
       coalesce(sum(sales_amount), 0) AS total_sales, avg(sales_amount) AS average_order
FROM seen GROUP BY as_of
"""
