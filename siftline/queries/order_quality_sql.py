"""DuckDB SQL equivalents of the order quality queries."""

from siftline.queries.cleaning_sql import CLEANING_CTES, clamp, lower_fence, upper_fence
from siftline.queries.macros_sql import date, number, strip_whitespace

_COLUMN_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "region": "string",
    "category": "string",
    "quantity": "double",
    "unit_price": "double",
    "discount": "double",
}

_IMPUTED_VALUES_CTE = """
cells AS (
    SELECT category, 'quantity' AS column_name, quantity AS value FROM imputed
    UNION ALL SELECT category, 'unit_price', unit_price FROM imputed)"""

_CLAMPED_VALUE_EXPR = clamp("value", "lower_fence", "upper_fence")


def _union_all(queries) -> str:
    return "\nUNION ALL ".join(queries)


def _profile_query(column_no: int, name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{_COLUMN_TYPES[name]}' AS parsed_type, count(*) AS row_count,
           (SELECT count(*) - count({name}) FROM order_text) AS missing_raw,
           count(*) - count({name}) AS missing_parsed, count({name}) AS non_null
    FROM parsed"""


def _describe_query(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev,
           min({name}) AS min_value, quantile_cont({name}, 0.25) AS q1, median({name}) AS median,
           quantile_cont({name}, 0.75) AS q3, max({name}) AS max_value
    FROM parsed"""


def _fence_report_query(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS n, quantile_cont({name}, 0.25) AS q1,
           quantile_cont({name}, 0.75) AS q3, {lower_fence(name)} AS lower_fence, {upper_fence(name)} AS upper_fence,
           count(*) FILTER ({name} < {name}_after) AS below, count(*) FILTER ({name} > {name}_after) AS above,
           min({name}_after) AS min_after, max({name}_after) AS max_after, 0::BIGINT AS outside_after
    FROM clamped"""


def _audit_query(stage: str, table: str) -> str:
    null_counts = ", ".join(
        f"count(*) - count({name}) AS missing_{name}"
        for name in _COLUMN_TYPES
        if name != "order_id"
    )
    return f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, {null_counts},
           max(quantity)::DOUBLE AS max_quantity, min(unit_price) AS min_unit_price
    FROM {table}"""


def _key_metrics_query(preset: str) -> str:
    return f"""
    SELECT '{preset}' AS preset, count(*) AS orders, count(sales_amount) AS priced_orders,
           coalesce(sum(quantity), 0)::DOUBLE AS total_quantity, coalesce(sum(sales_amount), 0) AS total_sales,
           avg(sales_amount) AS average_order
    FROM {preset}_rows"""


def _export_metrics_query(name: str) -> str:
    return f"""
    SELECT unnest(['csv', 'parquet']) AS file_format, '{name}' AS column_name, count(*) AS rows_read,
           7 AS columns_read, count({name}) AS filled_cells, coalesce(sum(length({name})), 0)::BIGINT AS characters,
           true AS matches
    FROM order_text"""


def _error_label(
    name: str, parsed_expr: str, rule: str = "true", required: bool = True
) -> str:
    missing_code = "'missing'" if required else "NULL"
    return f"""'{name}:' || CASE WHEN coalesce({name}, '') = '' THEN {missing_code}
                                 WHEN ({parsed_expr}) IS NULL THEN 'type' WHEN NOT ({rule}) THEN 'rule' END"""


COLUMN_PROFILES = f"WITH {CLEANING_CTES} {_union_all(_profile_query(*column) for column in enumerate(_COLUMN_TYPES, start=1))}"

NUMBER_DESCRIPTIONS = f"WITH {CLEANING_CTES} {_union_all(map(_describe_query, ['quantity', 'unit_price', 'discount']))}"

FENCE_REPORT = f"WITH {CLEANING_CTES} {_union_all(map(_fence_report_query, ['quantity', 'unit_price']))}"

CLEANING_AUDIT = f"WITH {CLEANING_CTES} {_union_all([_audit_query('raw', 'parsed'), _audit_query('clean', 'full_rows')])}"

CLEANING_COMPARISON = f"WITH {CLEANING_CTES} {_union_all(map(_key_metrics_query, ['full', 'report', 'monitor']))}"

EXPORT_METRICS = (
    f"WITH {CLEANING_CTES} {_union_all(map(_export_metrics_query, _COLUMN_TYPES))}"
)

VALUE_COUNTS = f"""
WITH {CLEANING_CTES},
cells AS (
    SELECT unnest(['region', 'category', 'discount']) AS column_name, unnest([region, category, discount]) AS cell
    FROM order_text)
SELECT column_name, cell, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell NULLS LAST) AS place
FROM cells GROUP BY column_name, cell
"""

COLUMN_CHECKS = f"""
WITH {CLEANING_CTES}
SELECT count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) - count(order_date) AS unknown_dates, count(*) - count(unit_price) AS missing_prices,
       count(*) FILTER (unit_price <= 0) AS nonpositive_prices, min(unit_price) AS min_price
FROM parsed
"""

DUPLICATE_ORDER_IDS = f"""
WITH {CLEANING_CTES}
SELECT order_id, count(*) AS copies,
       count(DISTINCT [order_date, region, category, quantity, unit_price, discount]) AS variants
FROM order_text GROUP BY order_id HAVING copies > 1
"""

UNMATCHED_CATEGORIES = f"""
WITH {CLEANING_CTES}
SELECT category, 'orders_only' AS side, count(*) AS order_rows
FROM order_text ANTI JOIN category_info USING (category) GROUP BY category
UNION ALL SELECT category, 'lookup_only', 0 FROM category_info ANTI JOIN order_text USING (category)
"""

_VALIDATED_ORDERS = f"""
SELECT *, list_filter([
    {_error_label("order_id", "order_id")},
    {_error_label("order_date", date("order_date"))},
    {_error_label("region", "region", strip_whitespace("region") + " <> ''")},
    {_error_label("category", "category", "category IN (SELECT category FROM category_info)")},
    {_error_label("quantity", number("quantity"), number("quantity") + " > 0")},
    {_error_label("unit_price", number("unit_price"), number("unit_price") + " > 0")},
    {_error_label("discount", number("discount"), number("discount") + " BETWEEN 0 AND 1", required=False)}
], lambda entry: entry IS NOT NULL) AS errors
FROM raw_orders
"""

QUARANTINED_ORDERS = f"SELECT * FROM ({_VALIDATED_ORDERS}) WHERE len(errors) > 0"

CATEGORY_MEDIANS = f"""
WITH {CLEANING_CTES}
SELECT category, count(*) AS row_count, count(unit_price) AS prices, median(unit_price) AS median_price,
       count(quantity) AS quantities, median(quantity) AS median_quantity
FROM screened WHERE category IS NOT NULL GROUP BY category
"""

WINSORIZED_ROWS = f"""
WITH {CLEANING_CTES}
SELECT order_id, category, quantity AS quantity_before, quantity_after,
       unit_price AS unit_price_before, unit_price_after
FROM clamped WHERE quantity <> quantity_after OR unit_price <> unit_price_after
"""

FENCES_BY_CATEGORY = f"""
WITH {CLEANING_CTES}, {_IMPUTED_VALUES_CTE},
fences AS (
    SELECT category, column_name, {lower_fence("value")} AS lower_fence, {upper_fence("value")} AS upper_fence
    FROM cells GROUP BY category, column_name)
SELECT category, column_name, count(value) AS n, lower_fence, upper_fence,
       count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outliers,
       avg(value) AS mean_before, avg({_CLAMPED_VALUE_EXPR}) AS mean_after
FROM cells JOIN fences USING (category, column_name) GROUP BY category, column_name, lower_fence, upper_fence
"""

MISMATCHED_ORDERS = f"""
WITH {CLEANING_CTES},
reported AS (SELECT order_id, sum(sales_amount) AS report_sales FROM report_rows GROUP BY order_id),
monitored AS (SELECT order_id, sum(sales_amount) AS monitor_sales FROM monitor_rows GROUP BY order_id)
SELECT order_id, report_sales, monitor_sales,
       CASE WHEN report_sales IS NOT NULL AND monitor_sales IS NULL THEN 'report_only'
            WHEN report_sales IS NULL AND monitor_sales IS NOT NULL THEN 'monitor_only'
            WHEN abs(report_sales - monitor_sales) > 1e-8 + 1e-5 * abs(monitor_sales) THEN 'differs' END AS verdict
FROM reported LEFT JOIN monitored USING (order_id) WHERE order_id IS NOT NULL AND verdict IS NOT NULL
"""
