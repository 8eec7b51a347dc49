"""DuckDB reference SQL for the three order cleaning pipelines, as CTEs for use in other queries."""

from siftline.queries.macros_sql import date, number, strip_whitespace


def clamp(value: str, lower: str, upper: str) -> str:
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def lower_fence(value: str) -> str:
    return f"quantile_cont({value}, 0.25) - 1.5 * (quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25))"


def upper_fence(value: str) -> str:
    return f"quantile_cont({value}, 0.75) + 1.5 * (quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25))"


def round_to_cents(amount: str) -> str:
    return f"round_even(({amount}) * 100, 0) / 100"


def filled(value: str, run: str = "") -> str:
    """Return SQL that imputes nulls with the category median (per ``run``, if given), unless the category is null."""
    median = f"median({value}) OVER (PARTITION BY {run + ', ' if run else ''}category)"
    return f"coalesce({value}, CASE WHEN category IS NOT NULL THEN {median} END)"


def _clamp_to_global_fences(value: str) -> str:
    return clamp(
        value,
        f"(SELECT {lower_fence(value)} FROM imputed)",
        f"(SELECT {upper_fence(value)} FROM imputed)",
    )


CLEANING_CTES = f"""
order_text AS (SELECT nullif(COLUMNS(*), '') FROM raw_orders),
parsed AS (
    SELECT order_id, order_date AS date_text, {date("order_date")} AS order_date, region, category,
           {number("quantity")} AS quantity, {number("unit_price")} AS unit_price, {number("discount")} AS discount
    FROM order_text),
screened AS (
    SELECT * REPLACE (CASE WHEN unit_price > 0 THEN unit_price END AS unit_price, coalesce(discount, 0) AS discount)
    FROM parsed),

report_rows AS (
    SELECT *, quantity * unit_price * (1 - discount) AS sales_amount
    FROM (SELECT * REPLACE (coalesce(region, 'Unknown') AS region, {filled("unit_price")} AS unit_price)
          FROM screened)),

labelled AS (
    SELECT order_id, order_date, coalesce(region, 'Unknown') AS region, coalesce(category, 'Unknown') AS category,
           CASE WHEN quantity > 0 THEN quantity END AS quantity, unit_price, {clamp("discount", "0", "1")} AS discount
    FROM screened),
filled_once AS (SELECT * REPLACE ({filled("unit_price")} AS unit_price) FROM labelled),
filled_twice AS (SELECT * REPLACE (coalesce(unit_price, median(unit_price) OVER ()) AS unit_price) FROM filled_once),
monitor_rows AS (
    SELECT *, quantity * unit_price * (1 - discount) AS sales_amount
    FROM filled_twice WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),

imputed AS (SELECT * REPLACE ({filled("quantity")} AS quantity, {filled("unit_price")} AS unit_price) FROM screened),
clamped AS (
    SELECT *, {_clamp_to_global_fences("quantity")} AS quantity_after,
           {_clamp_to_global_fences("unit_price")} AS unit_price_after
    FROM imputed),
full_rows AS (
    SELECT order_id, order_date, coalesce(order_date::VARCHAR, 'Unknown') AS order_date_display,
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           CASE WHEN {strip_whitespace("region")} <> '' THEN region ELSE 'Unknown' END AS region, category,
           round_even(quantity_after, 0)::BIGINT AS quantity, unit_price_after AS unit_price, discount,
           {round_to_cents("round_even(quantity_after, 0) * unit_price_after * (1 - discount)")} AS sales_amount
    FROM clamped)"""
