"""DuckDB SQL equivalents of the product queries."""

from siftline.queries.macros_sql import (
    error_code,
    json_integer,
    json_number,
    json_string,
    strip_whitespace,
)

_OUTCOME_CTES = """
attempted AS (SELECT item_id, replies, unnest([1, 2, 3]) AS attempt FROM product_calls),
answered AS (
    SELECT item_id, attempt, replies[attempt].body AS body,
           CASE WHEN replies[attempt] IS NULL OR replies[attempt].wait_ms > 300 THEN 'timeout'
                ELSE replies[attempt].fault END AS error
    FROM attempted),
outcomes AS (
    SELECT item_id, error IS NULL AS ok, attempt AS attempts, CASE WHEN error IS NULL THEN body END AS body, error
    FROM answered WHERE attempt = 3 OR error IS NULL OR error NOT IN ('timeout', 'connection')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY attempt) = 1)"""


def _extract_json_field(name: str) -> str:
    return f"json_extract(record, '$.{name}')"


def _error_label(name: str, rule: str) -> str:
    return f"'{name}:' || {error_code(_extract_json_field(name), name, rule)}"


_VALIDATION_CTES = f"""{_OUTCOME_CTES},
fetched AS (SELECT item_id, body, CASE WHEN json_valid(body) THEN body END AS record FROM outcomes WHERE ok),
typed AS (
    SELECT *, {json_integer(_extract_json_field("id"))} AS id, {json_string(_extract_json_field("name"))} AS name,
           lower({strip_whitespace(json_string(_extract_json_field("category")))}) AS category, {json_number(_extract_json_field("price"))} AS price
    FROM fetched),
checked AS (
    SELECT *, CASE WHEN json_type(record) = 'OBJECT'
                   THEN list_filter([{_error_label("id", "id > 0")}, {_error_label("name", "name <> ''")},
                                     {_error_label("category", "category <> ''")}, {_error_label("price", "price > 0")}],
                                    lambda entry: entry IS NOT NULL)
                   ELSE ['record:type'] END AS errors
    FROM typed)"""

FETCH_OUTCOMES = f"WITH {_OUTCOME_CTES} SELECT * FROM outcomes"

FETCH_COUNTS = f"""
WITH {_OUTCOME_CTES}
SELECT count(*) AS requests, count(*) FILTER (ok) AS successes, count(*) FILTER (NOT ok) AS failures,
       count(*) FILTER (ok AND attempts > 1) AS retried_successes,
       count(*) FILTER (attempts = 3 AND error IN ('timeout', 'connection')) AS exhausted,
       coalesce(sum(attempts), 0)::BIGINT AS calls
FROM outcomes
"""

FAILURES_BY_ERROR = f"""
WITH {_OUTCOME_CTES}
SELECT error, count(*) AS failures, sum(attempts)::BIGINT AS calls, error IN ('timeout', 'connection') AS retryable
FROM outcomes WHERE NOT ok GROUP BY error
"""

VALID_PRODUCTS = f"WITH {_VALIDATION_CTES} SELECT item_id, id, name, category, price FROM checked WHERE len(errors) = 0"

REJECTED_PRODUCTS = f"WITH {_VALIDATION_CTES} SELECT item_id, body, errors FROM checked WHERE len(errors) > 0"

LOAD_COUNTS = f"""
WITH {_VALIDATION_CTES}
SELECT count(*) AS total, count(*) FILTER (len(errors) = 0) AS valid, count(*) FILTER (len(errors) > 0) AS invalid,
       count(*) FILTER (len(errors) = 0) AS rows_saved, (SELECT count(*) FROM outcomes WHERE NOT ok) AS failed
FROM checked
"""
