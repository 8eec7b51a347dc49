"""The user queries in DuckDB SQL."""

from siftline.queries.macros_sql import (
    date,
    error_code,
    json_integer,
    json_number,
    json_string,
    strip_whitespace,
)

_FIELD_ORDER = "id username email age is_active signup_date profile profile.country profile.tier profile.score".split()

_RECORD_CTES = """
envelopes AS (
    SELECT page_id, coalesce(json_valid(body), false) AS readable,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.results') AS results
    FROM user_pages),
listed AS (SELECT page_id, json_extract(results, '$[*]') AS items FROM envelopes WHERE json_type(results) = 'ARRAY'),
sent AS (SELECT page_id, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record FROM listed)"""


def _extract_json_field(path: str) -> str:
    return f"json_extract(record, '$.{path}')"


def _field_validation_query(
    path: str, typed_expr: str, rule: str = "true", parent: str = "record"
) -> str:
    code_expr = error_code(_extract_json_field(path), typed_expr, rule)
    return f"SELECT page_id, record_no, '{path}', {code_expr} FROM typed WHERE json_type({parent}) = 'OBJECT'"


_VALIDATION_CTES = f"""{_RECORD_CTES},
typed AS (
    SELECT *, {json_integer(_extract_json_field("id"))} AS id, {json_string(_extract_json_field("username"))} AS username,
           {json_string(_extract_json_field("email"))} AS email, {json_integer(_extract_json_field("age"))} AS age,
           CASE WHEN lower(record ->> '$.is_active') IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(record ->> '$.is_active') IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
           END AS is_active,
           {json_string(_extract_json_field("signup_date"))} AS signup_text, {json_string(_extract_json_field("profile.country"))} AS country,
           {json_string(_extract_json_field("profile.tier"))} AS tier, {json_number(_extract_json_field("profile.score"))} AS score,
           CASE WHEN json_type({_extract_json_field("tags")}) = 'ARRAY' THEN {_extract_json_field("tags[*]")} END AS tag_list
    FROM sent),
tagged AS (SELECT page_id, record_no, generate_subscripts(tag_list, 1) - 1 AS n, unnest(tag_list) AS tag FROM typed),
checks(page_id, record_no, field, code) AS (
    SELECT page_id, record_no, 'record', 'type' FROM typed WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION ALL {_field_validation_query("id", "id", "id > 0")}
    UNION ALL {_field_validation_query("username", "username", "username <> ''")}
    UNION ALL {_field_validation_query("email", "email", "contains(email, '@')")}
    UNION ALL {_field_validation_query("age", "age", "age BETWEEN 0 AND 120")}
    UNION ALL {_field_validation_query("is_active", "is_active")}
    UNION ALL {_field_validation_query("signup_date", "signup_text", date("signup_text") + " IS NOT NULL")}
    UNION ALL {_field_validation_query("profile", "nullif(json_type(record, '$.profile') = 'OBJECT', false)")}
    UNION ALL {_field_validation_query("profile.country", "country", "country IN ('KR', 'US', 'JP', 'DE')", _extract_json_field("profile"))}
    UNION ALL {_field_validation_query("profile.tier", "tier", "tier IN ('free', 'pro', 'enterprise')", _extract_json_field("profile"))}
    UNION ALL {_field_validation_query("profile.score", "score", "score BETWEEN 0 AND 100", _extract_json_field("profile"))}
    UNION ALL {_field_validation_query("tags", "tag_list")}
    UNION ALL SELECT page_id, record_no, 'tags.' || n, 'type' FROM tagged WHERE {json_string("tag")} IS NULL),
errors AS (SELECT * FROM checks WHERE code IS NOT NULL),
checked AS (
    SELECT *, NOT EXISTS (FROM errors e WHERE e.page_id = t.page_id AND e.record_no = t.record_no) AS is_valid
    FROM typed t)"""

RECORD_OUTCOMES = (
    f"WITH {_VALIDATION_CTES} SELECT page_id, record_no, id, is_valid FROM checked"
)

ERROR_CODES = f"WITH {_VALIDATION_CTES} SELECT * FROM errors"

REJECTED_USERS = f"""
WITH {_VALIDATION_CTES}
SELECT page_id, record_no, id,
       list(field || ':' || code ORDER BY list_position({_FIELD_ORDER}, field), length(field), field) AS errors
FROM errors JOIN typed USING (page_id, record_no) GROUP BY page_id, record_no, id
"""

VALID_USERS = f"""
WITH {_VALIDATION_CTES}
SELECT page_id, record_no, id, username, lower({strip_whitespace("email")}) AS email, age::INT AS age, is_active,
       signup_text::DATE AS signup_date, country, tier, score, json_extract_string(record, '$.tags[*]') AS tags
FROM checked WHERE is_valid
"""

PAGE_SUMMARIES = f"""
WITH {_VALIDATION_CTES}
SELECT page_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN json_type(results) = 'ARRAY' THEN 'ok'
            ELSE 'no_results' END AS state,
       count(is_valid) AS total, count(*) FILTER (is_valid) AS valid, count(*) FILTER (NOT is_valid) AS invalid
FROM envelopes LEFT JOIN checked USING (page_id) GROUP BY page_id, state
"""

VALIDATION_COUNTS = f"""
WITH {_VALIDATION_CTES}
SELECT 'valid' AS outcome, '' AS field, '' AS code, count(*) AS records FROM checked WHERE is_valid
UNION ALL SELECT 'invalid', '', '', count(*) FROM checked WHERE NOT is_valid
UNION ALL SELECT 'error', field, code, count(*) FROM errors GROUP BY field, code
"""

FIELD_TYPES = f"""
WITH {_RECORD_CTES},
objects AS (SELECT record FROM sent WHERE json_type(record) = 'OBJECT'),
members AS (
    SELECT m.key AS field, m.type FROM objects, json_each(record) m
    UNION ALL
    SELECT 'profile.' || m.key, m.type FROM objects, json_each(record, '$.profile') m
    WHERE json_type(record, '$.profile') = 'OBJECT')
SELECT field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share
FROM members GROUP BY 1, 2
"""
