"""DuckDB SQL expression builders shared across datasets."""


def number(text: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def date(text: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd string as a date, or null if invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def strip_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def percent_change(current: str, previous: str) -> str:
    return f"({current} - {previous}) / nullif({previous}, 0) * 100"


def z_score(value: str, partition_by: str = "") -> str:
    """Build SQL for the per-partition z-score using the sample standard deviation, or 0 if there is no variance."""
    window = f"OVER (PARTITION BY {partition_by})" if partition_by else "OVER ()"
    return f"coalesce(({value} - avg({value}) {window}) / nullif(stddev_samp({value}) {window}, 0), 0)"


ANOMALY_DIRECTION = (
    "CASE WHEN z_score >= 2 THEN 'spike' WHEN z_score <= -2 THEN 'drop' END"
)


def json_string(value: str) -> str:
    """Build SQL that extracts a JSON string, or null for any other JSON type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_number(value: str) -> str:
    """Build SQL that parses a JSON number or decimal string as a finite double."""
    return number(f"json_extract_string({value}, '$')")


def json_integer(value: str) -> str:
    """Build SQL that parses a JSON number or decimal string with no fractional part as a 64-bit integer."""
    decimal_expr = (
        f"TRY_CAST(trim(json_extract_string({value}, '$'), ' ') AS DECIMAL(38, 18))"
    )
    return f"CASE WHEN ({json_number(value)}) % 1 = 0 AND {decimal_expr} % 1 = 0 THEN TRY_CAST({decimal_expr} AS BIGINT) END"


def error_code(raw_expr: str, parsed_expr: str, rule: str = "true") -> str:
    """Build SQL for the error code of a JSON field's first failed check, or null if the field is valid."""
    return (
        f"CASE WHEN {raw_expr} IS NULL THEN 'missing' WHEN json_type({raw_expr}) = 'NULL' THEN 'null' "
        f"WHEN ({parsed_expr}) IS NULL THEN 'type' WHEN NOT ({rule}) THEN 'rule' END"
    )
