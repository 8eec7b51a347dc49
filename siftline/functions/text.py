"""String cleaning and formatting. Whitespace means any Unicode whitespace, including non-breaking spaces."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName, as_column

UNKNOWN = "Unknown"

# Missing-value markers written by spreadsheets and DataFrame libraries.
NA_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

_BLANK_PATTERN = r"(?U)\A\s*+\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return F.rlike(text, F.lit(_BLANK_PATTERN))


def blank_to_null(text: ColumnOrName) -> Column:
    return F.when(~is_blank(text), as_column(text))


def na_values_to_null(
    text: ColumnOrName, na_values: Sequence[str] = NA_VALUES
) -> Column:
    """Replace values that exactly match one of ``na_values`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*na_values), text)


def null_to_unknown(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def strip_and_lower(text: ColumnOrName) -> Column:
    return F.lower(F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""))


def format_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, or return ``Unknown`` if it is null."""
    return null_to_unknown(as_column(date).cast("string"))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as an integer percentage, rounding half to even: 0.125 becomes ``12%``."""
    return F.concat(
        F.rint(as_column(fraction) * 100).cast("bigint").cast("string"), F.lit("%")
    )


def format_signed_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage with a sign and one decimal place: -11.84 becomes ``-11.8%``."""
    return F.format_string("%+.1f%%", F.bround(percentage, 1))
