"""Strict string parsers that return null for malformed input instead of raising.

Spark's casts are too lenient for data validation: they accept ``2d`` as a number and ``2025``
as a date. Each cast here is therefore guarded by a regex, which also avoids the cost of Spark throwing and
catching an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName, as_column
from siftline.functions.numeric import finite_or_null

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_DECIMAL = rf" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT} *+"
_ZERO = rf"\A *+[+-]?[0.]++{_EXPONENT} *+\z"
_INTEGER = r" *+[+-]?[0-9]++ *+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double. A sign, an exponent and surrounding spaces are allowed."""
    return finite_or_null(_cast_matching(text, _DECIMAL, "double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits as a 64-bit integer. A sign and surrounding spaces are allowed."""
    return _cast_matching(text, _INTEGER, "bigint")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string consisting only of 1 to 18 digits as a non-negative integer."""
    return _cast_matching(text, "[0-9]{1,18}", "bigint")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued decimal string, such as ``41``, ``41.0`` or ``4.1e1``, as a 64-bit integer."""
    text = as_column(text)
    # The double is only used as a range check, so that extreme exponents never reach the decimal cast.
    magnitude = F.abs(_cast_matching(text, _DECIMAL, "double"))
    decimal = text.try_cast("decimal(38,19)")
    from_decimal = F.when(
        magnitude.between(1, 1e19), F.when(decimal % 1 == 0, decimal.try_cast("bigint"))
    )
    return F.coalesce(
        parse_integer(text), from_decimal.when((magnitude == 0) & text.rlike(_ZERO), 0)
    )


def parse_boolean(text: ColumnOrName) -> Column:
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*TRUE_VALUES), True).when(
        lowercased.isin(*FALSE_VALUES), False
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Invalid calendar dates become null."""
    return _cast_matching(text, _DATE, "date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-ddTHH:mm:ss`` format. Invalid timestamps become null."""
    return _cast_matching(text, _TIME, "timestamp_ntz")


def parse_hour_start(text: ColumnOrName) -> Column:
    """Return ``parse_timestamp(text)`` truncated to the hour.

    The string is truncated before casting because ``date_trunc`` converts through the session time zone and
    shifts hours that fall in a daylight saving gap.
    """
    return F.concat(
        F.substring(_match_or_null(text, _TIME), 1, 13), F.lit(":00:00")
    ).try_cast("timestamp_ntz")


def _match_or_null(text: ColumnOrName, pattern: str) -> Column:
    return F.when(F.rlike(text, F.lit(rf"\A{pattern}\z")), as_column(text))


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return _match_or_null(text, pattern).try_cast(data_type)
