"""Fail-fast input validation with descriptive error messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.errors import InputError

_MAX_ERROR_EXAMPLES = 5


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` if ``df`` lacks any of ``columns``, listing the missing ones in sorted order."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InputError(f"Missing columns: {', '.join(missing)}")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``InputError`` on duplicate keys, which would cause fan-out in a many-to-one join."""
    duplicates = (
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .orderBy(*keys)
        .take(_MAX_ERROR_EXAMPLES)
    )
    if duplicates:
        examples = "; ".join(
            ", ".join(repr(row[key]) for key in keys) for row in duplicates
        )
        raise InputError(f"Repeated {', '.join(keys)}: {examples}")
