"""Parse CSV documents stored in a string column, each with its own header.

Spark's CSV reader applies one schema to all files, and ``from_csv`` parses one record at a time. This module uses
two regexes to split documents into records and records into fields, so the schema may differ from row to row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName, as_column
from siftline.functions.text import null_to_empty

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear in the input length.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_DOCUMENT_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD_PATTERN = rf"(?:\A\ufeff)?+(?:\r?\n)*+({_DOCUMENT_FIELD_PATTERN}(?:,{_DOCUMENT_FIELD_PATTERN})*+)"
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def split_documents(df: DataFrame, content_column: str) -> DataFrame:
    """Replace ``content_column`` with arrays of ``header`` names and unparsed data ``records``.

    A byte order mark and empty lines are dropped. Null or empty content yields two empty arrays.
    """
    lines = F.array_remove(
        F.regexp_extract_all(null_to_empty(content_column), F.lit(_RECORD_PATTERN), 1),
        "",
    )
    return (
        df.withColumn("_lines", lines)
        .withColumns(
            {
                "header": F.coalesce(split_fields(F.get("_lines", 0)), F.array()),
                "records": F.slice("_lines", 2, F.size("_lines")),
            }
        )
        .drop(content_column, "_lines")
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    record = as_column(record)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def missing_columns(columns: Sequence[str]) -> Column:
    """Return a sorted array of the ``columns`` missing from a split document's header."""
    return F.array_except(F.lit(sorted(columns)), "header")


def select_by_header(
    documents_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode split documents into one row per record, selecting ``passthrough_columns`` and then ``columns``.

    ``columns`` are matched by exact header name. Fields missing from the header or from a short record become
    empty strings. With ``keep_empty``, a document without records yields one row of empty fields.
    """
    positions = {
        f"_position_{name}": (F.array_position("header", name) - 1).cast("int")
        for name in columns
    }
    explode = F.explode_outer if keep_empty else F.explode
    records_df = documents_df.withColumns(positions).select(
        *passthrough_columns,
        *positions,
        explode(F.transform("records", lambda record: split_fields(record))).alias(
            "_fields"
        ),
    )
    return records_df.select(
        *passthrough_columns,
        *(
            null_to_empty(F.get("_fields", F.col(f"_position_{name}"))).alias(name)
            for name in columns
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
