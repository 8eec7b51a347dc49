"""UTF-8 CSV files with headers. Quotes are escaped by doubling, whitespace is preserved and a BOM is allowed."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siftline.errors import InputError
from siftline.functions.text import na_values_to_null
from siftline.operators.guards import require_columns
from siftline.sources import filesystem
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import get_max_rows_per_file

# Quoted fields may contain line breaks, which makes files unsplittable (one task per file). If the input has no
# multiline fields, set this to false in the session so that Spark can split large files.
MULTILINE_SETTING = "spark.siftline.csvMultiline"
# Maximum number of extra columns before or between the required ones in a stream. Batch reads widen as needed.
SPARE_COLUMNS_SETTING = "spark.siftline.csvSpareColumns"
DEFAULT_SPARE_COLUMNS = 16
FILE_ERROR_COLUMN = "_unfit_file"
_SPARE_COLUMNS_HINT = (
    f" (unless they lie further right than {SPARE_COLUMNS_SETTING} reaches)"
)

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, the parser defaults this to NUL and strips NUL characters from the data.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    # Fail on a header mismatch between files instead of reading columns by position.
    "enforceSchema": False,
    # A sentinel of two Unicode noncharacters, so an unquoted empty field is null and a quoted one is an empty string.
    "nullValue": "\ufdd0\ufdd1",
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing_words: Sequence[str] = (),
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files that share one header. Fails if ``path`` does not exist.

    Columns in ``schema`` are required, matched by name and parsed as their declared types; unparseable values
    become null. All other columns are strings, unless ``infer_types`` enables schema inference, which costs an
    extra pass. In string columns, values in ``missing_words`` become null.
    """
    filesystem.require_input(spark, path)
    options = {**_READ_OPTIONS, "multiLine": spark.conf.get(MULTILINE_SETTING, "true")}
    df = spark.read.options(**options, inferSchema=infer_types).csv(path)
    if schema is not None:
        declared_fields = {
            field.name: field
            for field in (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        }
        require_columns(df, declared_fields)
        read_schema = StructType(
            [declared_fields.get(field.name, field) for field in df.schema]
        )
        if read_schema != df.schema:
            df = spark.read.options(**options).schema(read_schema).csv(path)
    if missing_words:
        string_columns = [
            name for name, data_type in df.dtypes if data_type == "string"
        ]
        df = df.withColumns(
            {name: na_values_to_null(name, missing_words) for name in string_columns}
        )
    return df


def scan_csv[Result](
    spark: SparkSession, path: str, schema: str, action: Callable[[DataFrame], Result]
) -> Result:
    """Run ``action`` on the ``schema`` columns, matched by name in every file. ``action`` must evaluate eagerly.

    The fast path assumes a shared header and reads entirely in the JVM. On a header mismatch, ``action`` is retried
    with per-file headers and receives only the ``schema`` columns. Fails if the path does not exist or any file is
    missing a column. Input made of a few large files is repartitioned across all cores after parsing.
    """
    try:
        shared_header_df = read_csv(spark, path, schema)
    except InputError:
        # With multiple files, use the slower per-file read to identify the invalid one.
        if len(read_csv(spark, path).inputFiles()) > 1:
            _read_mixed_headers(spark, path, schema)
        raise
    try:
        return action(repartition_to_parallelism(shared_header_df))
    except (Py4JJavaError, PySparkException) as exc:
        if "CSV header" not in str(exc):
            raise
    return action(repartition_to_parallelism(_read_mixed_headers(spark, path, schema)))


def _read_mixed_headers(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read with per-file headers, widening the scan as needed. Fails with the file name if a column is missing."""
    width_factor = 1
    while True:
        df = read_with_per_file_headers(spark, spark.read, path, schema, width_factor)
        error_row = df.where(F.isnotnull(FILE_ERROR_COLUMN)).first()
        if error_row is None:
            return df.drop(FILE_ERROR_COLUMN)
        if not error_row[FILE_ERROR_COLUMN].endswith(_SPARE_COLUMNS_HINT):
            raise InputError(error_row[FILE_ERROR_COLUMN])
        width_factor *= 4


def read_with_per_file_headers(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    width_factor: int = 1,
) -> DataFrame:
    """Read the ``schema`` columns, in batch or streaming mode, from files whose headers may differ.

    A file with missing columns yields a single row with the error in ``FILE_ERROR_COLUMN``. Spark parses by position
    and emits each file's header first; Python only selects whole Arrow columns using that header. The scan width is
    the number of required plus spare columns, times ``width_factor``. If a header fills that width and still lacks a
    required column, the error notes that the column may be beyond the limit.
    """
    fields = StructType.fromDDL(schema)
    required_columns = fields.names
    output_columns = [*fields.names, FILE_ERROR_COLUMN]
    width = width_factor * (
        len(required_columns)
        + int(spark.conf.get(SPARE_COLUMNS_SETTING, str(DEFAULT_SPARE_COLUMNS)))
    )

    def select_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, header, missing = None, [], []
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
            ):
                rows = batch[start:end]
                if rows["file"][0].as_py() != current_file:
                    *header, current_file = (
                        column[0].as_py() for column in rows.columns
                    )
                    header[0] = (
                        (header[0] or "")
                        .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
                        .strip('"')
                    )
                    rows, missing = rows[1:], sorted(
                        set(required_columns) - set(header)
                    )
                    if missing:
                        hint = "" if header[-1] is None else _SPARE_COLUMNS_HINT
                        error_array = pa.array(
                            [
                                f"Missing columns in {current_file}: {', '.join(missing)}{hint}"
                            ]
                        )
                        yield pa.record_batch(
                            [pa.nulls(1, pa.string())] * len(required_columns)
                            + [error_array],
                            output_columns,
                        )
                if not missing:
                    selected_arrays = [
                        rows.column(header.index(name)) for name in required_columns
                    ]
                    yield pa.record_batch(
                        [*selected_arrays, pa.nulls(len(rows), pa.string())],
                        output_columns,
                    )

    positional_reader = reader.options(**{**_READ_OPTIONS, "header": False})
    raw_df = positional_reader.schema(
        ", ".join(f"cell_{index} string" for index in range(width))
    ).csv(path)
    selected_df = raw_df.withColumn("file", F.col("_metadata.file_path")).mapInArrow(
        select_columns, ", ".join(f"`{name}` string" for name in output_columns)
    )
    return selected_df.withColumns(
        {
            field.name: F.col(f"`{field.name}`").try_cast(field.dataType)
            for field in fields
        }
    )


def write_csv(frame: DataFrame, path: str, file_rows: int | None = None) -> DataFrame:
    """Overwrite ``path`` with CSV files and return a DataFrame that reads them back.

    Each file is read by a single task, so files are capped at ``file_rows`` rows, by default sized for one task.
    """
    filesystem.require_safe_overwrite(frame.sparkSession, path)
    options = {
        **WRITE_OPTIONS,
        "maxRecordsPerFile": file_rows or get_max_rows_per_file(frame),
    }
    frame.write.mode("overwrite").options(**options).csv(path)
    return (
        frame.sparkSession.read.options(**_READ_OPTIONS).schema(frame.schema).csv(path)
    )
