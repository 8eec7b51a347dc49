"""Parquet and JSON tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftline.sources import filesystem


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(table_path(folder, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a lookup table, that is inlined in the plan and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def write_parquet(
    frame: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite ``path`` with Parquet files and return a DataFrame that reads them back.

    Rows are not shuffled by ``partition_by``, so a skewed partition is written by many tasks.
    """
    filesystem.require_safe_overwrite(frame.sparkSession, path)
    frame.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_json(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON record per row, including null fields."""
    filesystem.require_safe_overwrite(frame.sparkSession, path)
    frame.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def repartition_to_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition to the default parallelism so that expensive per-row work uses every core.

    Input that already has more than half that many partitions is returned unchanged.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )
