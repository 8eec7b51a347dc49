"""Replay a stored table as input files for a job, in one or more batches. Rows are not modified."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftline.sources import filesystem
from siftline.sources.csv_files import WRITE_OPTIONS, write_csv
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import measure_table, get_max_rows_per_file, scratch_folder

DELIVERIES = 3


def write_scratch_csv(df: DataFrame) -> str:
    """Write ``df`` to a scratch folder as CSV files with headers, each sized for one task, and return the path."""
    path = f"{scratch_folder(df.sparkSession, 'files')}/csv"
    write_csv(
        repartition_to_parallelism(df), path, get_max_rows_per_file(measure_table(df))
    )
    return path


def replay(
    df: DataFrame,
    start_query: Callable[[str, str], StreamingQuery],
    file_format: str = "csv",
    delivery: Column | None = None,
) -> str:
    """Run a streaming job over all rows of ``df`` and return the job's output folder.

    Rows are staged, then moved to the source folder one delivery (a batch of files) at a time. After each,
    ``start_query(source, output)`` processes all available input, so every delivery after the first also restarts
    the query. ``delivery`` assigns each row a delivery number; by default rows are distributed evenly by hash.
    """
    spark = df.sparkSession
    work_dir = scratch_folder(spark, "replay")
    source_dir = scratch_folder(spark, "arrivals")
    delivery_expr = (
        F.pmod(F.xxhash64(*df.columns), F.lit(DELIVERIES))
        if delivery is None
        else delivery
    )
    writer = (
        repartition_to_parallelism(df)
        .withColumn("delivery", delivery_expr)
        .write.partitionBy("delivery")
        .format(file_format)
    )
    if file_format == "csv":
        writer = writer.options(
            **WRITE_OPTIONS, maxRecordsPerFile=get_max_rows_per_file(measure_table(df))
        )
    writer.save(f"{work_dir}/waiting")

    staged_paths = {
        int(path.rpartition("=")[2]): path
        for path in filesystem.glob_paths(spark, f"{work_dir}/waiting/delivery=*")
    }
    for delivery_number in sorted(staged_paths):
        filesystem.move(
            spark, staged_paths[delivery_number], f"{source_dir}/{delivery_number}"
        )
        start_query(source_dir, f"{work_dir}/output").awaitTermination()
    return f"{work_dir}/output"


def assign_delivery_by_date(
    df: DataFrame, date: Column, num_deliveries: int = DELIVERIES
) -> Column:
    """Assign delivery numbers by date quantile, giving roughly equal batches. Null dates go in the first batch.

    Outlier dates barely affect the boundaries. Exact percentiles keep one count per distinct day, so memory is bounded.
    """
    epoch_day = F.unix_date(date)
    upper_bounds = df.agg(
        F.percentile(
            epoch_day, [i / num_deliveries for i in range(1, num_deliveries + 1)]
        )
    ).first()[0]
    return sum(
        (F.when(epoch_day > bound, 1).otherwise(0) for bound in upper_bounds or []),
        F.lit(1),
    )
