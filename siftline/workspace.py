"""Utilities for materializing intermediate results and measuring their size.

Results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor
loss. Operators choose between small-table and large-table plans based only on measured sizes.
"""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from siftline.sources import filesystem
from siftline.sources.tables import write_parquet

# Session configs that set the thresholds between small-table and large-table plans.
TASK_ROWS_CONFIG_KEY = "spark.siftline.taskRows"
BROADCAST_BYTES_CONFIG_KEY = "spark.siftline.broadcastBytes"
DEFAULT_TASK_ROWS = 250_000
DEFAULT_BROADCAST_BYTES = 16 << 20
TASK_BYTES = 64 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="siftline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory. It exists until the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/siftline-{purpose}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table. At high row counts, this reads back faster than a checkpoint."""
    return write_parquet(frame, f"{scratch_folder(frame.sparkSession, purpose)}/table")


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to re-read, with size statistics: exact when measured, upper bounds when derived."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def task_rows(self) -> int:
        """Maximum number of rows an operator should assign to a single task."""
        return self._setting(TASK_ROWS_CONFIG_KEY, DEFAULT_TASK_ROWS)

    @property
    def tasks(self) -> int:
        """Number of tasks needed to stay within the per-task row and byte limits."""
        return max(
            1,
            math.ceil(self.rows / self.task_rows),
            math.ceil(self.size_bytes / TASK_BYTES),
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= self._setting(
            BROADCAST_BYTES_CONFIG_KEY, DEFAULT_BROADCAST_BYTES
        )

    def derive(self, frame: DataFrame) -> "Measured":
        """Reuse these size statistics for a derived DataFrame, which must be no larger than this one."""
        return replace(self, frame=frame)

    def _setting(self, name: str, default: int) -> int:
        return int(self.frame.sparkSession.conf.get(name, str(default)))


def measure_table(materialized_df: DataFrame) -> Measured:
    """Compute the row count and byte size of an already materialized table."""
    rows, size_bytes = materialized_df.agg(
        *_build_size_aggregates(materialized_df)
    ).first()
    return _coalesce_if_small(materialized_df, rows, size_bytes)


def materialize(table: DataFrame | Measured) -> Measured:
    """Checkpoint a table and measure its size in a single job."""
    if isinstance(table, Measured):
        return table
    observed_df = table.observe("size", *_build_size_aggregates(table))
    materialized_df = checkpoint(observed_df)
    # Read metrics from the completed query execution. An Observation would block on an event that a busy cluster may drop.
    size_metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    return _coalesce_if_small(
        materialized_df,
        rows=size_metrics.getLong(0),
        size_bytes=size_metrics.getLong(1),
    )


def get_max_rows_per_file(table: DataFrame | Measured) -> int:
    """Return the row limit for a file that one task must read in full. Measured tables with wide rows get a lower limit."""
    if isinstance(table, Measured):
        return max(
            1, min(table.task_rows, table.rows * TASK_BYTES // max(1, table.size_bytes))
        )
    return int(
        table.sparkSession.conf.get(TASK_ROWS_CONFIG_KEY, str(DEFAULT_TASK_ROWS))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _coalesce_if_small(
    materialized_df: DataFrame, rows: int, size_bytes: int
) -> Measured:
    """Return the table with its size, coalesced to one partition to avoid shuffles if it fits in a single task."""
    measured = Measured(materialized_df, rows, size_bytes)
    return (
        measured.derive(materialized_df.coalesce(1))
        if measured.tasks == 1
        else measured
    )


def _build_size_aggregates(frame: DataFrame) -> list[Column]:
    """Build aggregates for row count and in-memory size (8 bytes per field and per row, plus variable-length data)."""
    size_exprs = [f"{8 * (len(frame.columns) + 1)}L"]
    for field in frame.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            escaped_name = field.name.replace("`", "``")
            size_exprs.append(
                f"coalesce(octet_length(CAST(`{escaped_name}` AS STRING)), 0)"
            )
    return [
        F.expr("count(1) AS rows"),
        F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size_bytes"),
    ]
