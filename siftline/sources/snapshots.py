"""Per-run snapshots of report tables, stored as ``<folder>/<table>/run=<timestamp>``.

Each table is plain partitioned Parquet, so its full history can be read as one table with a ``run`` column.
"""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.sources import filesystem
from siftline.sources.tables import write_parquet
from siftline.workspace import run_concurrently

RUN_COLUMN = "run"
RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Snapshot:
    """The tables of a single run, read back from storage."""

    stamp: str
    tables: dict[str, DataFrame]


@dataclass(frozen=True)
class SnapshotStore:
    """Storage for all snapshots of one report."""

    spark: SparkSession
    folder: str

    def add(
        self, tables: Mapping[str, DataFrame], now: datetime.datetime | None = None
    ) -> Snapshot:
        """Write a new run keyed by the current UTC time, or the next second not reserved by another run."""
        run_time = now or datetime.datetime.now(datetime.UTC)
        while not filesystem.claim(
            self.spark, f"{self.folder}/_runs/{run_time:{RUN_TIMESTAMP_FORMAT}}"
        ):
            run_time += datetime.timedelta(seconds=1)
        return self.write(run_time.strftime(RUN_TIMESTAMP_FORMAT), tables)

    def write(self, run_timestamp: str, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Write or overwrite each table's ``run_timestamp`` partition. Other runs are unaffected."""
        write_tasks = (
            partial(write_parquet, df, self._path(name, run_timestamp))
            for name, df in tables.items()
        )
        return Snapshot(
            run_timestamp, dict(zip(tables, run_concurrently(self.spark, *write_tasks)))
        )

    def write_runs(self, table: str, runs_df: DataFrame) -> DataFrame:
        """Write multiple runs using dynamic partition overwrite on ``run``, and return the table's full history."""
        path = f"{self.folder}/{table}"
        runs_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(RUN_COLUMN).parquet(path)
        return self.spark.read.schema(runs_df.schema).parquet(path)

    def stamps(self, table: str) -> list[str]:
        """Return the timestamps of the runs that ``write`` completed for this table, oldest first."""
        folders = filesystem.list_completed_folders(self.spark, self._path(table, "*"))
        return [folder.rpartition("=")[2] for folder in folders]

    def latest(self, table: str, before: str | None = None) -> DataFrame | None:
        """Return the table's latest snapshot, optionally earlier than ``before``, or None if there is none."""
        timestamps = [
            timestamp
            for timestamp in self.stamps(table)
            if before is None or timestamp < before
        ]
        return (
            self.spark.read.parquet(self._path(table, timestamps[-1]))
            if timestamps
            else None
        )

    def history(self, table: str) -> DataFrame:
        """Return the rows of all runs, including the ``run`` partition column."""
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _path(self, table: str, run_timestamp: str) -> str:
        return f"{self.folder}/{table}/{RUN_COLUMN}={run_timestamp}"


def end_of_day_timestamp(date_column: str) -> Column:
    """Return the run timestamp for a backfill: the last second of the day in ``date_column``."""
    return F.concat(
        F.replace(F.col(date_column).cast("string"), F.lit("-")), F.lit("_235959")
    )
