"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is a signed count: an insert adds a document, a delete subtracts one, and an update subtracts the old
version and adds the new. Each batch is aggregated to one delta per group and committed under its batch id by a single
rename. Sums are commutative, so batches may arrive late or concurrently, and replaying a batch is idempotent.
The folder must be on a file system with atomic directory renames, such as HDFS.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import InputError
from siftline.llm.documents import broadcast_with_code, select_keyed_texts, map_texts
from siftline.llm.tokenizing import Encoder
from siftline.llm.words import iter_text_chunks
from siftline.sources import filesystem
from siftline.sources.tables import create_literal_table

DIMENSIONS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


def count_tokens(documents: DataFrame, tokenizer_files: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang`` and the ``tokens`` count for each document and ``tokenizer`` version.

    No special tokens are added, so a null or empty text has 0 tokens.
    """
    encoders = {version: Encoder(path) for version, path in tokenizer_files.items()}
    encoders_bc = broadcast_with_code(documents.sparkSession, encoders)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for version, encoder in encoders_bc.value.items():
                metadata = chunk.drop_columns("text").append_column(
                    "tokenizer", pa.repeat(version, len(chunk))
                )
                yield metadata.append_column(
                    "tokens",
                    encoder.encode(chunk["text"]).value_lengths().cast(pa.int64()),
                )

    texts = select_keyed_texts(
        documents, F.col("source").cast("string"), F.col("lang").cast("string")
    ).drop("text_hash")
    return map_texts(
        texts,
        count_partition,
        "doc_id long, source string, lang string, tokenizer string, tokens long",
    )


@dataclass(frozen=True)
class TokenLedger:
    """An append-only log of committed batch deltas in ``folder``, with snapshots of their totals."""

    spark: SparkSession
    folder: str

    def commit(
        self,
        batch_id: str | int,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Commit a batch of changes unless its id is already committed, and return whether this call applied it.

        Inputs use the ``count_tokens`` schema; ``revised`` holds the rows before and after an update, which may change
        any dimension. Rows are not deduplicated. Null tokens count as 0, and a null dimension forms its own group.
        A delete that arrives before its insert leaves a negative total until the late insert cancels it.
        """
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise InputError(
                f"A batch id may hold letters, digits, '_', '.' and '-' only: {batch_id!r}"
            )
        target = f"{self.folder}/deltas/batch-{batch_id}"
        if filesystem.exists(self.spark, f"{target}/table"):
            return False
        before, after = revised or (None, None)
        deltas = [
            df.select(
                *DIMENSIONS,
                F.lit(sign).alias("documents"),
                (sign * F.zeroifnull("tokens")).alias("tokens"),
            )
            for df, sign in [(inserted, 1), (deleted, -1), (before, -1), (after, 1)]
            if df is not None
        ]
        return self._publish(
            target,
            totals=_sum_deltas(reduce(DataFrame.unionByName, deltas, self._read([]))),
        )

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each nonzero group, from the latest snapshot plus newer deltas."""
        return self._current()[0]

    def rollup(self) -> DataFrame:
        """Return the totals with subtotals. ``level`` lists the dimensions that each row is grouped by.

        Totals are never summed across tokenizers, since they count the same documents.
        """
        grouping_sets = [
            DIMENSIONS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        level = F.concat_ws(
            ",", *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(
                level.alias("level"),
                F.sum("documents").alias("documents"),
                F.sum("tokens").alias("tokens"),
            )
        )

    def snapshot(self) -> None:
        """Write a snapshot of the current totals, so that readers do not have to re-aggregate existing deltas."""
        totals, batches = self._current()
        batches_df = create_literal_table(
            self.spark, [(batch,) for batch in batches], "batch string"
        )
        self._publish(
            f"{self.folder}/snapshots/{len(batches):012d}",
            totals=totals,
            batches=batches_df,
        )

    def _current(self) -> tuple[DataFrame, list[str]]:
        """Return the current totals and the names of the batches that they include."""
        latest_snapshot = filesystem.glob_paths(
            self.spark, f"{self.folder}/snapshots/*/table"
        )[-1:]
        committed_paths = filesystem.glob_paths(
            self.spark, f"{self.folder}/deltas/*/table"
        )
        paths_by_batch = {path.split("/")[-2]: path for path in committed_paths}
        included = {
            row.batch
            for path in latest_snapshot
            for row in self.spark.read.parquet(f"{path}/batches").collect()
        }
        new_delta_paths = [
            path for batch, path in paths_by_batch.items() if batch not in included
        ]
        return _sum_deltas(self._read(latest_snapshot + new_delta_paths)), list(
            paths_by_batch
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(f"{folder}/totals" for folder in folders)
        )

    def _publish(self, target: str, **tables: DataFrame) -> bool:
        """Stage the tables, then move them into ``target`` atomically. Only the first concurrent writer succeeds."""
        staging_path = f"{self.folder}/staging/{uuid.uuid4().hex}"
        filesystem.make_temporary_folder(self.spark, staging_path)
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/table/{name}")
        return filesystem.move_into(self.spark, f"{staging_path}/table", target)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*DIMENSIONS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.where((F.col("documents") != 0) | (F.col("tokens") != 0))
