"""Export token ids for training as Arrow stream files of fixed-length sequences that support zero-copy reads.

Each task tokenizes its documents, appends an EOS id to each, and packs them contiguously into one *shard*. Each shard
row is one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, and the ``doc_ids`` and ``doc_ends`` of
the documents that end in it. Only the last sequence of a shard is padded. Every batch but the last has the same number
of rows, so sequence ``i`` of a memory-mapped shard can be located by integer division.

Each task attempt writes a uniquely named shard, which is visible only once the ``manifest`` table lists it. Spark
commits that table from the successful attempts, so a failed or retried task leaves at most an orphaned file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.arrays import to_list_array, sizes_to_offsets
from siftline.llm.documents import (
    DOCUMENT_KEY,
    broadcast_with_code,
    select_keyed_texts,
    map_texts,
)
from siftline.llm.tokenizing import Encoder
from siftline.llm.words import byte_slices, iter_text_chunks
from siftline.operators.ranking import with_running_totals
from siftline.sources import filesystem

_MANIFEST_SCHEMA = "shard int, file string, documents long, tokens long, sequences long"


@dataclass(frozen=True)
class TokenLayout:
    """Sequence packing settings. Token ids are stored as uint16 if the vocabulary fits, and otherwise as uint32."""

    end_id: int
    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    pad_id: int = 0


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenLayout,
    sort_by_id: bool = True,
) -> DataFrame:
    """Write token shards to ``folder``, which must not already contain a manifest, and return the new manifest.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken deterministically by text. If
    ``sort_by_id`` is false, partition order is preserved, which keeps a randomized mix intact and avoids a shuffle.
    Duplicate rows are kept, a null or empty text yields only the EOS id, and an empty input produces no shards.
    """
    spark = documents.sparkSession
    encoder = Encoder(tokenizer_file)
    id_type = (
        np.uint16
        if max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )
    encoder_bc = broadcast_with_code(spark, encoder)
    shards_uri = _resolve_shard_folder_uri(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (chunk["doc_id"], encoder_bc.value.encode(chunk["text"]))
            for chunk in iter_text_chunks(batches)
        )
        packed = _pack(encoded, layout, id_type)
        first_batch = next(packed, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"{shard_id:06d}-{uuid.uuid4().hex}.arrows"
        totals = np.zeros(3, np.int64)
        arrow_fs, path = fs.FileSystem.from_uri(shards_uri)
        arrow_fs.create_dir(path)
        with arrow_fs.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed):
                writer.write_batch(batch)
                totals += (
                    len(batch["doc_ids"].values),
                    batch["attention_mask"].values.true_count,
                    len(batch),
                )
        columns = [pa.array([shard_id], pa.int32()), [name], *totals[:, None]]
        yield pa.record_batch(
            columns, ["shard", "file", "documents", "tokens", "sequences"]
        )

    texts = select_keyed_texts(documents)
    if sort_by_id:
        texts = texts.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
            *DOCUMENT_KEY
        )
    map_texts(
        texts.drop("text_hash"), write_shard, _MANIFEST_SCHEMA, keep_partitions=True
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``shard`` with its ``file``, counts, and global ``first_token`` and ``first_sequence`` offsets."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    counts = {"first_token": F.col("tokens"), "first_sequence": F.col("sequences")}
    return with_running_totals(manifest, ["shard"], counts).withColumns(
        {name: F.col(name) - count_col for name, count_col in counts.items()}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's global token offset. EOS ids are included, and padding is excluded.
    """
    shards_uri = _resolve_shard_folder_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = fs.FileSystem.from_uri(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_stream(f"{path}/{shard['file']}") as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), shard["first_token"]
                )

    manifest = read_manifest(spark, folder).select("file", "first_token")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of ``read_token_files`` with ``ids`` replaced by the checksum ``ids_crc32``."""
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


class ShardReader:
    """Random-access reader for the sequences of a shard on a local or mounted disk, for training data loaders."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return len(self._batches[0]) * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask. Both are views of the memory-mapped file."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _resolve_shard_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard folder's URI in Arrow's format. Arrow supports mounted disks, HDFS, S3, GCS and Azure."""
    return re.sub("^s3[an]:", "s3:", filesystem.qualify_path(spark, f"{folder}/shards"))


def _pack(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]], layout: TokenLayout, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Pack chunks of document ids and token lists into full batches, plus a final batch for any remainder."""
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, id_type)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, tokens in encoded:
        sizes = tokens.value_lengths().to_numpy()
        with_eos = np.insert(
            tokens.flatten().to_numpy().astype(id_type),
            sizes_to_offsets(sizes)[1:],
            layout.end_id,
        )
        doc_ends = np.concatenate(
            [doc_ends, len(ids) + sizes_to_offsets(sizes + 1)[1:]]
        )
        ids = np.concatenate([ids, with_eos])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= capacity:
            num_complete = np.searchsorted(doc_ends, capacity, side="right")
            yield _pack_sequences(
                ids[:capacity], doc_ids[:num_complete], doc_ends[:num_complete], layout
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[num_complete:]
            doc_ends = doc_ends[num_complete:] - capacity
    if len(ids):
        yield _pack_sequences(ids, doc_ids, doc_ends, layout)


def _pack_sequences(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: TokenLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padding = (0, -len(ids) % seq_len)
    padded = np.pad(ids, padding, constant_values=layout.pad_id)
    row_indices, eos_positions = np.divmod(doc_ends - 1, seq_len)
    ends_per_row = np.bincount(row_indices, minlength=len(padded) // seq_len)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), seq_len
            ),
            "doc_ids": to_list_array(doc_ids, ends_per_row),
            "doc_ends": to_list_array(
                (eos_positions + 1).astype(np.int32), ends_per_row
            ),
        }
    )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Unpack a shard into one row per document, buffering documents that span batch boundaries."""
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        rows = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        doc_ends = (
            len(pending_ids)
            + rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.concatenate([[0], doc_ends])
        ids = np.concatenate(
            [pending_ids, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": byte_slices(ids, offsets * ids.itemsize).cast(pa.binary()),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
