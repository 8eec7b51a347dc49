import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from siftline.errors import InputError
from siftline.llm import token_files
from siftline.llm.token_files import (
    TokenLayout,
    ShardReader,
    read_token_files,
    write_token_files,
)
from siftline.llm.token_ledger import TokenLedger, count_tokens
from siftline.llm.tokenizing import Encoder, tokenizer_path
from siftline.workspace import run_concurrently
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_same_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer string, tokens long"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "The",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "é",
]
TEXT_FRAGMENTS += [
    "e\u0301",
    "\u0301",
    "Σ",
    "가",
    "\N{SEEDLING}",
    "<|endoftext|>",
    "#",
    "\0",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizers = {
        version: Tokenizer.from_file(tokenizer_path(version))
        for version in TOKENIZER_FILES
    }
    return (
        lambda version, text: tokenizers[version]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def test_encoder_does_not_split_text_for_multiword_tokenizer(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "new york": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(";", "removed")
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert Encoder(str(tmp_path / "phrases.json")).encode(
        pa.array(["new york;old york"])
    ).to_pylist() == [[1, 0]]


def test_token_files_round_trip_documents_and_sequences(
    spark, corpus, plain_ids, tmp_path
):
    rows, output_dir = [
        (n, f"{generate_text(n, n)} #") for n in range(40)
    ] + make_edge_case_rows(), tmp_path / "with space"
    layout = TokenLayout(end_id=2, sequence_length=64, sequences_per_batch=4)
    manifest_df = write_token_files(
        corpus(rows), str(output_dir), tokenizer_path(TOKENIZER_FILES[0]), layout
    )
    # Simulate an orphaned partial shard left by a lost executor.
    (output_dir / "shards/000000-lost.arrows").write_bytes(b"half a file")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encoded_docs = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = [
        (doc_id, [*plain_ids(TOKENIZER_FILES[0], text), 2]) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, token_ids) for row, token_ids in zip(actual, encoded_docs)],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, encoded_docs))
    )

    token_stream = []
    for entry in manifest_df.orderBy("shard").collect():
        shard = ShardReader(str(output_dir / "shards" / entry.file))
        assert len(shard) == entry.sequences and entry.first_token == len(token_stream)
        for sequence, mask in shard:
            assert len(sequence) == len(mask) == 64 and not sequence.flags.owndata
            token_stream += sequence[mask.to_numpy(zero_copy_only=False)].tolist()
    assert token_stream == [token for token_ids in encoded_docs for token in token_ids]


def test_unsorted_write_preserves_order_and_32_bit_ids_after_worker_crash(
    spark, tmp_path, monkeypatch
):
    original_pack = token_files._pack

    def pack_with_crash(*args):
        for batch in original_pack(*args):
            yield batch
            if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
                1,
                0,
            ):
                os._exit(1)

    monkeypatch.setattr(token_files, "_pack", pack_with_crash)
    documents_df = spark.range(0, 12, numPartitions=3).selectExpr(
        "100 - id AS doc_id", "'a b c' AS text"
    )
    layout = TokenLayout(end_id=70_000, sequence_length=4, sequences_per_batch=2)
    write_token_files(
        documents_df,
        str(tmp_path),
        tokenizer_path(TOKENIZER_FILES[0]),
        layout,
        sort_by_id=False,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in actual] == [
        (100 - n, 4 * n) for n in range(12)
    ]
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in actual} == {70_000}
    assert len(list((tmp_path / "shards").iterdir())) == 4


def test_inserted_documents_are_counted_per_tokenizer(
    spark, corpus, plain_ids, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(
        0,
        inserted=count_tokens(
            corpus(make_edge_case_rows()),
            {name: tokenizer_path(name) for name in TOKENIZER_FILES},
        ),
    )
    doc_counts, token_counts = Counter(), Counter()
    for doc_id, text in make_edge_case_rows():
        for version in TOKENIZER_FILES:
            group = (
                "web" if doc_id is not None and doc_id % 3 == 0 else None,
                None,
                version,
            )
            doc_counts[group] += 1
            token_counts[group] += len(plain_ids(version, text))
    assert_same_rows(
        ledger.totals(),
        [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
    )


def test_commits_are_idempotent_and_order_independent_across_snapshots(
    spark, table, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().isEmpty()
    crawl_df = table(
        TOKEN_COUNT_SCHEMA,
        *[("web", "en", "v1", 10)] * 2,
        ("web", "de", "v1", 7),
        ("books", None, "v1", None),
    )
    assert ledger.commit(
        "takedown", deleted=table(TOKEN_COUNT_SCHEMA, ("web", "de", "v1", 7))
    )
    assert ledger.commit("crawl", inserted=crawl_df)
    ledger.snapshot()
    assert ledger.commit(
        "fix",
        revised=(
            table(TOKEN_COUNT_SCHEMA, ("web", "en", "v1", 10)),
            table(TOKEN_COUNT_SCHEMA, ("web", "fr", "v1", 4)),
        ),
    )
    assert not ledger.commit("crawl", inserted=crawl_df)

    expected_totals = [
        ("web", "en", "v1", 1, 10),
        ("web", "fr", "v1", 1, 4),
        ("books", None, "v1", 1, 0),
    ]
    assert_same_rows(ledger.totals(), expected_totals)
    subtotals_df = (
        ledger.rollup()
        .where("lang IS NULL AND source IS NULL")
        .select("level", "documents", "tokens")
    )
    assert_same_rows(subtotals_df, [("tokenizer", 3, 14), ("lang,tokenizer", 1, 0)])


def test_failed_commit_has_no_effect_and_concurrent_commits_apply_once(
    spark, table, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = table(TOKEN_COUNT_SCHEMA, ("web", "en", "v1", 10))
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            1, inserted=counts_df.repartition(2).where("raise_error('lost') IS NULL")
        )
    assert sorted(
        run_concurrently(spark, *[lambda: ledger.commit(1, inserted=counts_df)] * 3)
    ) == [False, False, True]
    assert ledger.totals().collect() == [("web", "en", "v1", 1, 10)]
    with pytest.raises(InputError, match="batch id"):
        ledger.commit("../elsewhere", inserted=counts_df)
