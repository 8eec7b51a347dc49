"""Tests for file readers and writers. The edge-case values are synthetic."""

import datetime
import random
from types import SimpleNamespace

import pytest

from siftline import workspace
from siftline.errors import InputError
from siftline.functions.text import NA_VALUES
from siftline.sources.csv_files import MULTILINE_SETTING, read_csv, scan_csv, write_csv
from siftline.sources.export import compare_copies
from siftline.sources.replay import write_scratch_csv, replay
from siftline.sources.snapshots import SnapshotStore
from tests.support import assert_same_rows, write_csv_file


def count_rows_in_largest_file(df) -> int:
    return df.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0]


def test_csv_round_trip_preserves_arbitrary_text(table, tmp_path):
    rng = random.Random(6)
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\0",
        "NaN",
        "null",
        "가",
        "\N{SEEDLING}",
    ]
    values = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(500)),
    ]
    rows = [tuple(rng.choices(values, k=3)) for _ in range(3_000)] + [
        (None, None, None),
        ("", "", ""),
    ]
    assert_same_rows(
        write_csv(table("a string, b string, c string", *rows), str(tmp_path / "csv")),
        rows,
    )


def test_read_csv_resolves_columns_by_name_and_nulls_malformed_values(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        'note,amount,id\r\n"a ""b"", c",1.5,1\r\nNA,many,2\r\n', encoding="utf-8-sig"
    )
    df = read_csv(spark, str(path), "id bigint, amount double", missing_words=NA_VALUES)
    assert_same_rows(
        df.select("id", "amount", "note"), [(1, 1.5, 'a "b", c'), (2, None, None)]
    )
    assert dict(read_csv(spark, str(path), infer_types=True).dtypes) == dict(
        note="string", amount="string", id="int"
    )
    with pytest.raises(InputError, match="Missing columns: price, size"):
        read_csv(spark, str(path), "size int, id int, price int")


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "long.csv", ["n", "note"], [(n, "a, " * 100) for n in range(30_000)]
    )
    spark.conf.set(MULTILINE_SETTING, False)
    try:
        df = read_csv(spark, path, "n int")
    finally:
        spark.conf.unset(MULTILINE_SETTING)
    total, num_partitions = (
        df.selectExpr("n", "spark_partition_id() AS task")
        .selectExpr("sum(n)", "max(task) + 1")
        .first()
    )
    assert total == sum(range(30_000)) and num_partitions > 1


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_scan_csv_resolves_headers_per_file(spark, tmp_path):
    write_csv_file(tmp_path / "one.csv", ["a", "b"], [(1, "x\ny")])
    write_csv_file(
        tmp_path / "two.csv", ["b", "extra", "a"], [("z", "?", 2), ("", "?", "many")]
    )
    rows = scan_csv(
        spark,
        str(tmp_path),
        "a int, b string",
        lambda df: df.select("a", "b").collect(),
    )
    assert_same_rows(rows, [(1, "x\ny"), (2, "z"), (None, None)])
    write_csv_file(tmp_path / "three.csv", ["a"], [(3,)])
    with pytest.raises(InputError, match="three.csv: b"):
        scan_csv(spark, str(tmp_path), "a int, b string", lambda df: df.collect())


def test_single_multiline_csv_is_repartitioned_after_parsing(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "long.csv", ["n", "note"], [(n, "a\nb") for n in range(1_000)]
    )
    rows = scan_csv(
        spark,
        path,
        "n int",
        lambda df: df.selectExpr("*", "spark_partition_id()").collect(),
    )
    assert_same_rows([row[:2] for row in rows], [(n, "a\nb") for n in range(1_000)])
    assert len({row[2] for row in rows}) == spark.sparkContext.defaultParallelism


def test_large_table_is_written_as_task_sized_csv_files(spark, large_plans, tmp_path):
    large_df = spark.range(10_000).selectExpr("id", "concat('a,\n', id) AS note")
    for written_df in (
        write_csv(large_df, str(tmp_path / "csv")),
        read_csv(spark, write_scratch_csv(large_df), large_df.schema),
    ):
        assert_same_rows(written_df, large_df)
        assert count_rows_in_largest_file(written_df) <= 100


def test_wide_rows_reduce_records_per_csv_file(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_BYTES", 100_000)
    wide_df = spark.range(400).selectExpr("id", "repeat('x', 10000) AS note")
    written_df = read_csv(spark, write_scratch_csv(wide_df), wide_df.schema)
    assert_same_rows(written_df, wide_df)
    assert count_rows_in_largest_file(written_df) < 10


def test_replay_splits_large_deliveries_into_task_sized_csv_files(spark, large_plans):
    large_df = spark.range(10_000).selectExpr("id", "concat('a,\\n', id) AS note")
    sources = []

    def start_fake_stream(source, output):
        return SimpleNamespace(awaitTermination=lambda: sources.append(source))

    replay(large_df, start_fake_stream)
    replayed_df = read_csv(spark, f"{sources[-1]}/*", large_df.schema)
    assert_same_rows(replayed_df, large_df)
    assert len(sources) == 3 and count_rows_in_largest_file(replayed_df) <= 100


def test_write_csv_overwrites_only_previous_output(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(table("n int", (1,)), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    for run_no in (1, 2):
        assert write_csv(
            table("n int", (run_no,)), str(tmp_path / "out")
        ).collect() == [(run_no,)]


def test_compare_copies_detects_row_and_value_mismatches(table):
    rows = [("a", "b"), ("a", "b"), ("c", None)]
    copies = {
        "reordered": [("c", ""), ("a", "b"), ("a", "b")],
        "row lost": rows[1:],
        "other row repeated": [("a", "b"), ("c", None), ("c", None)],
        "cells swapped": [("b", "a"), ("a", "b"), ("c", None)],
        "cell shifted": [("a", "b"), ("a", "b"), (None, "c")],
    }
    schema = "x string, y string"
    comparison = compare_copies(
        table(schema, *rows),
        {name: table(schema, *copy) for name, copy in copies.items()},
    )
    assert dict(comparison.select("file_format", "matches").collect()) == {
        name: name == "reordered" for name in copies
    }


def test_snapshots_in_same_second_get_distinct_timestamps(spark, table, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    now = datetime.datetime(2026, 1, 31, 23, 59, 59)
    for run_no in (1, 2):
        snapshots.add({"figures": table("n int", (run_no,))}, now)
    assert_same_rows(
        snapshots.history("figures"), [(1, "20260131_235959"), (2, "20260201_000000")]
    )
    assert snapshots.latest("figures").collect() == [(2,)]
    assert snapshots.latest("figures", before="20260131_235959") is None


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first, second = (workspace.scratch_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(workspace.get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_size_accounts_for_long_strings(table):
    materialized = workspace.materialize(
        table("cell string", ("x" * 1_000_000,), (None,))
    )
    assert materialized.rows == 2 and materialized.size_bytes > 1_000_000


def test_scan_csv_resolves_required_columns_in_wide_files(spark, tmp_path):
    extra_columns = ",".join(f"other_{i}" for i in range(200))
    (tmp_path / "narrow.csv").write_text("name,amount\nfirst,1\n")
    (tmp_path / "wide.csv").write_text(
        f"amount,{extra_columns},name\n2,{extra_columns},second\n"
    )

    def read_rows() -> list:
        return scan_csv(
            spark, str(tmp_path), "name string, amount int", lambda df: df.collect()
        )

    assert sorted(read_rows()) == [("first", 1), ("second", 2)]
    (tmp_path / "lacking.csv").write_text(
        f"amount,{extra_columns}\n3,{extra_columns}\n"
    )
    with pytest.raises(InputError, match=r"lacking\.csv: name$"):
        read_rows()
