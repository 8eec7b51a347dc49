import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siftline.errors import InputError
from siftline.functions.numeric import is_close
from siftline.operators import joins, pivot
from siftline.operators.ranking import top_rows, with_row_number, with_running_totals
from siftline.operators.reconcile import reconcile
from siftline.sources.csv_files import read_csv
from tests.support import assert_same_rows


def test_lookup_join_handles_hot_cold_null_and_unmatched_keys(
    table, either_plan, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = ["hot"] * 90 + [None] * 30 + ["unknown"] * 20 + ["cold", "cold and unknown"]
    names = {"hot": "H", None: "N", "cold": "C", "unused": "U"}
    facts = table("key string", *zip(keys))
    lookup = table("key string, name string", *names.items())
    assert_same_rows(
        joins.lookup_join(facts, lookup, ["key"]),
        [(key, names.get(key)) for key in keys],
    )


def test_large_lookup_join_avoids_skew_when_key_types_differ(spark, table, large_plans):
    facts = spark.range(9_000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = joins.lookup_join(
            facts, table("key int, name string", (7, "hot")), ["key"]
        )
        partition_counts = Counter(
            partition
            for name, partition in joined.select(
                "name", F.spark_partition_id()
            ).collect()
            if name
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert partition_counts.total() == 3_001 and max(partition_counts.values()) < 1_200


def test_prepare_lookup_rejects_duplicate_keys(table):
    with pytest.raises(InputError, match="'Toys'"):
        joins.prepare_lookup(
            table("category string", ("Toys",), ("Sleds",), ("Toys",)), ["category"]
        )


def test_row_numbers_and_running_totals_follow_sort_order_per_group(table, either_plan):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", None]), n, rng.randrange(9))
        for n in range(700)
    ]
    df = table("team string, id int, points int", *rows)
    order_by = [F.desc("points"), "id"]
    row_numbers = Counter()
    totals = Counter()
    expected = []
    for team, row_id, points in sorted(rows, key=lambda row: (-row[2], row[1])):
        row_numbers[team] += 1
        totals[team] += points
        expected.append((team, row_id, points, row_numbers[team], totals[team]))
    ranked_df = with_row_number(df, order_by, ["team"])
    assert_same_rows(
        with_running_totals(ranked_df, order_by, {"so_far": F.col("points")}, ["team"]),
        expected,
    )


def test_row_numbers_are_global_without_partition_keys(spark, large_plans):
    assert_same_rows(
        with_row_number(spark.range(450), [F.desc("id")]),
        [(n, 450 - n) for n in range(450)],
    )


def test_top_rows_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_rows(
        spark.range(100).withColumn("team", F.col("id") % 2),
        [F.desc("id")],
        2,
        ["team"],
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_reconcile_classifies_matching_differing_and_unmatched_rows(table):
    left = table(
        "key string, total double",
        ("same", 1.0),
        ("off", 1.0),
        ("left", None),
        (None, None),
    )
    right = table(
        "key string, total double",
        ("same", 1.000001),
        ("off", None),
        ("right", 2.0),
        (None, None),
    )
    verdicts = reconcile(left, right, ["key"], {"total": is_close}).select(
        "key", "verdict"
    )
    expected = {
        "same": "match",
        "off": "differs",
        "left": "left_only",
        "right": "right_only",
        None: "match",
    }
    assert_same_rows(verdicts, expected.items())


def round_trip_wide_pivot(sales, output_dir):
    pivot.Pivot.of(sales, "region", "kind", "sales", places=0).write_wide(
        str(output_dir)
    )
    return read_csv(sales.sparkSession, str(output_dir))


def test_wide_pivot_handles_name_collisions_and_special_characters(table, tmp_path):
    rows = [
        ("Total", "Total", 1.0),
        ('N,"\n', "toys", 2.0),
        ('N,"\n', "Toys", 4.0),
        ("North", None, 8.0),
    ]
    wide_df = round_trip_wide_pivot(
        table("region string, kind string, sales double", *rows), tmp_path
    )
    assert wide_df.columns == ["region", "Total (2)", "Toys", "toys (2)", "Total"]
    assert wide_df.collect() == [
        ('N,"\n', *"0426"),
        ("Total (2)", *"1001"),
        ("Total", *"1427"),
    ]


def test_wide_pivot_supports_thousands_of_columns(spark, tmp_path):
    sales = spark.range(2_500).selectExpr(
        "string(id % 2) AS region", "printf('k%04d', id) AS kind", "id AS sales"
    )
    pivot.Pivot.of(sales, "region", "kind", "sales", places=0).write_wide(str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    header, even_row, _, total_row = (
        line.split(",") for line in part_file.read_text().splitlines()
    )
    assert header == ["region", *(f"k{n:04d}" for n in range(2_500)), "Total"]
    assert even_row[-3:] == ["2498", "0", "1561250"] and total_row == [
        "Total",
        *map(str, range(2_500)),
        "3123750",
    ]


def test_large_pivot_writes_header_to_every_part_file(spark, tmp_path, large_plans):
    wide_df = round_trip_wide_pivot(
        spark.range(150).selectExpr(
            "string(id) AS region", "'a' AS kind", "1 AS sales"
        ),
        tmp_path,
    )
    assert len(wide_df.inputFiles()) == 2
    assert_same_rows(
        wide_df, [*((str(n), "1", "1") for n in range(150)), ("Total", "150", "150")]
    )
