"""Tests for fetching and loading products, using fake services that run inside Spark tasks."""

import asyncio
import itertools
import json
import os
import time
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from siftline.operators.fetch import FetchPolicy, ServiceError, fetch_keys
from siftline.plans import products
from siftline.queries.products import keyed_fetch_live
from siftline.queries.products_sql import FETCH_OUTCOMES
from siftline.sources.csv_files import read_csv
from tests.support import assert_same_rows, run_sql

NO_BACKOFF_POLICY = FetchPolicy(first_pause_seconds=0)


@pytest.fixture
def items(spark):
    return spark.range(1, 61).toDF("item_id")


@pytest.fixture
def short_batches(spark):
    """Limit Arrow batches to five rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def make_fake_product_api(flaky_every: int = 7, unpriced_every: int = 11):
    """Build a fake API where some items get a connection reset on the first attempt and some have a negative price."""

    async def lookup(request, attempt):
        item_id = request["item_id"]
        if attempt == 1 and item_id % flaky_every == 0:
            raise ConnectionResetError
        return {
            "id": item_id,
            "name": f'"{item_id}",\n',
            "category": " FOOD ",
            "price": 9.5 if item_id % unpriced_every else -1,
        }

    return lookup


def with_call_logging(lookup, log_dir: Path):
    """Wrap a lookup to write one file per call with the item ID, start time and end time."""
    log_dir.mkdir()

    async def logging_lookup(request, attempt):
        start = time.monotonic()
        try:
            return await lookup(request, attempt)
        finally:
            (log_dir / uuid.uuid4().hex).write_text(
                json.dumps([request["item_id"], start, time.monotonic()])
            )

    return logging_lookup


def calls(log_dir: Path) -> list[list]:
    return sorted(json.loads(path.read_text()) for path in log_dir.iterdir())


def test_retries_only_timeouts_and_connection_errors(items, tmp_path):
    async def flaky_lookup(request, attempt):
        match request["item_id"], attempt:
            case 1, 1:
                await asyncio.sleep(60)
            case 2, _:
                raise ConnectionError
            case 3, _:
                raise ServiceError("not_found")
            case 4, _:
                raise KeyError("price")
        return f"call {attempt}"

    result = products.run_product_collection(
        items.where("item_id <= 5"), flaky_lookup, str(tmp_path), NO_BACKOFF_POLICY
    )
    expected = [
        (1, True, 2, "call 2", None),
        (2, False, 3, None, "connection"),
        (3, False, 1, None, "not_found"),
        (4, False, 1, None, "KeyError"),
        (5, True, 1, "call 1", None),
    ]
    assert_same_rows(result.outcomes, expected)
    assert result.metrics == dict(
        requests=5, successes=2, failures=3, retried_successes=1, exhausted=1, calls=8
    )
    assert_same_rows(items.sparkSession.read.parquet(f"{tmp_path}/retried"), [(1, 2)])


@pytest.mark.parametrize("limit", [3, 10])
def test_concurrency_limit_is_enforced_across_tasks(items, tmp_path, limit):
    async def slow_lookup(request, attempt):
        await asyncio.sleep(0.05)

    policy = FetchPolicy(max_in_flight=limit, timeout_seconds=30)
    assert (
        fetch_keys(
            items, "item_id", with_call_logging(slow_lookup, tmp_path / "calls"), policy
        )
        .where("ok")
        .count()
        == 60
    )
    events = sorted(
        event
        for _, start, end in calls(tmp_path / "calls")
        for event in ((start, 1), (end, -1))
    )
    assert 1 < max(itertools.accumulate(delta for _, delta in events)) <= limit


def test_fetch_reaches_max_concurrency(spark, tmp_path):
    async def wait_for_ten_calls(request, attempt):
        (tmp_path / str(request["id"])).touch()
        while len(os.listdir(tmp_path)) < 10:
            await asyncio.sleep(0.05)

    policy = FetchPolicy(max_in_flight=10, max_attempts=1, timeout_seconds=60)
    assert (
        fetch_keys(spark.range(300), "id", wait_for_ten_calls, policy)
        .where("ok")
        .count()
        == 300
    )


def test_retry_backoff_does_not_block_later_batches(spark, short_batches):
    requested_ids = []

    async def fail_first_call(request, attempt):
        requested_ids.append(request["id"])
        if len(requested_ids) == 1:
            raise ConnectionError
        return f"call {len(requested_ids)}"

    policy = FetchPolicy(max_in_flight=1, timeout_seconds=30, first_pause_seconds=2)
    outcomes = fetch_keys(spark.range(20), "id", fail_first_call, policy).collect()
    assert sorted(row["id"] for row in outcomes) == list(range(20))
    assert [row["body"] for row in outcomes if row["attempts"] == 2] == ["call 21"]


def test_overlapping_batches_share_concurrency_limit_without_mixing_responses(
    spark, short_batches, tmp_path
):
    async def variable_latency_lookup(request, attempt):
        await asyncio.sleep(request["item_id"] % 5 / 500)
        return str(request["item_id"])

    keys = spark.range(200).toDF("item_id")
    policy = FetchPolicy(max_in_flight=2, timeout_seconds=30)
    outcomes = fetch_keys(
        keys,
        "item_id",
        with_call_logging(variable_latency_lookup, tmp_path / "calls"),
        policy,
    )
    assert_same_rows(
        outcomes, [(item_id, True, 1, str(item_id), None) for item_id in range(200)]
    )
    events = sorted(
        event
        for _, start, end in calls(tmp_path / "calls")
        for event in ((start, 1), (end, -1))
    )
    assert (
        len(events) == 400
        and max(itertools.accumulate(delta for _, delta in events)) <= 2
    )


@pytest.mark.parametrize("is_async", [True, False])
def test_sync_and_async_lookup_errors_do_not_fail_job(items, is_async):
    def sync_lookup(request, attempt):
        if request["item_id"] == 1:
            raise asyncio.CancelledError
        return {2: {"id": 2}, 3: "é".encode(), 4: object(), 5: "\ud800"}[
            request["item_id"]
        ]

    async def async_lookup(request, attempt):
        return sync_lookup(request, attempt)

    policy = FetchPolicy(timeout_seconds=30)
    outcomes = fetch_keys(
        items.where("item_id <= 5"),
        "item_id",
        async_lookup if is_async else sync_lookup,
        policy,
    )
    failures = [
        (1, None, "CancelledError"),
        (4, None, "TypeError"),
        (5, None, "UnicodeEncodeError"),
    ]
    assert_same_rows(
        outcomes.select("item_id", "body", "error"),
        [(2, '{"id": 2}', None), (3, "é", None), *failures],
    )


def test_large_collection_is_persisted_incrementally(items, tmp_path):
    async def get_stage_id(request, attempt):
        return str(TaskContext.get().stageId())

    result = products.run_product_collection(
        items, get_stage_id, str(tmp_path), FetchPolicy(2, keys_per_step=10)
    )
    assert (
        result.metrics["successes"] == 60
        and result.outcomes.select("body").distinct().count() == 3
    )


def test_blocked_event_loop_times_out_only_slow_responses(items):
    async def blocking_lookup(request, attempt):
        item_id = request["item_id"]
        await asyncio.sleep({1: 0.05, 2: 0.2, 3: 0.4}[item_id])
        if item_id == 1:
            time.sleep(0.5)

    # Rows with the same key run in one task, so the first call blocks the other two past the timeout.
    same_key_df = items.where("item_id <= 3").selectExpr("item_id", "0 AS batch")
    outcomes = fetch_keys(
        same_key_df,
        "batch",
        blocking_lookup,
        FetchPolicy(max_in_flight=1_000, max_attempts=1),
    )
    assert Counter(row["error"] for row in outcomes.collect()) == {
        None: 2,
        "timeout": 1,
    }


def test_retries_use_exponential_backoff(items, tmp_path):
    async def failing_lookup(request, attempt):
        raise ConnectionError

    fetch_keys(
        items.where("item_id = 1"),
        "item_id",
        with_call_logging(failing_lookup, tmp_path / "calls"),
    ).collect()
    first, second, third = (start for _, start, _ in calls(tmp_path / "calls"))
    assert second - first >= 0.2 and third - second >= 0.4


def test_etl_writes_same_valid_products_in_both_formats(spark, items, tmp_path):
    products.run_product_etl(
        items.selectExpr("item_id + 100 AS item_id"),
        make_fake_product_api(),
        str(tmp_path),
        NO_BACKOFF_POLICY,
    )
    result = products.run_product_etl(
        items,
        make_fake_product_api(flaky_every=20, unpriced_every=17),
        str(tmp_path),
        NO_BACKOFF_POLICY,
    )

    assert result.metrics == {
        "total": 60,
        "valid": 57,
        "invalid": 3,
        "rows_saved": 57,
        "failed": 0,
    }
    assert result.products.where("id = 20").first() == (20, 20, '"20",\n', "food", 9.5)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/products/csv", result.products.schema),
        result.products,
    )
    assert_same_rows(
        result.quarantine.drop("body"),
        [(item_id, ["price:rule"]) for item_id in (17, 34, 51)],
    )


def test_etl_recovers_from_worker_crashes_mid_task(items, tmp_path):
    lookup = make_fake_product_api()

    async def crashing_lookup(request, attempt):
        if request["item_id"] in (30, 59) and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return await lookup(request, attempt)

    result = products.run_product_etl(
        items, crashing_lookup, str(tmp_path), NO_BACKOFF_POLICY
    )
    assert result.metrics == {
        "total": 60,
        "valid": 55,
        "invalid": 5,
        "rows_saved": 55,
        "failed": 0,
    }


def test_resumed_etl_fetches_and_saves_each_item_once(items, tmp_path):
    lookup = with_call_logging(make_fake_product_api(), tmp_path / "calls")
    output = str(tmp_path / "out")
    products.fetch_pending(
        items, lookup, output, NO_BACKOFF_POLICY, chunks=3, stop_after=1
    )
    assert 0 < products.read_stored_outcomes(items, output).count() < 60
    # Simulate the partial output of a run that was killed mid-step.
    (tmp_path / "out/outcome_steps/killed").mkdir()
    (tmp_path / "out/outcome_steps/killed/part-0.parquet").write_text("half a file")

    for _ in range(2):
        result = products.run_resumable_product_etl(
            items, lookup, output, NO_BACKOFF_POLICY, chunks=3
        )
        assert result.metrics == {
            "total": 60,
            "valid": 55,
            "invalid": 5,
            "rows_saved": 55,
            "failed": 0,
        }
        call_counts = Counter(item_id for item_id, _, _ in calls(tmp_path / "calls"))
        assert call_counts == {
            item_id: 1 if item_id % 7 else 2 for item_id in range(1, 61)
        }


def test_live_fetch_matches_recorded_outcomes(spark, odd_tables):
    near_timeout_filter = (
        "len(list_filter(replies, lambda r: r.wait_ms BETWEEN 150 AND 450)) > 0"
    )
    _, near_timeout_keys = run_sql(
        f"SELECT item_id FROM product_calls WHERE {near_timeout_filter}", odd_tables
    )
    _, expected = run_sql(FETCH_OUTCOMES, odd_tables)
    actual = keyed_fetch_live(spark, odd_tables).collect()
    assert len(actual) == len(expected)
    assert_same_rows(
        *(
            [row for row in rows if row[:1] not in near_timeout_keys]
            for rows in (actual, expected)
        )
    )
