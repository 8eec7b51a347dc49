"""Enrichment of a table of keys from an unreliable service, with retries, timeouts and bounded concurrency."""

import asyncio
import inspect
import json
from collections import deque
from collections.abc import Awaitable, Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A sync or async function that takes a request (the row as a dict) and the 1-based attempt number.
# It returns the response body: text, UTF-8 bytes, None, or a record that is serialized to JSON.
Lookup = Callable[[dict[str, Any], int], Any]

TIMEOUT = "timeout"
CONNECTION = "connection"
RETRYABLE_ERRORS = (TIMEOUT, CONNECTION)

OUTCOME_COLUMNS = "ok boolean, attempts int, body string, error string"
_OUTCOME_ARROW_TYPE = pa.struct(
    {
        "ok": pa.bool_(),
        "attempts": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)

# A key releases its concurrency slot during retry backoff, so more keys are in progress than there are slots.
_KEYS_PER_SLOT = 4
# Prefetch this far past a batch before blocking on its slowest key, to keep the other slots busy.
_PREFETCH_KEYS_PER_SLOT = 32
# Converting rows to dicts blocks in-flight calls, so it is done in small chunks.
_ROWS_PER_CONVERSION = 256


class ServiceError(Exception):
    """Raised by a lookup to report a custom error code, such as ``not_found``."""

    def __init__(self, fault: str):
        super().__init__(fault)
        self.fault = fault


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and timeout settings for a service. ``max_in_flight`` is a cluster-wide limit.

    A job checkpoints its outcomes after about ``keys_per_step`` keys per concurrency slot, which bounds how much
    a lost task has to refetch.
    """

    max_in_flight: int = 10
    max_attempts: int = 3
    timeout_seconds: float = 0.3
    first_pause_seconds: float = 0.2
    keys_per_step: int = 5_000

    def __post_init__(self) -> None:
        if self.max_in_flight < 1 or self.max_attempts < 1:
            raise ValueError("max_in_flight and max_attempts must be at least 1")

    def pause_after(self, attempt: int) -> float:
        """Return the exponential backoff delay in seconds, which doubles after each failed attempt."""
        return self.first_pause_seconds * 2 ** (attempt - 1)

    def steps_for(self, num_keys: int) -> int:
        return max(1, -(-num_keys // (self.keys_per_step * self.max_in_flight)))


def outcome_schema(requests: DataFrame, key: str) -> StructType:
    return StructType([requests.schema[key], *StructType.fromDDL(OUTCOME_COLUMNS)])


def fetch_keys(
    requests: DataFrame, key: str, lookup: Lookup, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Call ``lookup`` for each row and return its ``key`` with ``ok``, ``attempts``, ``body`` and ``error``.

    Calls that time out or raise ``TimeoutError`` or ``ConnectionError`` are retried. Any other exception fails
    the key immediately, and a failed key never fails the job. A synchronous lookup runs in a thread and cannot
    be interrupted, so a timed-out call holds its slot until it returns.

    The result is lazy and calls the service on every evaluation, so materialize it before reusing it.
    The lookup must be idempotent, because Spark reruns tasks when an executor is lost.
    """
    num_tasks = min(
        policy.max_in_flight, requests.sparkSession.sparkContext.defaultParallelism
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id, task_batches in groupby(
            batches, lambda batch: batch["_task"][0].as_py()
        ):
            num_slots = len(range(task_id, policy.max_in_flight, num_tasks))
            yield from _fetch_batches(
                (batch.drop_columns("_task") for batch in task_batches),
                key,
                lookup,
                policy,
                num_slots,
            )

    # Hash keys to slots and assign slots to tasks round-robin, so all slots are used and load follows slot count.
    partition_id = F.pmod(F.hash(key), F.lit(policy.max_in_flight)) % num_tasks
    partitioned = requests.withColumn("_task", partition_id).repartitionById(
        num_tasks, "_task"
    )
    return partitioned.mapInArrow(fetch_partition, outcome_schema(requests, key))


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return a single row of outcome counts. ``exhausted`` counts retryable failures that ran out of attempts."""
    ok = F.col("ok")
    return outcomes.agg(
        F.count("*").alias("requests"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.count_if(ok & (F.col("attempts") > 1)).alias("retried_successes"),
        F.count_if(F.col("error").isin(*RETRYABLE_ERRORS)).alias("exhausted"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("calls"),
    )


def retried_keys(outcomes: DataFrame, key: str) -> DataFrame:
    """Return the keys that succeeded after at least one retry."""
    return outcomes.where("ok AND attempts > 1").select(key, "attempts")


def failed_keys(outcomes: DataFrame, key: str) -> DataFrame:
    """Return the keys that could not be fetched, with their last error."""
    return outcomes.where("NOT ok").select(key, "attempts", "error")


def failures_by_error(outcomes: DataFrame) -> DataFrame:
    """Count ``failures`` and ``calls`` per final ``error``, and flag whether the error is retryable."""
    aggregates = [F.count("*").alias("failures"), F.sum("attempts").alias("calls")]
    return (
        outcomes.where("NOT ok")
        .groupBy("error")
        .agg(*aggregates, F.col("error").isin(*RETRYABLE_ERRORS).alias("retryable"))
    )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    key: str,
    lookup: Lookup,
    policy: FetchPolicy,
    num_slots: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the outcomes of each batch in input order. Later batches reuse slots as earlier ones release them.

    The event loop runs in a dedicated thread, so calls do not time out while the task reads or writes rows.
    """
    num_workers = num_slots * _KEYS_PER_SLOT
    slot_semaphore = asyncio.Semaphore(num_slots)
    worker_semaphore = asyncio.Semaphore(num_workers)
    stop_event = asyncio.Event()
    pending: deque[tuple[int, Future]] = deque()

    async def fetch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        outcomes: list[tuple | None] = [None] * len(batch)
        request_iter = enumerate(_iter_requests(batch))

        async def run_worker() -> None:
            async with worker_semaphore:
                for index, request in request_iter:
                    if stop_event.is_set():
                        break
                    outcomes[index] = await _fetch_key(
                        request, lookup, policy, slot_semaphore
                    )

        await asyncio.gather(
            *(run_worker() for _ in range(min(num_workers, len(batch))))
        )
        return pa.RecordBatch.from_struct_array(
            pa.array(outcomes, _OUTCOME_ARROW_TYPE)
        ).add_column(0, key, batch[key])

    def wait_for_oldest_batch(loop_future: Future) -> pa.RecordBatch:
        _, batch_future = pending.popleft()
        wait([batch_future, loop_future], return_when=FIRST_COMPLETED)
        # The event loop only exits early on an error. Propagate it so the task fails instead of hanging.
        return (loop_future if loop_future.done() else batch_future).result()

    loop, keys_read = asyncio.new_event_loop(), 0
    loop.set_default_executor(ThreadPoolExecutor(policy.max_in_flight))
    with ThreadPoolExecutor(1) as loop_executor:
        loop_future = loop_executor.submit(
            asyncio.run, stop_event.wait(), loop_factory=lambda: loop
        )
        try:
            for batch in batches:
                keys_read += len(batch)
                pending.append(
                    (
                        keys_read,
                        asyncio.run_coroutine_threadsafe(fetch_batch(batch), loop),
                    )
                )
                while keys_read - pending[0][0] >= num_slots * _PREFETCH_KEYS_PER_SLOT:
                    yield wait_for_oldest_batch(loop_future)
            while pending:
                yield wait_for_oldest_batch(loop_future)
        finally:
            if not loop_future.done():
                loop.call_soon_threadsafe(stop_event.set)


def _iter_requests(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), _ROWS_PER_CONVERSION):
        yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()


async def _fetch_key(
    request: dict,
    lookup: Lookup,
    policy: FetchPolicy,
    slot_semaphore: asyncio.Semaphore,
) -> tuple:
    attempt, body, error = 0, None, TIMEOUT
    while error in RETRYABLE_ERRORS and attempt < policy.max_attempts:
        if attempt:
            await asyncio.sleep(policy.pause_after(attempt))
        attempt += 1
        async with slot_semaphore:
            body, error = await _attempt_lookup(
                lookup, request, attempt, policy.timeout_seconds
            )
    return error is None, attempt, body, error


async def _attempt_lookup(
    lookup: Lookup, request: dict, attempt: int, timeout: float
) -> tuple[str | None, str | None]:
    """Return ``(body, None)`` on success or ``(None, error_code)`` on failure."""
    try:
        return (
            _serialize_body(
                await _await_with_timeout(
                    timeout, _invoke_lookup(lookup, request, attempt)
                )
            ),
            None,
        )
    except TimeoutError:
        return None, TIMEOUT
    except ConnectionError:
        return None, CONNECTION
    except (Exception, asyncio.CancelledError, SystemExit) as exc:
        return None, str(getattr(exc, "fault", type(exc).__name__))


async def _invoke_lookup(lookup: Lookup, request: dict, attempt: int) -> Any:
    if inspect.iscoroutinefunction(lookup):
        return await lookup(request, attempt)
    future = asyncio.get_running_loop().run_in_executor(None, lookup, request, attempt)
    try:
        response = await asyncio.shield(future)
    finally:
        await asyncio.wait([future])
    return await response if inspect.isawaitable(response) else response


def _serialize_body(body: Any) -> str | None:
    """Serialize a response body to UTF-8 text. Raises if that is not possible, which fails only the affected key."""
    if body is None:
        return None
    if not isinstance(body, (bytes, bytearray)):
        body = (
            body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        ).encode()
    return body.decode()


async def _await_with_timeout(seconds: float, awaitable: Awaitable[Any]) -> Any:
    """Like ``asyncio.wait_for``, but accept a response that arrived in time even if a busy loop handles it late."""
    async with asyncio.timeout(None) as timeout:
        # Expiring the timeout queues the cancellation behind any responses that are already ready.
        timer = asyncio.get_running_loop().call_later(seconds, timeout.reschedule, 0)
        try:
            return await awaitable
        finally:
            timer.cancel()
