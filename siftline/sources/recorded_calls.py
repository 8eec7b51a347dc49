"""Lookups that replay recorded responses, to rerun or dry-run a load without calling the service.

Each request stores its responses in ``replies``: element n has the ``wait_ms``, ``fault`` and ``body`` of attempt n.
"""

import asyncio
import math
from typing import Any

from siftline.operators.fetch import Lookup, ServiceError

_TIMEOUT_REPLY = {"wait_ms": math.inf, "fault": None, "body": None}

# Latencies are recorded in whole milliseconds. Responding half a millisecond early prevents a reply whose
# latency exactly equals the timeout from timing out.
_HALF_MILLISECOND = 0.0005


def instant_playback(timeout_seconds: float) -> Lookup:
    """Return a lookup that responds immediately, or times out if the recorded latency exceeds ``timeout_seconds``."""

    async def lookup(request: dict[str, Any], attempt: int) -> str | None:
        reply = _get_reply(request, attempt)
        if _wait_seconds(reply) > timeout_seconds:
            raise TimeoutError
        return _get_body(reply)

    return lookup


async def real_time_playback(request: dict[str, Any], attempt: int) -> str | None:
    """Replay a response with its recorded latency. The caller must enforce the timeout."""
    reply = _get_reply(request, attempt)
    await asyncio.sleep(_wait_seconds(reply) - _HALF_MILLISECOND)
    return _get_body(reply)


def _get_reply(request: dict[str, Any], attempt: int) -> dict[str, Any]:
    replies = request["replies"] or []
    return (replies[attempt - 1] if attempt <= len(replies) else None) or _TIMEOUT_REPLY


def _wait_seconds(reply: dict[str, Any]) -> float:
    return (reply["wait_ms"] or 0) / 1000


def _get_body(reply: dict[str, Any]) -> str | None:
    if reply["fault"] is not None:
        raise ServiceError(reply["fault"])
    return reply["body"]
