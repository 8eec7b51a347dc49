"""Build copies of the sample tables with edge-case rows added. All malformed values below are synthetic."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

VALID_USER = {
    "id": 7,
    "username": "mina",
    "email": "mina@post.example",
    "age": 30,
    "is_active": True,
    "signup_date": "2024-02-29",
    "profile": {"country": "KR", "tier": "pro", "score": 55.5},
    "tags": ["chess"],
}
PADDED_EMAIL = "\N{IDEOGRAPHIC SPACE}ÉVA@Post.Example\N{NO-BREAK SPACE}"


def make_user(**overrides) -> dict:
    return {**VALID_USER, **overrides}


def make_page_json(*records) -> str:
    return json.dumps({"status": "ok", "results": list(records)}, indent=1)


def make_response(
    body: str | None = None, wait_ms: int | None = 10, fault: str | None = None
) -> dict:
    return {"wait_ms": wait_ms, "fault": fault, "body": body}


_TABLES_WITHOUT_KEY = ("access_log", "shop_events", "raw_orders")
_EDGE_CASE_ROWS = {
    "access_log": [
        (None,) * 7,
        (
            "",
            "2026-03-08T02:30:00",
            "GET",
            '/a,"b"\r\n\\',
            "5",
            "999999999999999",
            "#agent",
        ),
        (
            "\N{SEEDLING}",
            "2026-03-08T24:00:00",
            "GET",
            "/a",
            " 500",
            "1234567890123456789",
            " ",
        ),
        (
            "\N{FULLWIDTH TILDE}",
            "2026-03-08T02:30:00\n",
            "GET",
            "/a",
            "500",
            "12\n",
            "NA",
        ),
        ("long ago", "2020-01-01T00:00:00", "GET", "/a", "200", "007", "null"),
    ],
    "shop_events": [
        (None,) * 5,
        (1, 1, "payment", datetime.datetime(2026, 3, 8, 2, 30, 0, 123456), math.inf),
        (
            None,
            1,
            "only, without\nids",
            datetime.datetime(2026, 3, 8, 23, 59, 59, 999999),
            math.nan,
        ),
        (2**63 - 1, -5, "", datetime.datetime(1500, 1, 1), -math.inf),
    ],
    "raw_orders": [
        (None,) * 7,
        ("",) * 7,
        ("#1", "2026-02-30", "Total", "Total", "1e1", "+.5e3", "1."),
        (
            '"2"',
            "2026-03-01\n",
            "\N{NO-BREAK SPACE}",
            "region",
            "2d",
            "1e999",
            "0x1p-1",
        ),
        ("3\\", "2024-02-29", "a\r\nb\rc", "TOYS", "\t3", " 1200 ", " 0.125 "),
        ("NA", "0000-01-01", "null", "Unknown", "3\n", "7", "-0"),
        ("5", "2026-03-19", "Unknown", None, "0.5", None, "2"),
    ],
    "category_info": [],
    "order_files": [],
    "user_pages": [
        (-1, None),
        (-2, ""),
        (-3, make_page_json(VALID_USER) + " trailing"),
        (-4, json.dumps([VALID_USER])),
        (-5, "null"),
        (-6, make_page_json()),
        (
            -7,
            make_page_json(
                None,
                5,
                [],
                {},
                make_user(id="4.1e1", age=41.0, email=PADDED_EMAIL),
                make_user(tags=[1, "", None]),
            ),
        ),
        (
            -8,
            make_page_json(
                make_user(id=2**63),
                make_user(id=-3, profile=None),
                make_user(is_active="OFF", profile={"score": True}),
            ),
        ),
    ],
    "product_calls": [
        (-1, None),
        (-2, [None, make_response(None, wait_ms=None)]),
        (
            -3,
            [
                make_response("late", wait_ms=301, fault="not_found"),
                make_response(fault=""),
            ],
        ),
        (
            -4,
            [
                make_response(
                    '{"id": "4.0", "name": " ", "category": " É ", "price": " 1e2"}',
                    wait_ms=300,
                )
            ],
        ),
        (-5, [make_response('{"id": true, "name": 1, "category": null}')]),
        (-6, [make_response(fault="connection")] * 3 + [make_response("{}")]),
        (-7, [make_response('{"id": 1, "name": "a", "category": "b", "price": 1}}')]),
    ],
    "subscribers": [
        ("odd-1", None, None, None, None, None, None, None, None, 1),
        ("odd-2", "", 0, 3, math.inf, math.nan, "", 'Bank, "wire"', 2, 0),
        ("odd-3", "F", 1, 3, 20.0, 60.0, "unlabelled only", "Wallet", 2, 2),
    ],
    "new_subscribers": [
        ("odd-4", None, None, None, None, None, None, None, None),
        ("odd-5", "", 0, 3, -math.inf, math.nan, "never seen", 'Bank, "wire"', 2),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    rng = random.Random(1)
    for name, edge_case_rows in _EDGE_CASE_ROWS.items():
        original = pq.read_table(source_dir / f"{name}.parquet")
        rows, columns = original.to_pylist(), original.column_names
        if name in _TABLES_WITHOUT_KEY:
            rows += rng.sample(rows, len(rows) // 20)
            rows += [
                {**row, rng.choice(columns): None}
                for row in rng.sample(rows, len(rows) // 10)
            ]
        rows += [dict(zip(columns, row, strict=True)) for row in edge_case_rows]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    """Write an empty copy of each table, except the category lookup, which is copied in full."""
    for name in _EDGE_CASE_ROWS:
        original = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            original if name == "category_info" else original.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
