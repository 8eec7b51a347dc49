"""Test uploaded CSV parsing against Python's csv module. The malformed files are synthetic test data."""

import csv
import datetime
import io
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from siftline.plans.orders.schema import NUMBER_COLUMNS, ORDER_COLUMNS
from siftline.queries import uploads
from siftline.sources.tables import create_literal_table
from tests.support import assert_same_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(ORDER_COLUMNS)
NULL_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"}
EDGE_CASE_FILES = [
    None,
    "",
    BOM,
    "\r\n\n",
    HEADER,
    f'{BOM}\n{HEADER}\n\n""\n,\n \n1,2025-01-01,a,b,1,,0,surplus\r\n',
    "region,region,,quantity\nfirst,second,x,9223372036854775808\n",
    f'{HEADER}\n1,2025-01-01,"ends in \\","{"long, " * 30_000}", 2 ,5,"NA"',
]


def generate_random_csv(rng: random.Random) -> str:
    tokens = [
        "",
        "a",
        "7",
        "2.5",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "é",
        "NA",
        "2025-01-31",
    ]
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    writer.writerow(rng.sample([*ORDER_COLUMNS, "note, quoted"], rng.choice([8, 8, 5])))
    for _ in range(rng.randrange(12)):
        lengths = rng.choices([1, 1, 3], k=rng.randrange(10))
        writer.writerow("".join(rng.choices(tokens, k=length)) for length in lengths)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def contents(data_folder) -> list[str | None]:
    rng = random.Random(4)
    sample_files = pq.read_table(data_folder / "sf0.01/order_files.parquet")[
        "content"
    ].to_pylist()
    return (
        sample_files + EDGE_CASE_FILES + [generate_random_csv(rng) for _ in range(200)]
    )


@pytest.fixture(scope="module")
def tables(spark, contents, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("uploads")
    files_df = create_literal_table(
        spark, enumerate(contents), "file_id bigint, content string"
    )
    files_df.write.parquet(f"{folder}/order_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def files(contents) -> list[tuple[int, list[str], list[list[str]]]]:
    """Return each file's ID, header and records, with records padded to at least the header's length."""
    parsed = []
    for file_id, content in enumerate(contents):
        csv.field_size_limit(1 << 20)
        rows = [
            row
            for row in csv.reader(
                io.StringIO((content or "").removeprefix(BOM), newline="")
            )
            if row
        ]
        header, *records = rows or [[]]
        parsed.append(
            (file_id, header, [record + [""] * len(header) for record in records])
        )
    return parsed


def cells(header: list[str], record: list[str]) -> dict[str, str]:
    return {
        name: record[header.index(name)] if name in header else ""
        for name in ORDER_COLUMNS
    }


def number(text: str) -> float | None:
    well_formed = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if well_formed and math.isfinite(float(text)) else None


def date(text: str) -> datetime.date | None:
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
            else None
        )
    except ValueError:
        return None


def infer_narrowest_type(non_null_cells: list[str]) -> str:
    if not non_null_cells:
        return "empty"
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
        for cell in non_null_cells
    ):
        return "integer"
    return (
        "float" if all(number(cell) is not None for cell in non_null_cells) else "text"
    )


def test_string_scan_matches_csv_reader(spark, tables, files):
    expected = [
        (file_id, *cells(header, record).values())
        for file_id, header, records in files
        for record in records
    ]
    assert_same_rows(uploads.order_files_scan_strings(spark, tables), expected)


def test_typed_scan_casts_values_and_counts_parse_failures(spark, tables, files):
    parsers = {"order_date": date, **dict.fromkeys(NUMBER_COLUMNS, number)}
    expected = []
    for file_id, header, records in files:
        for record in records if set(ORDER_COLUMNS) <= set(header) else []:
            non_null = {
                name: cell
                for name, cell in cells(header, record).items()
                if cell not in NULL_MARKERS
            }
            typed = {
                name: parsers.get(name, str)(cell) for name, cell in non_null.items()
            }
            expected.append(
                (
                    file_id,
                    *map(typed.get, ORDER_COLUMNS),
                    list(typed.values()).count(None),
                )
            )
    assert_same_rows(uploads.order_files_scan_typed(spark, tables), expected)


def test_infers_narrowest_type_per_column(spark, tables, files):
    expected = []
    for file_id, header, records in files:
        for index, name in enumerate(header):
            non_null = [
                record[index] for record in records if record[index] not in NULL_MARKERS
            ]
            expected.append(
                (
                    file_id,
                    index + 1,
                    name,
                    len(records),
                    len(non_null),
                    infer_narrowest_type(non_null),
                )
            )
    assert_same_rows(uploads.order_files_infer_types(spark, tables), expected)


def test_input_check_reports_missing_columns_and_valid_row_count(spark, tables, files):
    expected = []
    for file_id, header, records in files:
        rows = [cells(header, record) for record in records]
        has_price = any((number(row["unit_price"]) or 0) > 0 for row in rows)
        valid_count = sum(
            has_price
            and bool(date(r["order_date"]))
            and (number(r["quantity"]) or 0) > 0
            for r in rows
        )
        if missing := sorted(set(ORDER_COLUMNS) - set(header)):
            expected.append((file_id, ", ".join(missing), None, "missing_columns"))
        else:
            expected.append(
                (file_id, "", valid_count, "ok" if valid_count else "no_valid_rows")
            )
    assert_same_rows(uploads.order_files_input_check(spark, tables), expected)
