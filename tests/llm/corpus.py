"""Synthetic documents for testing the corpus operators."""

import random
import re

CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_hash",
    "key",
    "count",
    "score",
    "digest",
    "copies",
    "rate",
    "_right_doc_id",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs, a duplicate row, and null, empty, blank, non-ASCII and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (None, None),
        (None, generate_text(901, 50)),
        (9004, generate_text(902, 60)),
        (9004, generate_text(902, 60)),
        (9004, generate_text(903, 40)),
        (-9005, "Ünï cödé 가나다 \N{SEEDLING} a\0b İΣ. Straße"),
        (9006, generate_text(904, 30_000)),
        (9007, "x" * 100_000),
    ]


def preserves_input_columns(result_rows, documents_df) -> bool:
    """Check that the result rows have exactly the input columns and that the conflicting columns keep their values."""
    conflicting_values = {
        tuple(row[name] for name in CONFLICTING_COLUMN_NAMES) for row in result_rows
    }
    return conflicting_values == {CONFLICTING_COLUMN_NAMES} and all(
        list(row.asDict()) == documents_df.columns for row in result_rows
    )
