import random
import re

from siftline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    preserves_input_columns,
    generate_text,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_contamination(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[pos : pos + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (pos, pos + width)
            for width in widths
            for pos in range(len(words) - width + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        num_matched_words = len({pos for span in spans for pos in range(*span)})
        item_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in item_ids_by_ngram[words[start:end]]
            }
        )
        expected.append(
            (
                doc_id,
                len(words),
                num_matched_words,
                item_ids,
                num_matched_words > 0 and 20 * num_matched_words >= len(words),
            )
        )
    return expected


def test_finds_matching_ngrams_of_any_length_and_position(corpus, table, either_plan):
    rng = random.Random(10)
    items = [(n, generate_text(n, n, vocabulary=10**6)) for n in range(1, 31)]
    items += [
        (40, "la " * 20),
        (41, generate_text(41, 200, vocabulary=2)),
        (41, items[20][1]),
        (None, "ÜBER Straße, ΟΔΟΣ"),
    ]
    items += [(42, None), (43, "?!"), items[14]]
    rows = [
        (500, "La, " * 40),
        (501, "la " * 12),
        (502, "über straße οδος"),
        (503, "Über-STRAßE (ΟΔΟΣ)"),
        *make_edge_case_rows(),
    ]
    rows += [(600 + n, generate_text(600 + n, 80, vocabulary=2)) for n in range(20)]
    for doc_id in range(200):
        words = rng.choice(items[:30])[1].upper().split()
        excerpt = ", ".join(words[rng.randrange(2) :][: rng.randrange(10, 30)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(4))} {excerpt} {generate_text(doc_id, rng.choice([0, 300]))}",
            )
        )
    assert_same_rows(
        find_contamination(corpus(rows), table(ITEM_SCHEMA, *items)),
        compute_expected_contamination(rows, items),
    )


def test_drops_documents_with_at_least_five_percent_benchmark_overlap(corpus, table):
    item_text = generate_text(1, 13)
    documents_df = corpus(
        [
            (1, f"{item_text} {generate_text(2, 247)}"),
            (1, f"{item_text} {generate_text(2, 248)}"),
            (None, item_text),
            *make_edge_case_rows(),
        ]
    )
    clean_rows = drop_contaminated(
        documents_df, table(ITEM_SCHEMA, (7, item_text))
    ).collect()
    assert_same_rows(
        [row[:2] for row in clean_rows],
        [(1, f"{item_text} {generate_text(2, 248)}"), *make_edge_case_rows()],
    )
    assert preserves_input_columns(clean_rows, documents_df)


def test_empty_benchmark_yields_no_contamination(corpus, table):
    assert find_contamination(corpus([(1, "a b")]), table(ITEM_SCHEMA)).collect() == [
        (1, 2, 0, [], False)
    ]
