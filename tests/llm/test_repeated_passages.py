import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm import passage_automata
from siftline.llm.repeated_passages import remove_repeated_passages
from siftline.llm.words import Words
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def find_repeated_word_positions(
    tokenized_texts: list[list[str]], width: int
) -> list[set[int]]:
    ngrams_per_text = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_per_text
    ]


def compute_expected_passage_removal(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_texts = [split_words(text) for _, text in rows]
    return [
        (
            doc_id,
            len(words),
            len(repeated_positions),
            " ".join(
                word for pos, word in enumerate(words) if pos not in repeated_positions
            ),
        )
        for (doc_id, _), words, repeated_positions in zip(
            rows, tokenized_texts, find_repeated_word_positions(tokenized_texts, width)
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(["a", "ab", "é"]), max_size=12), st.integers(1, 2)
        ),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_mark_repeated_words_matches_reference(excerpts, width):
    texts, copy_counts = zip(*excerpts)
    words = Words.of(pa.array([" ".join(text) for text in texts]))
    expected = find_repeated_word_positions(
        [*texts, *(text for text, copy_count in excerpts if copy_count == 2)], width
    )
    repeated_mask = passage_automata.mark_repeated_words(
        words, np.array(copy_counts), width
    )
    assert repeated_mask.tolist() == [
        pos in repeated_positions
        for text, repeated_positions in zip(texts, expected)
        for pos in range(len(text))
    ]


def test_always_cooccurring_ngrams_merge_into_one_pattern():
    shared_passage = generate_text(1, 80)
    words = Words.of(
        pa.array([f"one {shared_passage} two", f"three four {shared_passage}"])
    )
    assert [
        bounds.tolist()
        for bounds in passage_automata.find_repeated_passages(words, np.ones(2), 35)
    ] == [[1], [81]]


@pytest.mark.parametrize(("width", "shard_bytes"), [(35, 1 << 19), (7, 400)])
def test_removes_all_occurrences_when_boilerplate_causes_shard_skew(
    corpus, monkeypatch, width, shard_bytes
):
    monkeypatch.setattr(passage_automata, "_AUTOMATON_BYTES", 1_000)
    rng = random.Random(4)
    boilerplate = generate_text(1, width + 15)
    source_words = generate_text(2, 5_000).split()
    rows = [
        (
            n,
            f"{generate_text(n, rng.randrange(40))}\n{boilerplate}\t {generate_text(-n - 500, 9)}",
        )
        for n in range(10, 70)
    ]
    rows += [
        (70, " ".join(source_words)),
        (71, "la " * (width + 1)),
        (72, "lo " * width),
        (73, "li lu " * 400),
    ]
    for doc_id in range(80, 120):
        start = rng.randrange(len(source_words))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        "own",
                        *source_words[start : start + width + rng.randrange(-1, 30)],
                    ]
                ),
            )
        )
    rows += make_edge_case_rows()
    assert_same_rows(
        remove_repeated_passages(corpus(rows), width, shard_bytes),
        compute_expected_passage_removal(rows, width),
    )
