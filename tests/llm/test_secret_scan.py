"""All keys and passwords in this module are synthetic test data."""

import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from siftline.llm.secret_scan import (
    ALPHABET,
    RandomnessModel,
    generate_training_samples,
    find_secrets,
)
from siftline.sources.tables import read_table
from tests.llm.corpus import make_edge_case_rows
from tests.support import assert_same_rows

UNTRAINED_MODEL = RandomnessModel((0.0,) * len(ALPHABET) ** 2)
DETECTION_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def compute_expected_findings(text: str | None) -> list[tuple]:
    findings = [
        (match.start(), priority, match.end(), kind, match.start(group))
        for priority, (kind, pattern, group, min_length) in enumerate(DETECTION_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (kind, start, end, secret_start)
        for start, _, end, kind, secret_start in sorted(findings)
    ]


def test_pattern_matches_use_code_point_offsets(corpus):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_Key",
        "apikey",
        "PassWd",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "\N{SEEDLING}",
        "é",
    ]
    fragments += [
        "AKIA",
        "QRS234TUV567",
        "0123456789abcdef",
        "short",
        "to\N{KELVIN SIGN}en=",
        "token=",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows += [
        (300, "token: secret: abcdefghij"),
        (301, "가 passwd=12345678\n" * 1_500),
        *make_edge_case_rows(),
    ]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(corpus(rows), UNTRAINED_MODEL).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, compute_expected_findings(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_log_likelihood_ratio_matches_smoothed_markov_chains(table):
    samples = [
        ("abab", True),
        ("a-9", True),
        ("aab", False),
        ("a é", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = RandomnessModel.fit(table("sample string, is_random boolean", *samples))

    def transition_prob(bigram: tuple, label: bool) -> float:
        bigrams = [
            pair
            for text, is_random in samples
            if text and is_random is label
            for pair in pairwise(text)
            if pair[1] != " "
        ]
        return (bigrams.count(bigram) + 0.5) / (
            sum(pair[0] == bigram[0] for pair in bigrams) + 0.5 * len(ALPHABET)
        )

    expected = sum(
        math.log(transition_prob(bigram, True) / transition_prob(bigram, False))
        for bigram in pairwise("abaa-9_Z+")
    )
    ratio_df = table("token string", ("abaa-9_Z+",)).select(
        model.log_likelihood_ratio(F.col("token"))
    )
    assert ratio_df.first()[0] == pytest.approx(expected)


def test_bootstrapped_model_distinguishes_unseen_keys_from_identifiers(
    spark, corpus, data_folder
):
    documents_df = read_table(spark, str(data_folder / "sf0.01"), "documents")
    model = RandomnessModel.fit(
        generate_training_samples(documents_df.where("doc_id >= 100"))
    )
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        ALPHABET,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(24, 48)))
        for _ in range(200)
    ]
    words = re.findall(
        "[a-z]{4,}",
        " ".join(row.text for row in documents_df.where("doc_id < 100").collect()),
    )
    identifiers = [rng.choice("_-/").join(rng.choices(words, k=4)) for _ in range(100)]
    identifiers += [
        "".join(word.title() for word in rng.choices(words, k=4)) for _ in range(100)
    ]

    spans = dict(
        find_secrets(
            corpus(enumerate(f"é {token}." for token in keys + identifiers)), model
        ).collect()
    )
    assert sum(
        spans[n] == [("random", 2, 2 + len(key), 2)] for n, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert sum(
        bool(spans[len(keys) + n]) for n in range(len(identifiers))
    ) <= 0.01 * len(identifiers)


def test_random_token_inside_pattern_match_is_reported_once(corpus):
    always_random_model = RandomnessModel((1.0,) * len(ALPHABET) ** 2)
    (result,) = find_secrets(
        corpus([(1, f"token: {'Zx9' * 8} {'Qq7' * 8}")]), always_random_model
    ).collect()
    assert result.spans == [("assign", 0, 31, 7), ("random", 32, 56, 32)]
