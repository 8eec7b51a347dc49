import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from siftline.llm import key_tables
from siftline.llm.context_tree import compute_code_lengths
from siftline.llm.unigram import compute_unigram_scores
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def iter_bit_contexts(data: bytes, depth: int):
    """Yield (bit prefix within the byte, preceding bytes nearest first, bit) for each bit of the data and its end marker."""
    padded = b"\xff" * depth + data + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[pos - depth : pos][::-1], int(
                bits[bit_index]
            )


def build_reference_coder(training_texts: list[bytes], depth: int):
    """Return a reference context tree weighting function that computes code length in bits.

    A bit's probability is the ratio of the root's weighted probability with and without that bit counted.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for (bit_prefix, context, bit), frequency in Counter(
        event for data in training_texts for event in iter_bit_contexts(data, depth)
    ).items():
        for level in range(depth + 1):
            counts[bit_prefix, context[:level]][bit] += frequency
            children[bit_prefix, context[:level]].add(context[: level + 1])

    @cache
    def log_weighted_prob(
        bit_prefix: str,
        node: bytes,
        context: bytes | None = None,
        bit: int | None = None,
    ) -> float:
        zeros, ones = (
            count + (value == bit)
            for value, count in enumerate(counts[bit_prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        path_children = set() if context is None else {context[: len(node) + 1]}
        log_split = sum(
            log_weighted_prob(bit_prefix, child)
            for child in children[bit_prefix, node] - path_children
        )
        log_split += sum(
            log_weighted_prob(bit_prefix, child, context, bit)
            for child in path_children
        )
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    def compute_code_length(data: bytes) -> float:
        event_counts = Counter(iter_bit_contexts(data, depth)).items()
        nats = sum(
            frequency
            * (
                log_weighted_prob(bit_prefix, b"")
                - log_weighted_prob(bit_prefix, b"", *event)
            )
            for (bit_prefix, *event), frequency in event_counts
        )
        return nats / math.log(2)

    return compute_code_length


@pytest.mark.parametrize(
    ("depth", "normalize", "broadcast_bytes"), [(1, False, 1 << 20), (5, True, 2_000)]
)
def test_code_lengths_match_reference(corpus, depth, normalize, broadcast_bytes):
    def encode_text(text):
        return (
            "".join(f"{word} " for word in split_words(lower_ascii(text)))
            if normalize
            else text or ""
        ).encode()

    training_rows = [(n, generate_text(n, 40, vocabulary=30)) for n in range(12)] + [
        row for row in make_edge_case_rows() if row[0] != 9006
    ]
    held_out_rows = [
        (100, generate_text(100, 30, vocabulary=30)),
        (101, "Never SEEN: ñ"),
        (102, None),
    ]
    compute_code_length = build_reference_coder(
        [encode_text(text) for _, text in training_rows], depth
    )
    result_df = compute_code_lengths(
        corpus(training_rows), corpus(held_out_rows), depth, normalize, broadcast_bytes
    )
    expected = [
        (doc_id, len(encode_text(text)) + 1, compute_code_length(encode_text(text)))
        for doc_id, text in training_rows + held_out_rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "bits"), expected, absolute=1e-3
    )


def test_untrained_model_uses_eight_bits_per_byte(corpus):
    result_df = compute_code_lengths(
        corpus([]), corpus([(1, generate_text(1, 30_000))]), depth=2
    )
    assert result_df.first()["bits_per_byte"] == pytest.approx(8)


def test_unigram_scores_are_exact_with_count_buffer_overflow_and_partial_broadcast(
    corpus, monkeypatch
):
    monkeypatch.setattr(key_tables, "_TALLY_ROWS", 100)
    training_rows = make_edge_case_rows()
    held_out_rows = [(1, "W1 w2 unseen")]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_words(lower_ascii(text)), ""]
    )
    expected = []
    for doc_id, text in training_rows + held_out_rows:
        token_counts = [
            counts[token] for token in [*split_words(lower_ascii(text)), ""]
        ]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    result_df = compute_unigram_scores(
        corpus(training_rows + held_out_rows),
        corpus(training_rows),
        broadcast_bytes=5_000,
    )
    assert_same_rows(result_df.drop("text_hash"), expected)
