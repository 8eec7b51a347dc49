"""Toxic terms in these tests are made-up placeholder words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from siftline.llm.recurrent import AttentiveGru
from siftline.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
)
from siftline.sources.tables import create_literal_table
from tests.llm.corpus import make_edge_case_rows, preserves_input_columns, generate_text
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = ToxicitySettings(
    window_words=16, stride_words=12, table_size=1 << 15, max_rows_per_class=150
)


def generate_toxic_text(seed: int, suffix: str) -> str:
    words = generate_text(seed, 40).split()
    words.insert(random.Random(seed).randrange(41), f"grumble{suffix}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (
            n,
            (
                generate_toxic_text(n, "abcde"[n % 5])
                if n % 4 == 0
                else generate_text(n, 41)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9001, 0),
        (5_000, 1),
    ]
    documents_df = create_literal_table(
        spark, rows + make_edge_case_rows(), "doc_id long, text string"
    )
    return ToxicityModel.fit(
        documents_df,
        create_literal_table(spark, labels, "doc_id long, toxic int"),
        SMALL_MODEL_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [array.shape for array in AttentiveGru.random(3, 2, rng).arrays()]
    network = AttentiveGru(*(rng.normal(size=shape) for shape in shapes))
    embeddings = rng.normal(size=(6, 3))
    d_logits = rng.normal(size=4)
    windows = rng.integers(6, size=(4, 5))
    d_network, d_embeddings = network.gradients(embeddings, windows, d_logits)

    def compute_perturbed_loss(array: np.ndarray, delta: np.ndarray) -> float:
        array += delta
        loss = d_logits @ network.logits(network.project(embeddings), windows)
        array -= delta
        return loss

    for array, gradient in zip(
        [*network.arrays(), embeddings], [*d_network.arrays(), d_embeddings]
    ):
        delta = rng.normal(size=array.shape) * 1e-7
        central_difference = (
            compute_perturbed_loss(array, delta) - compute_perturbed_loss(array, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_classifies_held_out_texts_with_unseen_toxic_variants(model):
    toxic_scores = model.scores(
        pa.array([generate_toxic_text(n, "xyz"[n % 3]) for n in range(1_000, 1_100)])
    )
    clean_scores = model.scores(
        pa.array([generate_text(n, 200) for n in range(2_000, 2_100)])
    )
    assert (toxic_scores >= 0.5).mean() >= 0.95 and (clean_scores < 0.5).mean() >= 0.98


def test_scores_every_window_of_long_text(model):
    words = generate_text(7, 20_001).split()
    texts = [
        " ".join([*words[:index], "GrumbleA!", *words[index:]])
        for index in (0, 15, 16, 9_999, 20_000, 20_001)
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).all()


def test_scores_edge_case_rows_and_drops_only_toxic_rows(model, corpus):
    rows = [
        *make_edge_case_rows(),
        (9004, generate_toxic_text(1, "a")),
        (None, generate_toxic_text(2, "b")),
    ]
    expected = [
        (doc_id, float(model.scores(pa.array([text or ""]))[0]))
        for doc_id, text in rows
    ]
    assert_same_rows(score_toxicity(corpus(rows), model), expected, absolute=1e-5)
    clean_rows = drop_toxic(corpus(rows), model).collect()
    assert_same_rows([row[:2] for row in clean_rows], make_edge_case_rows())
    assert preserves_input_columns(clean_rows, corpus(rows))


def test_single_class_model_predicts_smoothed_class_prior(corpus, table):
    model = ToxicityModel.fit(
        corpus([(1, "a"), (2, "b")]),
        table("doc_id long, toxic int", (1, 0), (2, 0)),
        SMALL_MODEL_SETTINGS,
    )
    assert model.scores(pa.array(["", "anything"])) == pytest.approx([0.5 / 3.5] * 2)
