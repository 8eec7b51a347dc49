"""Score toxicity with a recurrent network applied to overlapping sliding windows of each text.

Each word is represented by a word embedding and a character n-gram embedding. Both use feature hashing, so the model
has a fixed size and generalizes to unseen forms of a stem. A text's score is the maximum over its windows, so long
texts do not dilute toxic content. The network is trained on a bounded sample, and inference runs in each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sizes_to_run_ids,
    mix_hashes,
)
from siftline.llm.documents import (
    broadcast_with_code,
    configure_arrow_batch_size,
    text_or_empty,
)
from siftline.llm.recurrent import Adam, AttentiveGru, sigmoid
from siftline.llm.words import (
    ALPHANUMERIC_TABLE,
    SPACE,
    Words,
    byte_ngrams,
    hash_values,
    iter_text_chunks,
)
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import checkpoint

THRESHOLD = 0.5
_NGRAM_BYTES = (4, 6)
_WINDOWS_PER_BATCH = 512
# Scoring takes about 50 bytes of memory for each byte of text.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicitySettings:
    """Model architecture, training hyperparameters and training sample limits.

    Up to ``max_rows_per_class`` whole texts per label are sampled by a seeded hash, then those longer than
    ``max_sample_text_bytes`` are dropped. Neither limit applies to scoring. An embedding is trained if its G-statistic
    against the labels reaches ``min_evidence`` or half the highest G-statistic.
    """

    window_words: int = 64
    stride_words: int = 48
    table_size: int = 1 << 18
    vector_size: int = 8
    units: int = 16
    max_rows_per_class: int = 2_000
    max_sample_text_bytes: int = 16_000
    epochs: int = 10
    max_steps: int = 200
    texts_per_step: int = 32
    network_rate: float = 0.01
    table_rate: float = 1.0
    min_evidence: float = 15.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, so that no word is skipped"
            )


@dataclass(frozen=True)
class _Inputs:
    """A batch of texts as windows of indices into the batch's vocabulary, with one extra final index for padding.

    ``word_slots`` index the word embedding table. Each row of ``gram_slots`` indexes the n-gram embedding table for
    one n-gram size, with ``gram_counts`` entries per word.
    """

    windows: np.ndarray
    window_counts: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: ToxicitySettings) -> "_Inputs":
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        encoded = words.encoded()
        window_counts = (
            1
            - np.minimum(settings.window_words - words.counts, 0)
            // settings.stride_words
        )
        text_indices = sizes_to_run_ids(window_counts)
        starts = (
            words.offsets[text_indices]
            + concat_ranges(0, window_counts) * settings.stride_words
        )
        positions = starts[:, None] + np.arange(settings.window_words)
        word_ids = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))
        windows = word_ids[
            np.where(positions < words.offsets[text_indices + 1, None], positions, -1)
        ]

        # N-grams start at a word's leading space and at each letter, and are truncated after its trailing space.
        vocab = Words.of(encoded.dictionary)
        gram_counts = np.diff(vocab.bounds)
        max_len = (
            np.repeat(vocab.bounds[1:], gram_counts) - np.arange(len(vocab.data)) + 1
        ).astype(np.uint64)
        grams = byte_ngrams(np.insert(vocab.data, 0, SPACE))[:-1]
        gram_hashes = np.stack(
            [
                mix_hashes(grams << (64 - 8 * np.minimum(max_len, n)) | n)
                for n in _NGRAM_BYTES
            ]
        )

        def to_slots(hashes: np.ndarray) -> np.ndarray:
            return (hashes % settings.table_size).astype(np.intp)

        return cls(
            windows,
            window_counts,
            to_slots(hash_values(encoded.dictionary)),
            to_slots(gram_hashes),
            gram_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU classifier with word and n-gram embedding tables, which store one embedding per column."""

    settings: ToxicitySettings
    word_table: np.ndarray
    gram_table: np.ndarray
    network: AttentiveGru

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the texts of a bounded sample of ``labels`` (``doc_id``, ``toxic``).

        Labels other than 0 and 1 are ignored, conflicting labels resolve to toxic, and the sample is deduplicated.
        """
        resolved_labels = checkpoint(_resolve_labels(documents, labels))
        toxic_prior = resolved_labels.agg(
            (F.count_if(F.col("toxic") == 1) + 0.5) / (F.count("*") + 1.5)
        ).first()[0]
        sample = (
            _sample_training_data(documents, resolved_labels, settings)
            .toArrow()
            .sort_by("draw")
        )
        return cls.train(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            toxic_prior,
            settings,
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        toxic_prior: float,
        settings: ToxicitySettings,
    ) -> "ToxicityModel":
        """Train on in-memory texts with class-balanced batches, then correct the output bias for ``toxic_prior``.

        If either class is missing, training is skipped and every text scores the prior.
        """
        rng = np.random.default_rng(settings.seed)
        tables = np.zeros((2, settings.vector_size, settings.table_size), np.float32)
        model = cls(
            settings,
            *tables,
            AttentiveGru.random(2 * settings.vector_size, settings.units, rng),
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            model._descend(texts, labels, class_indices, rng)
        model.network.readout_bias += np.log(toxic_prior / (1 - toxic_prior))
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text. A text without words is scored as one window of padding."""
        inputs = _Inputs.of(texts, self.settings)
        logits = self._window_logits(self._vectors(inputs), inputs.windows)
        return sigmoid(
            np.maximum.reduceat(
                logits, sizes_to_offsets(inputs.window_counts)[:-1]
            ).astype(np.float64)
        )

    def score_column(self, spark: SparkSession, text: Column) -> Column:
        """Return a column of toxicity scores for ``text``. The model is broadcast; its settings fix its size."""
        model_bc = broadcast_with_code(spark, self)
        configure_arrow_batch_size(spark)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_text_chunks(
                (pa.record_batch({"text": texts}) for texts in batches), _CHUNK_BYTES
            ):
                yield pa.array(model_bc.value.scores(chunk["text"]))

        # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on the score.
        return toxicity.asNondeterministic()(text)

    def _vectors(self, inputs: _Inputs) -> np.ndarray:
        starts = sizes_to_offsets(inputs.gram_counts)[:-1]
        gram_sums = [
            np.add.reduceat(row[inputs.gram_slots].sum(axis=0), starts)
            for row in self.gram_table
        ]
        gram_embeddings = gram_sums / np.sqrt(inputs.gram_counts, dtype=np.float32)
        return np.pad(
            np.vstack([self.word_table[:, inputs.word_slots], gram_embeddings]).T,
            [(0, 1), (0, 0)],
        )

    def _window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        projected = self.network.project(embeddings)
        starts = range(0, len(windows), _WINDOWS_PER_BATCH)
        return np.concatenate(
            [
                self.network.logits(projected, windows[i : i + _WINDOWS_PER_BATCH])
                for i in starts
            ]
        )

    def _descend(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        class_indices: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        optimizer = Adam(self.network.arrays())
        trainable = _select_significant_features(texts, labels, settings)
        num_steps = min(
            settings.max_steps,
            settings.epochs * -(-len(labels) // settings.texts_per_step),
        )
        for step in range(num_steps):
            rows = np.concatenate(
                [
                    rng.choice(indices, settings.texts_per_step // 2)
                    for indices in class_indices
                ]
            )
            lr_scale = 1 - step / num_steps
            inputs = _Inputs.of(texts.take(rows), settings)
            network_grads, embedding_grads = self._gradients(inputs, labels[rows], rng)
            optimizer.step(network_grads.arrays(), settings.network_rate * lr_scale)
            self._move_vectors(
                inputs, -settings.table_rate * lr_scale * embedding_grads, trainable
            )

    def _gradients(
        self, inputs: _Inputs, labels: np.ndarray, rng: np.random.Generator
    ) -> tuple[AttentiveGru, np.ndarray]:
        """Compute the log loss gradients for one window per text.

        The window is sampled from the softmax of the logits, so all are explored until one emerges as the most toxic.
        """
        embeddings = self._vectors(inputs)
        logits = self._window_logits(embeddings, inputs.windows)
        ranked = np.lexsort(
            [
                logits + rng.gumbel(size=len(logits)),
                sizes_to_run_ids(inputs.window_counts),
            ]
        )
        sampled = ranked[sizes_to_offsets(inputs.window_counts)[1:] - 1]
        logit_grads = (sigmoid(logits[sampled]) - labels).astype(np.float32)
        return self.network.gradients(embeddings, inputs.windows[sampled], logit_grads)

    def _move_vectors(
        self, inputs: _Inputs, updates: np.ndarray, trainable: np.ndarray
    ) -> None:
        """Apply input embedding updates to the corresponding trainable word and n-gram table entries."""
        word_updates, gram_updates = np.hsplit(updates[:-1], 2)
        word_ids = np.flatnonzero(trainable[0, inputs.word_slots])
        np.add.at(
            self.word_table.T, inputs.word_slots[word_ids], word_updates[word_ids]
        )
        size_indices, gram_indices = np.nonzero(trainable[1, inputs.gram_slots])
        word_ids = sizes_to_run_ids(inputs.gram_counts)[gram_indices]
        scaled_updates = gram_updates[word_ids] / np.sqrt(
            inputs.gram_counts[word_ids, None], dtype="f"
        )
        np.add.at(
            self.gram_table.T,
            inputs.gram_slots[size_indices, gram_indices],
            scaled_updates,
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document: ``doc_id`` and a ``score`` from 0 to 1, which depends only on the text.

    A null text is scored as an empty string, and duplicate rows are kept. No shuffle by key is needed.
    """
    texts = repartition_to_parallelism(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id",
        model.score_column(documents.sparkSession, text_or_empty()).alias("score"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return repartition_to_parallelism(documents).where(
        model.score_column(documents.sparkSession, text_or_empty()) < threshold
    )


def _select_significant_features(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return a mask of the word and n-gram table entries that a G-test finds overrepresented in toxic texts.

    Only these are trained. The others stay zero to avoid overfitting to rare words.
    """
    doc_freq = np.zeros((2, 2, settings.table_size), np.int32)
    for row, label in enumerate(labels):
        inputs = _Inputs.of(texts[row : row + 1], settings)
        doc_freq[label, 0, inputs.word_slots] += 1
        doc_freq[label, 1, inputs.gram_slots] += 1
    observed = (
        np.stack([doc_freq, np.bincount(labels)[:, None, None] - doc_freq]) + 1e-9
    )
    expected = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(labels)
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    return (observed[0, 1] > expected[0, 1]) & (
        g_statistic >= min(settings.min_evidence, g_statistic.max() / 2)
    )


def _resolve_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one label for each labelled ``doc_id`` that exists in ``documents``."""
    return (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample texts from each class. Ids are sampled first and broadcast, so only the sampled texts are shuffled."""
    id_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    negatives, positives = (
        labels.where(F.col("toxic") == label)
        .orderBy(id_hash)
        .limit(settings.max_rows_per_class)
        for label in (0, 1)
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(negatives.unionByName(positives)), "doc_id")
        .where(F.octet_length("text") <= settings.max_sample_text_bytes)
        .select("text", "toxic", F.xxhash64("doc_id", "text").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(2 * settings.max_rows_per_class)
    )
