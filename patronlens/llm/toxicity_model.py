"""Toxicity model and training loop. A text's score is the maximum over its overlapping windows.

Labels apply to whole texts, so each training step selects the highest-scoring window of every text in the batch
and backpropagates through that window only (multiple-instance learning).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm import recurrent_network as network
from patronlens.llm.tasks import pack_runs, lengths_to_offsets, unpack_runs
from patronlens.llm.word_cache import WordCache
from patronlens.llm.word_inputs import (
    PADDING,
    TABLE_BITS,
    TABLE_WIDTH,
    WordFeatures,
    normalize_words,
    split_words,
    build_sliding_windows,
)

_CACHE_BYTES = 16 * 1024 * 1024
_WINDOW_BATCH_SIZE = 256
_VECTOR_WIDTH = 2 * TABLE_WIDTH


@dataclass(frozen=True)
class TrainingSettings:
    """Network and training hyperparameters. Each step samples `batch` texts per class."""

    window: int = 64
    stride: int = 48
    hidden: int = 12
    steps: int = 200
    batch: int = 12
    learning_rate: float = 0.02
    table_learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The embedding table for word and character features, and the network weights."""

    table: np.ndarray
    weights: network.Weights
    training: TrainingSettings

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute one logit per window. Each row of `windows` holds indices into `embeddings`."""
        batches = (
            windows[start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [
                [],
                *(
                    network.forward(
                        self.weights, *_build_window_inputs(embeddings, batch)
                    ).logits
                    for batch in batches
                ),
            ]
        )


class TextScorer:
    """Scores arrays of texts from 0 to 1, caching word embeddings across calls."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._words = WordCache(self._embed, _CACHE_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_counts = split_words(texts)
        packed_embeddings = self._words.lookup(words)
        training = self._model.training
        text_indices, windows = build_sliding_windows(
            packed_embeddings.indices.to_numpy(),
            word_counts,
            training.window,
            training.stride,
        )
        logits = self._model.logits(
            unpack_runs(packed_embeddings.dictionary, np.float32)[0].reshape(
                -1, _VECTOR_WIDTH
            ),
            windows,
        )
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_indices, network.sigmoid(logits))
        return pa.array(scores)

    def _embed(self, words: pa.Array) -> pa.Array:
        embeddings = WordFeatures.of(normalize_words(words)).embed(self._model.table)
        return pack_runs(embeddings.ravel(), np.full(len(words), _VECTOR_WIDTH))


def train(
    texts: pa.Array, is_toxic: np.ndarray, training: TrainingSettings
) -> ToxicityModel:
    """Fit a model to labelled `texts`. If either class has no text containing words, the model predicts a constant score."""
    rng = np.random.default_rng(training.seed)
    weights = network.init_weights(_VECTOR_WIDTH, training.hidden, rng)
    model = ToxicityModel(
        np.zeros((2**TABLE_BITS, TABLE_WIDTH), np.float32), weights, training
    )
    raw_words, word_counts = split_words(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (word_counts > 0))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        weights["output"][:], weights["output_bias"][:] = 0, np.log(
            (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        )
        return model

    raw_vocabulary = pc.dictionary_encode(raw_words)
    vocabulary = pc.dictionary_encode(normalize_words(raw_vocabulary.dictionary))
    documents = np.split(
        vocabulary.indices.take(raw_vocabulary.indices).to_numpy(),
        lengths_to_offsets(word_counts)[1:-1],
    )
    features = WordFeatures.of(vocabulary.dictionary)
    feature_offsets = lengths_to_offsets(features.lengths)
    model.table[:, 0] = _compute_toxicity_prior(
        *(
            _count_feature_occurrences(features, [documents[i] for i in indices])
            for indices in class_indices
        )
    )

    optimizer = network.Adam(weights)
    squared_grad_sums = np.ones(len(model.table))
    labels = np.repeat(np.float32([0, 1]), training.batch)
    for step in range(training.steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, training.batch) for indices in class_indices]
        )
        word_ids, inverse_indices = np.unique(
            np.concatenate([documents[i] for i in batch_indices]), return_inverse=True
        )
        embeddings = features.take(word_ids, feature_offsets).embed(model.table)
        text_indices, windows = build_sliding_windows(
            inverse_indices,
            word_counts[batch_indices],
            training.window,
            training.stride,
        )
        top_windows = windows[
            np.lexsort((model.logits(embeddings, windows), text_indices))[
                np.bincount(text_indices).cumsum() - 1
            ]
        ]

        cache = network.forward(
            weights, *_build_window_inputs(embeddings, top_windows), training=True
        )
        gradients, d_inputs = network.backward(
            weights, cache, network.sigmoid(cache.logits) - labels
        )
        lr_decay = 1 - step / training.steps
        optimizer.step(gradients, training.learning_rate * lr_decay)

        # Adagrad's accumulator starts at 1, so rare features get gradient-sized updates and do not overfit single texts.
        is_word = top_windows != PADDING
        active_features = features.take(word_ids[top_windows[is_word]], feature_offsets)
        active_rows, d_table = active_features.table_gradient(
            d_inputs.transpose(2, 0, 1)[is_word]
        )
        squared_grad_sums[active_rows] += (d_table**2).sum(axis=1)
        model.table[active_rows] -= (
            training.table_learning_rate
            * lr_decay
            * d_table
            / np.sqrt(squared_grad_sums[active_rows, None])
        )
    return model


def _build_window_inputs(
    embeddings: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded network inputs and the attention mask for `windows`."""
    attention_mask = windows.T != PADDING
    return (
        np.ascontiguousarray(embeddings.take(windows.T, axis=0).transpose(0, 2, 1))
        * attention_mask[:, None],
        attention_mask,
    )


def _count_feature_occurrences(
    features: WordFeatures, documents: list[np.ndarray]
) -> np.ndarray:
    """Count the references to each embedding table row in `documents`, counting each word once per document."""
    word_ids = np.concatenate([np.unique(document) for document in documents])
    return features.table_counts(np.bincount(word_ids, minlength=len(features.whole)))


def _compute_toxicity_prior(
    non_toxic_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Score each embedding table row from 0 to 1 by the confidence that it occurs almost only in toxic texts.

    Initializing one embedding dimension with this prior helps the network find the few predictive words even in a small
    sample. It is the Wilson lower bound of the row's toxic rate, rescaled from a threshold well above the base rate.
    """
    total_counts = non_toxic_counts + toxic_counts
    z = 2
    lower_bound = (
        toxic_counts
        + z**2 / 2
        - z * np.sqrt(non_toxic_counts * toxic_counts / total_counts.clip(1) + z**2 / 4)
    ) / (total_counts + z**2)
    threshold = 0.3 + 0.7 * toxic_counts.sum() / total_counts.sum()
    return ((lower_bound - threshold) / (1 - threshold)).clip(0)
