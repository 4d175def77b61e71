"""A convolutional text classifier: hashed word embeddings, filters of several widths, and max pooling."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardstar.llm.batches import offsets, split_by_size, concat_ranges
from wardstar.llm.words import ALPHANUMERIC, Words, splitmix64_mix

BUCKET_BITS = 20
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4

# Prefix lengths in bytes. A word's embedding is the sum of its whole-word and prefix embeddings, so the model
# generalises to inflected forms.
PREFIX_SIZES = (4, 5)

# Features that occur in fewer training texts keep a zero embedding, like unseen features.
MIN_DOC_FREQUENCY = 3

_SPAN = max(FILTER_WIDTHS)


@dataclass(frozen=True)
class Features:
    """Embedding row indices for each position in a batch of texts. Each text is right-padded with index 0."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Features:
        words = Words(texts, ALPHANUMERIC, lower_case=True)
        lengths = words.counts + _SPAN
        hashes = [
            words.hashes(),
            *(
                splitmix64_mix(~(words.prefixes(size) << np.uint64(size)))
                for size in PREFIX_SIZES
            ),
        ]
        rows = np.zeros((len(hashes), lengths.sum()), np.int32)
        positions = concat_ranges(offsets(lengths)[:-1], words.counts)
        for row, hash_values in zip(rows, hashes):
            row[positions] = 1 + (hash_values >> np.uint64(64 - BUCKET_BITS))
        return cls(rows, lengths)

    @classmethod
    def joined(cls, batches: list[Features]) -> Features:
        return cls(
            np.hstack([batch.rows for batch in batches]),
            np.hstack([batch.lengths for batch in batches]),
        )

    @property
    def starts(self) -> np.ndarray:
        return offsets(self.lengths)[:-1]

    def take(self, indices: np.ndarray) -> Features:
        return Features(
            self.rows[:, concat_ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )


@dataclass(frozen=True)
class TextCnn:
    """Text CNN parameters. `filters` has shape (positions, filters, dimensions); narrower filters end in zero padding."""

    embeddings: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text in a binary array."""
        features = Features.of(texts)
        return self.probabilities(
            np.maximum.reduceat(self.convolve(features)[1], features.starts, axis=1)
        )

    def convolve(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding at each position and each filter's activation for the window starting there."""
        embedded = sum(self.embeddings.take(row, axis=0) for row in features.rows)
        n_windows = len(embedded) - _SPAN + 1
        activations = sum(
            taps @ embedded[shift : shift + n_windows].T
            for shift, taps in enumerate(self.filters)
        )
        # Mask windows that start in the padding, as they would overlap the next text. The zeros act as a ReLU when pooled.
        activations[
            :,
            concat_ranges(
                features.starts[1:] - _SPAN, np.full(len(features.lengths) - 1, _SPAN)
            ),
        ] = 0
        return embedded, activations

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.weights.astype(np.float64) @ pooled + self.bias) / 2
        )


def _compute_feature_stats(
    features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency and its association with the positive class.

    Association is based on the Wilson lower bound of the positive rate among texts containing the feature,
    minus the overall positive rate. It is zero for nearly every feature that is independent of the label.
    """
    doc_freq, pos_freq = np.zeros((2, (1 << BUCKET_BITS) + 1))
    for start, stop in split_by_size(features.lengths, 1 << 18):
        batch = features.take(np.arange(start, stop))
        pairs = np.sort(
            (np.repeat(np.arange(start, stop), batch.lengths) << 32) | batch.rows,
            axis=None,
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        doc_freq += np.bincount(pairs & 0xFFFFFFFF, minlength=len(doc_freq))
        pos_freq += np.bincount(pairs & 0xFFFFFFFF, labels[pairs >> 32], len(doc_freq))
    doc_freq[0] = pos_freq[0] = 0
    z = 2.5
    margin = z * np.sqrt(
        pos_freq * (doc_freq - pos_freq) / np.maximum(doc_freq, 1) + z * z / 4
    )
    lower_bound = (pos_freq + z * z / 2 - margin) / (doc_freq + z * z)
    return doc_freq, np.maximum(lower_bound - labels.mean(), 0) / (1 - labels.mean())


def compute_gradients(
    model: TextCnn, batch: Features, labels: np.ndarray
) -> tuple[np.ndarray, TextCnn]:
    """Return the embedding rows in the max-pooled windows, and log-loss gradients for them and all other parameters."""
    embedded, activations = model.convolve(batch)
    spans = pairwise(offsets(batch.lengths))
    max_indices = np.stack(
        [start + activations[:, start:stop].argmax(axis=1) for start, stop in spans],
        axis=1,
    )
    pooled = np.take_along_axis(activations, max_indices, axis=1)
    grad_logits = (model.probabilities(pooled) - labels) / len(labels)
    grad_pooled = np.outer(model.weights, grad_logits) * (pooled > 0)
    windows = max_indices + np.arange(_SPAN)[:, None, None]
    grad_windows = np.einsum("ft,sfd->sftd", grad_pooled, model.filters)
    rows, inverse = np.unique(batch.rows[:, windows], return_inverse=True)
    grad_embeddings = np.zeros((len(rows), DIMENSIONS))
    np.add.at(grad_embeddings, inverse, grad_windows)
    grad_filters = np.einsum("ft,sftd->sfd", grad_pooled, embedded[windows])
    return rows, TextCnn(
        grad_embeddings,
        grad_filters,
        pooled @ grad_logits,
        grad_logits.sum(keepdims=True),
    )


def train(
    features: Features,
    labels: np.ndarray,
    epochs: int = 4,
    min_steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    dropout: float = 0.2,
    seed: int = 0,
) -> TextCnn:
    """Train by backpropagation with RMSProp. If a class is missing, the model predicts the smoothed positive rate.

    Max pooling passes a gradient to only one window per filter, so rare predictive words are seldom learnt from a
    random initialisation. The first embedding dimension is therefore initialised from each feature's association
    with the positive class. Word dropout prevents the strongest word in a text from masking the others.
    """
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = (np.arange(_SPAN)[:, None] < widths)[:, :, None]
    model = TextCnn(
        embeddings=np.zeros(((1 << BUCKET_BITS) + 1, DIMENSIONS), np.float32),
        filters=(
            rng.normal(0, 0.1, (_SPAN, len(widths), DIMENSIONS)) * filter_mask
        ).astype(np.float32),
        weights=np.full(len(widths), 0.5),
        bias=np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)]),
    )
    if labels.sum() in (0, len(labels)):
        return model
    doc_freq, association = _compute_feature_stats(features, labels)
    model.embeddings[:, 0] = association / max(association.max(), 0.1)
    model.filters[0, :, 0] = 1
    model.bias[:] -= 2

    n_steps = max(min_steps, epochs * len(labels) // batch_size)
    mean_squares = {"filters": 0.0, "weights": 0.0, "bias": 0.0}
    for step in range(n_steps):
        batch_indices = rng.integers(len(labels), size=batch_size)
        batch = features.take(batch_indices)
        batch.rows[:, rng.random(batch.rows.shape[1]) < dropout] = 0
        rows, gradient = compute_gradients(model, batch, labels[batch_indices])
        gradient.filters[:] *= filter_mask
        lr = learning_rate * (1 - step / n_steps)
        model.embeddings[rows] -= (
            lr * gradient.embeddings * (doc_freq[rows, None] >= MIN_DOC_FREQUENCY)
        )
        for name, mean_square in mean_squares.items():
            mean_squares[name] = (
                0.95 * mean_square + 0.05 * getattr(gradient, name) ** 2
            )
            getattr(model, name)[:] -= (
                lr * getattr(gradient, name) / (np.sqrt(mean_squares[name]) + 1e-4)
            )
    return model
