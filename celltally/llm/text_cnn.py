"""A convolutional text classifier over hashed words (based on Kim, "Convolutional Neural Networks for Sentence
Classification"), small enough to train in NumPy and distribute to every executor.

Words use hash embeddings (Svenstrup et al.): a hash selects a vector from a shared pool, and a learned importance
weight scales it. Different words therefore activate different filters, even if only their stem was seen in training,
so max pooling can distinguish several predictive words from a single isolated match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from celltally.llm.words import LOWER_ALPHANUMERIC, Words

BUCKET_BITS = 31
STEM_BYTES = 6
_WINDOW_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. `max_buckets` bounds the model size by capping the weighted hash buckets.

    During training, a `word_dropout` fraction of words fall back to their stems, so stems generalize to unseen words.
    """

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    shared_vectors: int = 16
    max_buckets: int = 65_536
    epochs: int = 4
    min_updates: int = 400
    batch_size: int = 32
    learning_rate: float = 0.05
    word_dropout: float = 0.5
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and return the words with two hash buckets each: one for the word and one for its stem."""
    words = Words.of(texts, LOWER_ALPHANUMERIC)
    hashes = np.column_stack([words.hashes(), ~words.hashes(STEM_BYTES)])
    return words, (hashes >> (64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class TextCnn:
    """A text CNN that embeds each word as a shared vector scaled by the larger of its word and stem importance.

    `importance` has one weight per entry in `buckets`, plus a trailing zero for unknown buckets and padding.
    Each filter's activations are max-pooled over the text. Filters are stored at the maximum width, with narrower
    ones zero-padded.
    """

    buckets: np.ndarray
    importance: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability for each text, without truncation."""
        words, buckets = hash_words(texts)
        pooled = (
            self._pool(self.condensed(indices))[0]
            for indices in words.by_text(self.rows_of(buckets))
        )
        return pa.array(
            [self._probability(features) for features in pooled], pa.float64()
        )

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return three lookup indices per word: word importance, stem importance and shared vector."""
        importance_indices = pc.index_in(
            buckets.ravel(), pa.array(self.buckets)
        ).fill_null(len(self.buckets))
        return np.column_stack(
            [
                importance_indices.to_numpy().reshape(-1, 2),
                buckets[:, 0] % len(self.vectors),
            ]
        )

    def condensed(self, indices: np.ndarray) -> np.ndarray:
        """Pad a text's lookup indices and shorten runs of unknown words to fit within the filter width.

        Unknown words have zero embeddings, so every distinct convolution window is preserved.
        """
        width = self.filters.shape[1]
        unknown_index = len(self.buckets)
        known_positions = np.flatnonzero(
            (indices[:, 0] != unknown_index) | (indices[:, 1] != unknown_index)
        )
        new_positions = (
            width
            - 1
            + np.cumsum(
                np.minimum(np.diff(known_positions, prepend=known_positions[:1]), width)
            )
        )
        compacted = np.full(
            (new_positions.max(initial=0) + 1 + width, 3),
            (unknown_index, unknown_index, 0),
            indices.dtype,
        )
        compacted[new_positions] = indices[known_positions]
        return compacted

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.importance[:-1],
            self.vectors,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each of `parameters`, given `condensed` texts."""
        grad_importance = np.zeros_like(self.importance)
        grad_vectors, grad_filters, grad_filter_bias, grad_output, grad_output_bias = (
            np.zeros_like(parameter) for parameter in self.parameters()[1:]
        )
        for indices, label in zip(texts, labels):
            features, positions = self._pool(indices)
            grad_logit = (self._probability(features) - label) / len(texts)
            grad_activations = (grad_logit * self.output * (features > 0))[
                :, None, None
            ]
            max_windows = indices[positions[:, None] + np.arange(self.filters.shape[1])]
            importance_indices = self._deciding(max_windows)
            vector_indices = max_windows[..., 2]
            grad_embeddings = (grad_activations * self.filters).astype(
                grad_vectors.dtype
            )
            grad_output_bias += grad_logit
            grad_output += grad_logit * features
            grad_filter_bias += grad_activations.ravel()
            grad_filters += grad_activations * self._embed(max_windows)
            np.add.at(
                grad_vectors,
                vector_indices,
                grad_embeddings * self.importance[importance_indices, None],
            )
            np.add.at(
                grad_importance,
                importance_indices,
                (grad_embeddings * self.vectors[vector_indices]).sum(axis=-1),
            )
        return [
            grad_importance[:-1],
            grad_vectors,
            grad_filters * (self.filters != 0),
            grad_filter_bias,
            grad_output,
            grad_output_bias,
        ]

    def _deciding(self, indices: np.ndarray) -> np.ndarray:
        word_indices = indices[..., 0]
        stem_indices = indices[..., 1]
        return np.where(
            self.importance[word_indices] > self.importance[stem_indices],
            word_indices,
            stem_indices,
        )

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.importance[self._deciding(indices), None] * self.vectors.take(
            indices[..., 2], axis=0
        )

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and its position in the text."""
        n_filters, width, dimensions = self.filters.shape
        pooled = np.zeros(n_filters)
        positions = np.zeros(n_filters, np.int64)
        for start in range(0, len(indices) - width + 1, _WINDOW_BATCH_SIZE):
            embeddings = self._embed(
                indices[start : start + _WINDOW_BATCH_SIZE + width - 1]
            ).ravel()
            windows = np.ascontiguousarray(
                sliding_window_view(embeddings, width * dimensions)[::dimensions]
            )
            activations = self.filters.reshape(n_filters, -1) @ windows.T
            batch_argmax = activations.argmax(axis=1)
            batch_max = (
                activations[np.arange(n_filters), batch_argmax] + self.filter_bias
            )
            pooled, positions = np.maximum(batch_max, pooled), np.where(
                batch_max > pooled, start + batch_argmax, positions
            )
        return pooled, positions

    def _probability(self, features: np.ndarray) -> float:
        return float(
            0.5 + 0.5 * np.tanh((features @ self.output + self.output_bias[0]) / 2)
        )


def train_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the network with Adagrad on `hash_words` buckets. If either class is missing, the model scores near 0."""
    rng = np.random.default_rng(settings.seed)
    if labels.all() or not labels.any():
        return _initialize_model(np.empty(0, np.int32), np.empty(0), settings, rng)
    model = _initialize_model(
        *_select_predictive_buckets(texts, labels, settings.max_buckets), settings, rng
    )
    encoded_texts = [model.condensed(model.rows_of(text)) for text in texts]
    epochs = max(
        settings.epochs, -(-settings.min_updates * settings.batch_size // len(texts))
    )
    sample_order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    accumulators = [np.full_like(parameter, 1e-3) for parameter in model.parameters()]
    for batch in np.array_split(
        sample_order, max(len(sample_order) // settings.batch_size, 1)
    ):
        inputs = [
            _apply_word_dropout(
                encoded_texts[index], len(model.buckets), settings.word_dropout, rng
            )
            for index in batch
        ]
        gradients = model.gradients(inputs, labels[batch].astype(float))
        for parameter, gradient, accumulator in zip(
            model.parameters(), gradients, accumulators
        ):
            accumulator += gradient**2
            parameter -= settings.learning_rate * gradient / np.sqrt(accumulator)
    return model


def _apply_word_dropout(
    indices: np.ndarray, unknown_index: int, rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `indices` in which each word with a known stem is masked as unknown with probability `rate`."""
    indices = indices.copy()
    indices[(indices[:, 1] != unknown_index) & (rng.random(len(indices)) < rate), 0] = (
        unknown_index
    )
    return indices


def _select_predictive_buckets(
    texts: Sequence[np.ndarray], labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with the positive class and their association strength (0 to 1).

    If every word had an importance weight, max pooling would overfit by memorizing a rare word from each training text.
    """
    positive_buckets, negative_buckets = (
        np.sort(
            np.concatenate(
                [
                    np.unique(text)
                    for text, label in zip(texts, labels)
                    if label == target_label
                ]
            )
        )
        for target_label in (True, False)
    )
    buckets, positive_counts = np.unique(positive_buckets, return_counts=True)
    vocab_size = max(len(buckets), np.count_nonzero(np.diff(negative_buckets)))
    buckets = buckets[positive_counts > 1]
    positive_counts = positive_counts[positive_counts > 1]
    total_counts = (
        positive_counts
        + np.searchsorted(negative_buckets, buckets, "right")
        - np.searchsorted(negative_buckets, buckets)
    )
    base_rate = (len(positive_buckets) + 1) / (
        len(positive_buckets) + len(negative_buckets) + 2
    )
    positive_rate = np.clip(positive_counts / total_counts, 1e-9, 1 - 1e-9)
    scores = total_counts * (
        positive_rate * np.log(positive_rate / base_rate)
        + (1 - positive_rate) * np.log((1 - positive_rate) / (1 - base_rate))
    )
    # Normalize by the approximate maximum log-likelihood ratio that any bucket would reach by chance.
    scores = np.where(positive_rate > base_rate, scores, 0) / np.log(vocab_size + 2)
    selected = np.argsort(-scores, kind="stable")[
        : min(max_buckets, np.count_nonzero(scores > 0.5))
    ]
    return (
        buckets[selected],
        (np.minimum(scores - 0.5, 1) * (positive_rate - base_rate) / (1 - base_rate))[
            selected
        ],
    )


def _initialize_model(
    buckets: np.ndarray,
    initial_importance: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize a model with the given importance. Vectors and filters start near an axis, assigned round-robin."""

    def init_weights(count: int, *inner_shape: int) -> np.ndarray:
        weights = rng.normal(
            0, 0.02, (count, *inner_shape, settings.dimensions)
        ).astype(np.float32)
        weights[np.arange(count), ..., np.arange(count) % settings.dimensions] += 1
        return weights

    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = init_weights(len(widths), widths.max())
    filters /= widths[:, None, None]
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    importance = np.append(initial_importance, 0).astype(np.float32)
    vectors = init_weights(settings.shared_vectors)
    output_weights = np.full(
        len(widths), 1 / sum(1 / width for width in settings.widths)
    )
    return TextCnn(
        buckets,
        importance,
        vectors,
        filters,
        np.zeros(len(widths)),
        output_weights,
        np.array([-4.0]),
    )
