"""A small byte-level convolutional text classifier, implemented in NumPy.

Bytes are embedded and split into overlapping chunks, so that every window of ``WIDTH`` bytes falls in exactly one
chunk. Each filter is max-pooled within each chunk. The mean across chunks measures how widespread a pattern is, and
the maximum detects whether it occurs at all. A logistic output layer combines both into one probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import lengths_to_offsets, concat_ranges

WIDTH = 5
STRIDE = 128

_CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters."""

    embedding: int = 8
    filters: int = 32
    steps: int = 200
    texts_per_step: int = 32
    learning_rate: float = 0.05
    seed: int = 0


class ByteCnn(NamedTuple):
    """The weights of a byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each whole text. An empty text is treated as one chunk of padding."""
        chunks, offsets = _chunk_texts(texts)
        pooled = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        return self._head(np.maximum(pooled + self.filter_bias, 0), offsets)[1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteCnn":
        """Compute the mean cross-entropy gradients, backpropagating only through the bytes selected by max pooling."""
        chunks, offsets = _chunk_texts(texts)
        max_indices = np.concatenate(
            [responses.argmax(axis=0) for responses in self._responses(chunks)]
        )
        selected_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            max_indices[..., None] + np.arange(WIDTH),
        ]
        inputs = self.embedding[selected_bytes].reshape(*max_indices.shape, -1)
        activations = np.maximum(
            np.einsum("cfi,if->cf", inputs, self.filters) + self.filter_bias, 0
        )
        features, probabilities = self._head(activations, offsets)

        grad_logits = (probabilities - labels) / len(texts)
        chunk_counts = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        mean_weights, max_weights = np.split(self.output, 2)
        is_maximum = activations == np.split(features, 2, axis=1)[1][text_idx]
        tie_counts = np.add.reduceat(is_maximum, offsets[:-1], dtype=np.int64)[text_idx]
        grad_pooled = (
            grad_logits[text_idx, None]
            * (
                mean_weights / chunk_counts[text_idx, None]
                + max_weights * is_maximum / tie_counts
            )
            * (activations > 0)
        )
        grad_inputs = (grad_pooled[..., None] * self.filters.T).reshape(
            selected_bytes.size, -1
        )
        return ByteCnn(
            embedding=np.stack(
                [
                    np.bincount(selected_bytes.ravel(), column, 256)
                    for column in grad_inputs.T
                ],
                axis=1,
            ),
            filters=np.einsum("cfi,cf->if", inputs, grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            output=grad_logits @ features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter), in batches sized to fit the CPU cache."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            windows = sliding_window_view(
                chunks[start : start + _CHUNKS_PER_BATCH].T, WIDTH, axis=0
            )
            inputs = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
            yield (inputs @ self.filters).reshape(STRIDE, windows.shape[1], -1)

    def _head(
        self, activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        means = (
            np.add.reduceat(activations, offsets[:-1], dtype=np.float64)
            / np.diff(offsets)[:, None]
        )
        features = np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
        return features, 0.5 + 0.5 * np.tanh(
            (features @ self.output + self.output_bias) / 2
        )


def init_model(config: TrainingConfig) -> ByteCnn:
    """Initialize random embeddings and filters and a zero output layer, so every text starts at probability 0.5."""
    rng = np.random.default_rng(config.seed)
    fan_in = WIDTH * config.embedding
    return ByteCnn(
        embedding=rng.normal(0, 0.3, (256, config.embedding)).astype(np.float32),
        filters=rng.normal(0, fan_in**-0.5, (fan_in, config.filters)).astype(
            np.float32
        ),
        filter_bias=np.zeros(config.filters, np.float32),
        output=np.zeros(2 * config.filters, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ByteCnn:
    """Train with Adam on random mini-batches with linear learning rate decay. Deterministic for a given input and seed."""
    model = init_model(config)
    rng = np.random.default_rng(config.seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if texts else 0):
        batch_indices = rng.integers(len(texts), size=config.texts_per_step)
        gradients = model.gradients(
            [texts[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad texts with zeros and split them into overlapping chunks. Return the chunks and per-text chunk offsets."""
    chunk_counts = np.array([max(-(-len(text) // STRIDE), 1) for text in texts])
    padded_sizes = chunk_counts * STRIDE + WIDTH - 1
    padded = np.frombuffer(
        b"".join(text.ljust(size, b"\0") for text, size in zip(texts, padded_sizes)),
        np.uint8,
    )
    starts = np.repeat(
        lengths_to_offsets(padded_sizes)[:-1], chunk_counts
    ) + STRIDE * concat_ranges(0, chunk_counts)
    return sliding_window_view(padded, STRIDE + WIDTH - 1)[starts], lengths_to_offsets(
        chunk_counts
    )
