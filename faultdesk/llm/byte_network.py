"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution and global max pooling. A hidden layer maps the pooled features to a chunk logit, and
the text's logit is the mean over its chunks.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
# At least the filter width, so that every convolution window fits entirely within some chunk.
CHUNK_OVERLAP = 16

_EMBEDDING = 8
_WIDTH = 6
_FILTERS = 32
_HIDDEN = 16
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Inference batch size in chunks, chosen to keep the working set in the CPU cache.
_CHUNKS_PER_STEP = 16


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into evenly spaced, overlapping chunks. A short text is padded to one chunk."""
    padded = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(padded) - CHUNK_BYTES
    num_strides = -(-last_start // (CHUNK_BYTES - CHUNK_OVERLAP))
    return sliding_window_view(padded, CHUNK_BYTES)[
        np.arange(num_strides + 1) * last_start // max(num_strides, 1)
    ]


class ByteNetwork:
    """Model weights with the forward and backward passes. An untrained model predicts 0.5."""

    def __init__(self, rng: np.random.Generator) -> None:
        fan_in = _WIDTH * _EMBEDDING
        weights = {
            "embedding": rng.normal(0, 1, (256, _EMBEDDING)),
            "filters": rng.normal(0, 0.5 * fan_in**-0.5, (fan_in, _FILTERS)),
            "filter_bias": np.full(_FILTERS, -1.0),
            "hidden": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text, given as an array of its chunks."""
        chunks = np.concatenate(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_STEP, len(chunks), _CHUNKS_PER_STEP)
        )
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return self._combine(pooled.astype(np.float64), texts)[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        windows, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        hidden, predictions = self._combine(pooled, texts)

        grad_output = np.repeat(
            (predictions - labels) / chunk_counts / len(texts), chunk_counts
        )
        grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T
        # Max pooling propagates the gradient only to each filter's argmax window.
        rows = np.arange(len(chunks))[:, None]
        byte_ids = chunks[
            rows[..., None], max_positions[..., None] + np.arange(_WIDTH)
        ].ravel()
        grad_bytes = (grad_pooled[..., None] * weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, g, 256) for g in grad_bytes.T]
            ),
            "filters": np.einsum(
                "cfi,cf->if", windows[max_positions, rows], grad_pooled
            ),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": (pooled + weights["filter_bias"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the feature maps, indexed by position and then chunk."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1))
        feature_maps = (
            windows.reshape(-1, _WIDTH * _EMBEDDING) @ self.weights["filters"]
        )
        return windows, feature_maps.reshape(-1, len(chunks), _FILTERS)

    def _combine(
        self, pooled: np.ndarray, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations of each chunk and the probability of each text."""
        weights = self.weights
        hidden = np.tanh(
            (pooled + weights["filter_bias"]) @ weights["hidden"]
            + weights["hidden_bias"]
        )
        counts = [len(text) for text in texts]
        sums = np.bincount(
            np.repeat(np.arange(len(texts)), counts), hidden @ weights["output"]
        )
        return hidden, np.exp(
            -np.logaddexp(0, -(sums / counts + weights["output_bias"]))
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int = 600,
    texts_per_class: int = 12,
    chunks_per_text: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam. Each step samples a class-balanced batch of texts and a random
    subset of each text's chunks. Empty input returns an untrained network.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(rng)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    moment1 = dict.fromkeys(network.weights, 0.0)
    moment2 = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1) if class_indices else ():
        sampled = np.concatenate(
            [rng.choice(idx, texts_per_class) for idx in class_indices]
        )
        batch = [
            texts[i][rng.permutation(len(texts[i]))[:chunks_per_text]] for i in sampled
        ]
        lr = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(batch, labels[sampled]).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
            network.weights[name] -= (
                lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
            )
    return network
