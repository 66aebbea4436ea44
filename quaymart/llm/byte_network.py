"""A byte-level convolutional network with filters of several widths, max pooling and a softmax layer.

The input is one-hot, so a filter is a table of 256 weights for each of its positions, and convolution
is a sum of table lookups. Windows are the columns of a zero-padded byte matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quaymart.llm.arrays import sizes_to_offsets

_WINDOW_BATCH_SIZE = 256
_TRUNCATED_FRACTION = 0.3


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. A large set of languages needs more filters and steps."""

    window_bytes: int = 64
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 1_200
    windows_per_step: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN: one (width, 256, filters) array per width in `filters`, plus softmax `weights` and `bias`."""

    window_bytes: int
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window. Filters are quantized to int16 for speed."""
        pooled = []
        for kernel in self.filters:
            scale = np.float32(np.abs(kernel).max() * len(kernel) / 32_000)
            quantized = np.rint(kernel / scale).astype(np.int16)
            batches = np.split(
                windows,
                range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE),
                axis=1,
            )
            pooled.append(
                np.concatenate(
                    [_convolve(quantized, batch).max(axis=0) for batch in batches]
                )
                * scale
            )
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean log loss and its gradient with respect to each of the `parameters`."""
        rows = np.arange(len(labels))
        feature_maps = [_convolve(kernel, windows) for kernel in self.filters]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        errors = self._softmax(features)
        loss = -np.log(np.maximum(errors[rows, labels], 1e-30)).mean()
        errors[rows, labels] -= 1
        errors /= len(labels)

        kernel_grads = []
        pooled_grads = np.hsplit(
            errors @ self.weights.T * (features > 0), len(self.filters)
        )
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads, strict=True
        ):
            # Max pooling passes the gradient only to the bytes at a filter's maximum activation.
            offsets = np.arange(len(kernel))[:, None, None]
            argmax_bytes = windows[feature_map.argmax(axis=0) + offsets, rows[:, None]]
            flat_indices = np.ravel_multi_index(
                (offsets, argmax_bytes, np.arange(kernel.shape[2])), kernel.shape
            )
            flat_grad = np.bincount(
                flat_indices.ravel(),
                np.tile(pooled_grad.ravel(), len(kernel)),
                kernel.size,
            )
            kernel_grads.append(flat_grad.reshape(kernel.shape).astype(kernel.dtype))
        return loss, [*kernel_grads, features.T @ errors, errors.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    output_length = len(windows) - len(kernel) + 1
    byte_indices = np.ascontiguousarray(windows, np.intp)
    feature_map = kernel[0].take(byte_indices[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            byte_indices[offset : offset + output_length], axis=0
        )
    return feature_map


def split_into_windows(
    texts: Sequence[bytes], window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded windows covering all bytes (at least one per text) and each text's first window index."""
    counts = [max(1, -(-len(text) // window_bytes)) for text in texts]
    padded = b"".join(
        text.ljust(count * window_bytes, b"\0")
        for text, count in zip(texts, counts, strict=True)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, window_bytes).T,
        sizes_to_offsets(counts)[:-1],
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, num_classes: int, design: NetworkConfig
) -> ByteNetwork:
    """Train with Adam on random windows of the texts. Some windows are truncated to simulate short texts."""
    rng = np.random.default_rng(design.seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [
        init_weights(width, 256, design.filters_per_width) for width in design.widths
    ]
    weights = init_weights(len(filters) * design.filters_per_width, num_classes)
    network = ByteNetwork(
        design.window_bytes, filters, weights, np.zeros(num_classes, np.float32)
    )
    means, mean_squares = (
        [np.zeros_like(param) for param in network.parameters] for _ in range(2)
    )

    text_bytes = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    lengths = np.array(list(map(len, texts)))
    text_offsets = sizes_to_offsets(lengths)
    positions = np.arange(design.window_bytes)[:, None]
    for step in range(1, design.steps + 1):
        text_ids = rng.integers(len(texts), size=design.windows_per_step)
        truncated_size = rng.integers(
            design.window_bytes // 8, design.window_bytes, len(text_ids)
        )
        size = np.where(
            rng.random(len(text_ids)) < _TRUNCATED_FRACTION,
            truncated_size,
            design.window_bytes,
        )
        size = np.minimum(size, lengths[text_ids])
        start = text_offsets[text_ids] + rng.integers(lengths[text_ids] - size + 1)
        _, grads = network.gradients(
            text_bytes[np.where(positions < size, start + positions, -1)],
            labels[text_ids],
        )

        rate = (
            design.learning_rate
            * (1 - (step - 1) / design.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, mean, mean_square in zip(
            network.parameters, grads, means, mean_squares, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.01 * (grad**2 - mean_square)
            param -= rate * mean / (np.sqrt(mean_square) + 1e-8)
    return network
