"""A byte-level convolutional text classifier in NumPy.

Filters of several widths slide over a fixed-length window, followed by max pooling, ReLU and a
softmax layer. The input is one-hot, so each convolution is a sum of table lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from forgepulse.llm import arrays

WINDOW_BYTES = 64
PADDING = ord(" ")
WINDOWS_PER_BATCH = 128


@dataclass
class ByteNetwork:
    """A CNN with one (width, 256, filters) kernel per filter width and a dense output layer."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ) -> Self:
        """Create a randomly initialized network with `num_filters` filters of each width."""
        kernels = [
            0.1 * rng.standard_normal((width, 256, num_filters), np.float32)
            for width in widths
        ]
        weights = 0.1 * rng.standard_normal(
            (len(widths) * num_filters, num_classes), np.float32
        )
        return cls(kernels, weights, np.zeros(num_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable arrays, in the same order as `gradients`."""
        return [*self.kernels, self.weights, self.biases]

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted mean over its windows.

        Empty texts get all zeros.
        """
        data, offsets = arrays.flatten_strings(texts)
        sizes = np.diff(offsets)
        num_windows = -(-sizes // WINDOW_BYTES)
        rows = arrays.segment_ids(num_windows)
        starts = offsets[rows] + WINDOW_BYTES * arrays.concat_ranges(
            np.zeros_like(num_windows), num_windows
        )
        lengths = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
        totals = np.zeros((len(texts), len(self.biases)))
        for batch_start in range(0, len(rows), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = extract_windows(data, starts[batch], lengths[batch])
            probabilities = self._softmax(self._pool(self._convolve(windows)))
            np.add.at(totals, rows[batch], probabilities * lengths[batch, None])
        return totals / np.maximum(sizes, 1)[:, None]

    def fit(
        self, texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Train with Adam on random crops of non-empty texts.

        About half of the crops are shorter than a full window, so the model handles short texts.
        """
        data, offsets = arrays.flatten_strings(texts)
        sizes = np.diff(offsets)
        moments = [np.zeros((2, *param.shape), np.float32) for param in self.parameters]
        for step in range(1, steps + 1):
            rows = rng.integers(len(texts), size=WINDOWS_PER_BATCH)
            lengths = np.minimum(
                rng.integers(4, 2 * WINDOW_BYTES, len(rows)), WINDOW_BYTES
            )
            lengths = np.minimum(lengths, sizes[rows])
            starts = offsets[rows] + rng.integers(sizes[rows] - lengths + 1)
            gradients = self.gradients(
                extract_windows(data, starts, lengths), labels[rows]
            )
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (mean, mean_square) in zip(
                self.parameters, gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-6)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients. Max pooling backpropagates only to the argmax."""
        feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        logit_grads = (self._softmax(pooled) - np.eye(len(self.biases))[labels]) / len(
            labels
        )
        pooled_grads = np.split(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.kernels), axis=1
        )
        kernel_grads = [np.zeros(kernel.shape) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            examples, filters = np.indices(max_positions.shape)
            for tap, tap_grad in enumerate(kernel_grad):
                np.add.at(
                    tap_grad,
                    (windows[max_positions + tap, examples], filters),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (position, window, filter) per filter width."""
        feature_maps = []
        for kernel in self.kernels:
            num_positions = len(windows) - len(kernel) + 1
            feature_map = kernel[0].take(windows[:num_positions], axis=0)
            for tap in range(1, len(kernel)):
                feature_map += kernel[tap].take(
                    windows[tap : tap + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    @staticmethod
    def _pool(feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.hstack(
            [feature_map.max(axis=0, initial=0) for feature_map in feature_maps]
        )

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(
            logits - logits.max(axis=1, keepdims=True), dtype=np.float64
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of `data` padded to `WINDOW_BYTES`, with shape (position, window)."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    window_bytes = data.take(starts + positions, mode="clip")
    return np.where(positions < lengths, window_bytes, PADDING).astype(np.intp)
