"""A small convolutional network over bytes: filters of several widths, max pooling and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from beamledger.llm.batches import Ragged, concat_ranges

_PADDING = 256

# Small enough for a batch's activations to fit in a CPU core's cache.
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. ``filters`` is the number of filters per width in ``widths``."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    embedding: int = 8
    window: int = 64
    steps: int = 1_200
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """Classifies fixed-size byte windows, and whole texts by averaging over their windows.

    Filters of all widths share one matrix, with the narrower ones zero-padded, so convolving a batch of windows
    takes a single matrix multiplication.
    """

    def __init__(self, classes: int, settings: NetworkSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        self.settings = settings
        self.reach = max(settings.widths)
        self.mask = (
            np.repeat(np.arange(self.reach), settings.embedding)[:, None] < widths
        )
        initial_weights = {
            "embedding": rng.normal(size=(_PADDING + 1, settings.embedding)),
            "filters": rng.normal(size=self.mask.shape)
            * self.mask
            / np.sqrt(self.mask.sum(axis=0)),
            "thresholds": np.zeros(len(widths)),
            "output": np.zeros((len(widths), classes)),
            "bias": np.zeros(classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def fit(self, texts: Ragged, labels: np.ndarray) -> ByteNetwork:
        """Train with Adam on random windows of non-empty texts, using class-balanced sampling.

        A quarter of the windows are randomly truncated so that the network also learns to classify short texts.
        """
        settings, sizes = self.settings, texts.sizes
        rng = np.random.default_rng(settings.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (settings.steps, _BATCH_WINDOWS),
            p=sample_weights / sample_weights.sum(),
        )
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, rows in enumerate(batches, 1):
            starts = texts.offsets[rows] + rng.integers(
                np.maximum(1, sizes[rows] - settings.window)
            )
            is_truncated = rng.random(len(rows)) < 0.25
            lengths = np.where(
                is_truncated,
                rng.integers(1, settings.window + 1, len(rows)),
                sizes[rows],
            )
            windows = self._windows(
                texts.values,
                starts,
                np.minimum(starts + lengths, texts.offsets[rows + 1]),
            )
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for name, gradient in self.gradients(windows, labels[rows]).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denominator = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (
                    learning_rate * exp_avg[name] / (1 - 0.9**step) / denominator
                )
        return self

    def classify_texts(self, texts: Ragged) -> np.ndarray:
        """Return each text's class probabilities as the mean over its windows, weighted by byte count."""
        window_size = self.settings.window
        window_counts = -(-texts.sizes // window_size)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_ids] + window_size * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = texts.offsets[text_ids + 1]
        window_weights = np.minimum(window_size, ends - starts) / texts.sizes[text_ids]
        probabilities = np.zeros((len(texts), len(self.weights["bias"])))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            window_probabilities = self.classify_windows(
                self._windows(texts.values, starts[batch], ends[batch])
            )
            np.add.at(
                probabilities,
                text_ids[batch],
                window_probabilities * window_weights[batch, None],
            )
        return probabilities

    def classify_windows(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for a byte matrix with one window per column."""
        _, activations = self._convolve(windows)
        return self._head(activations.max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        rows = np.arange(len(labels))
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        features, grad_logits = self._head(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ weights["output"].T * (features > 0)
        byte_ids = windows[
            max_positions[:, :, None] + np.arange(self.reach), rows[:, None, None]
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            len(byte_ids), -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(byte_ids, column, _PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            "filters": np.einsum(
                "wfp,wf->pf", patches[max_positions, rows[:, None]], grad_pooled
            )
            * self.mask,
            "thresholds": -grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "bias": grad_logits.sum(axis=0),
        }

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract padded windows, overlapping enough for the widest filter to see n-grams that span a boundary."""
        indices = np.arange(self.settings.window + self.reach - 1)[:, None] + starts
        return np.where(
            indices < ends, data.take(indices, mode="clip"), np.intp(_PADDING)
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngrams = sliding_window_view(windows, self.reach, axis=0)
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        return patches, patches @ self.weights["filters"]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled - self.weights["thresholds"], 0)
        logits = features @ self.weights["output"] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
