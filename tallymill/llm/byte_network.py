"""A byte-level CNN classifier: multi-width convolutions, global max pooling and a softmax output layer.

Inputs are one-hot, so each convolution is computed as a sum of table lookups, one per kernel position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.adam import Adam
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 64
PADDING = ord(" ")
FILTER_WIDTHS, FILTERS_PER_WIDTH = (2, 3, 4), 16
STEPS, BATCH_SIZE, RATE = 800, 96, 0.02

# Approximate fraction of training windows to truncate, so the model generalises to short texts and text endings.
SHORTENED_SHARE = 0.3

# Number of windows convolved at a time, chosen so that their activations fit in the CPU cache.
WINDOWS_PER_BLOCK = 1024

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)


@dataclass
class ByteNetwork:
    """A byte-level CNN. ``filters`` is indexed by (kernel offset, byte, filter) and is zero past a filter's width."""

    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        blocks = np.array_split(windows, len(windows) // WINDOWS_PER_BLOCK + 1)
        return self.classify(np.concatenate([self._pool(block) for block in blocks]))

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled ReLU activation of each filter for each window."""
        bytes_by_position = np.ascontiguousarray(_pad_windows(windows).T).astype(
            np.intp
        )
        byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        max_activations = np.full(
            (len(windows), len(self.filter_bias)), -np.inf, np.float32
        )
        first_table, *other_tables = self._pair_tables
        for start in range(len(bytes_by_position) - _MAX_FILTER_WIDTH + 1):
            activations = first_table.take(byte_pairs[start], axis=0)
            for pair_index, table in enumerate(other_tables, 1):
                activations += table.take(byte_pairs[start + 2 * pair_index], axis=0)
            np.maximum(max_activations, activations, out=max_activations)
        return np.maximum(max_activations + self.filter_bias, 0)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Filter outputs precomputed for every pair of adjacent bytes, which halves the number of lookups."""
        weight_pairs = zip(self.filters[::2], self.filters[1::2], strict=True)
        return [
            (first[:, None] + second).reshape(1 << 16, -1)
            for first, second in weight_pairs
        ]


def train_network(
    windows: np.ndarray, labels: np.ndarray, class_count: int, seed: int = 0
) -> ByteNetwork:
    """Train a network on random mini-batches, minimising the cross-entropy loss against ``labels``."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < widths
    parameters = [
        (
            rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, len(widths))) * filter_mask
        ).astype(np.float32),
        np.zeros(len(widths), np.float32),
        rng.normal(0, 0.1, (len(widths), class_count)).astype(np.float32),
        np.zeros(class_count, np.float32),
    ]
    network = ByteNetwork(*parameters)
    optimiser = Adam(parameters, RATE, STEPS)
    for _ in range(STEPS):
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, int(WINDOW_BYTES / SHORTENED_SHARE), (BATCH_SIZE, 1)
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], PADDING
        )
        filter_grads, *other_grads = compute_gradients(
            network, batch, labels[batch_indices]
        )
        optimiser.step([filter_grads * filter_mask, *other_grads])
    return network


def compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the network's four parameter arrays."""
    padded = _pad_windows(windows)
    conv_length = padded.shape[1] - _MAX_FILTER_WIDTH + 1
    activations = sum(
        table.take(padded[:, i : i + conv_length], axis=0)
        for i, table in enumerate(network.filters)
    )
    max_indices = activations.argmax(axis=1)
    pooled = np.maximum(
        np.take_along_axis(activations, max_indices[:, None], axis=1)[:, 0]
        + network.filter_bias,
        0,
    )

    logit_grads = network.classify(pooled)
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = logit_grads @ network.output.T * (pooled > 0)
    filter_grads = np.zeros_like(network.filters)
    for i, table in enumerate(filter_grads):
        row_offsets = (
            np.take_along_axis(padded, max_indices + i, axis=1).astype(np.intp)
            * table.shape[1]
        )
        np.add.at(
            table.reshape(-1),
            (row_offsets + np.arange(table.shape[1])).ravel(),
            pooled_grads.ravel(),
        )
    return [
        filter_grads,
        pooled_grads.sum(axis=0),
        pooled.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    """Pad both sides of each window so that even the narrowest filter covers every byte."""
    return np.pad(
        windows, ((0, 0), (1, _MAX_FILTER_WIDTH - 1)), constant_values=PADDING
    )
