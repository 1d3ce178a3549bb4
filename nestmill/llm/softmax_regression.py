"""Sparse multinomial logistic regression, trained by FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nestmill.llm.batches import sizes_to_offsets, expand_ranges


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix; row i has the entries from ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, matrices: list[SparseRows]) -> SparseRows:
        """Stack one or more matrices vertically."""
        components = zip(
            *(
                (np.diff(matrix.offsets), matrix.features, matrix.values)
                for matrix in matrices
            )
        )
        sizes, features, values = map(np.concatenate, components)
        return cls(sizes_to_offsets(sizes), features, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = expand_ranges(self.offsets[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        product = np.zeros((len(self), weights.shape[1]))
        non_empty_rows = np.flatnonzero(np.diff(self.offsets))
        terms = weights[self.features] * self.values[:, None]
        product[non_empty_rows] = np.add.reduceat(
            terms, self.offsets[non_empty_rows], dtype=np.float64
        )
        return product


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with per-weight learning rates and elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16

    def fit(
        self, examples: SparseRows, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix; the L1 penalty leaves most weights exactly 0."""
        linear_acc = np.zeros(shape, np.float32)
        squared_acc = np.zeros(shape, np.float32)
        shuffle = np.random.default_rng(0).permutation
        for _ in range(self.epochs):
            for rows in np.array_split(
                shuffle(len(labels)), len(labels) // self.batch_size + 1
            ):
                batch = examples.take(rows)
                active_features, columns = np.unique(
                    batch.features, return_inverse=True
                )
                dense = np.zeros((len(rows), len(active_features)), np.float32)
                dense[batch.rows, columns] = batch.values

                old_squared = squared_acc[active_features]
                weights = self._leader(linear_acc[active_features], old_squared)
                errors = softmax(dense @ weights)
                errors[np.arange(len(rows)), labels[rows]] -= 1
                gradient = dense.T @ errors
                squared_acc[active_features] = new_squared = old_squared + gradient**2
                linear_acc[active_features] += (
                    gradient
                    - (new_squared**0.5 - old_squared**0.5) / self.alpha * weights
                )
        return self._leader(linear_acc, squared_acc)

    def _leader(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the penalties."""
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + squared_acc**0.5) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that maximizes held-out likelihood (Guo et al., 2017).

    The loss is convex in the inverse temperature, so bisection on its gradient finds the optimum.
    As in Platt scaling, labels are smoothed by one pseudo-count; otherwise a model with no held-out
    errors would be overconfident.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = 0.01, 100.0
    while high > 1.001 * low:
        middle = (low * high) ** 0.5
        is_overconfident = (
            softmax(logits / middle) * logits
        ).sum() > target_logits.sum()
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
