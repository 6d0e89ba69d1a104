"""Sparse feature matrices and a gradient-based optimizer for fitting linear models on bounded samples."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sessionlens.llm.sequences import Sequences, concat_ranges


class SparseRows:
    """A CSR-style matrix of ``width`` columns, with per-row indices in ``columns`` and values in ``amounts``."""

    def __init__(self, columns: Sequences, amounts: np.ndarray, width: int):
        self.columns = columns
        self.amounts = amounts
        self.width = width

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.columns.lengths[row_indices]
        value_indices = concat_ranges(self.columns.bounds[row_indices], lengths)
        return SparseRows(
            Sequences(self.columns.values[value_indices], lengths),
            self.amounts[value_indices],
            self.width,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum plus the bias. ``weights`` has one entry per column, followed by the bias."""
        return (
            self.columns.totals(weights[self.columns.values] * self.amounts)
            + weights[-1]
        )

    def gradient(self, margin_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to the margins to the weights and the bias."""
        contributions = np.repeat(margin_gradient, self.columns.lengths) * self.amounts
        return np.append(
            np.bincount(self.columns.values, contributions, self.width),
            margin_gradient.sum(),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero, keeping every weight at or above ``lower_bound``."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / num_steps) * direction,
            lower_bound,
        )
    return weights


def to_list_array(sequences: Sequences) -> pa.ListArray:
    return pa.ListArray.from_arrays(sequences.bounds.astype(np.int32), sequences.values)


def from_list_array(list_array: pa.ChunkedArray) -> Sequences:
    combined = list_array.combine_chunks()
    return Sequences(combined.flatten().to_numpy(), combined.value_lengths().to_numpy())
