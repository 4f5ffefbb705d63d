"""Logistic regression with non-negative weights and a counterfactual logit pairing penalty."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyflow.llm.arrays import to_list_array, lengths_to_offsets, parent_indices

STEPS = 400
LEARNING_RATE = 0.2
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99
WEIGHT_DECAY = 0.02
# Prior on the bias, as pseudo-counts of positive and negative examples without features.
PRIOR_POSITIVE, PRIOR_NEGATIVE = 0.1, 1.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    SCHEMA = "columns array<bigint>, entries array<double>"

    @classmethod
    def summed(
        cls,
        height: int,
        row: np.ndarray,
        column: np.ndarray,
        value: np.ndarray | None = None,
    ) -> SparseRows:
        """Build a matrix from COO entries, summing duplicate coordinates. Values default to 1."""
        coords, inverse = np.unique(row << 32 | column, return_inverse=True)
        totals = np.bincount(inverse, value).astype(float)
        return cls(
            height, *np.divmod(coords[totals != 0], 1 << 32), totals[totals != 0]
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        row = parent_indices(
            lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
        )
        return cls(
            len(table),
            row,
            *[
                pc.list_flatten(table[name]).to_numpy()
                for name in ("columns", "entries")
            ],
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.row, np.arange(self.height + 1))
        return {
            "columns": to_list_array(self.column, offsets),
            "entries": to_list_array(self.value, offsets),
        }

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index. The indices must be distinct and ascending."""
        mask = np.isin(self.row, row_indices)
        return SparseRows(
            len(row_indices),
            np.searchsorted(row_indices, self.row[mask]),
            self.column[mask],
            self.value[mask],
        )

    def minus(self, other: SparseRows) -> SparseRows:
        array_pairs = zip(
            (self.row, self.column, self.value), (other.row, other.column, -other.value)
        )
        return self.summed(self.height, *map(np.concatenate, array_pairs))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.height)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    penalty_matrix: SparseRows,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with projected Adam. ``counts`` holds the frequency of each example.

    ``penalty_matrix`` is symmetric and adds ``weights @ penalty_matrix @ weights`` to the log loss. If positive
    examples are the minority class, they are upweighted by the square root of the class imbalance ratio.
    """
    width = penalty_matrix.height
    sample_weights = counts * np.where(
        labels, np.sqrt(max(counts @ (1 - labels) / (counts @ labels + 1), 1)), 1
    )
    parameters = np.append(np.zeros(width), np.log(PRIOR_POSITIVE / PRIOR_NEGATIVE))
    weights = parameters[:-1]
    first_moment = np.zeros(width + 1)
    second_moment = np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        errors = sample_weights * (
            sigmoid(examples.times(weights) + parameters[-1]) - labels
        )
        penalty_gradient = 2 * penalty_matrix.times(weights)
        prior_gradient = (PRIOR_POSITIVE + PRIOR_NEGATIVE) * sigmoid(
            parameters[-1]
        ) - PRIOR_POSITIVE
        gradient = np.append(
            examples.transposed_times(errors, width) + penalty_gradient,
            errors.sum() + prior_gradient,
        )
        gradient[:-1] += WEIGHT_DECAY * weights

        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MOMENTUM) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MOMENTUM**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
