"""Sparse logistic regression with a penalty on the score differences of paired examples."""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-3
MAX_STEP_SIZE = 1.0


class SparseColumns(NamedTuple):
    """A column-major sparse matrix storing the row indices and values of each column."""

    height: int
    rows: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def of(
        cls,
        shape: tuple[int, int],
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> "SparseColumns":
        """Build a matrix from coordinate (COO) entries, summing duplicates."""
        coords, inverse = np.unique(
            columns.astype(np.int64) << 32 | rows, return_inverse=True
        )
        sums = np.bincount(inverse, values)
        coords, sums = coords[sums != 0], sums[sums != 0]
        column_ends = np.cumsum(np.bincount(coords >> 32, minlength=shape[1]))
        return cls(
            shape[0],
            np.split(coords & 0xFFFFFFFF, column_ends)[:-1],
            np.split(sums, column_ends)[:-1],
        )


def fit_paired_logistic(
    examples: SparseColumns,
    labels: np.ndarray,
    differences: SparseColumns,
    l1_penalties: np.ndarray,
    pair_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit by coordinate descent and return the bias and weights ``w >= 0`` that minimize

    ``log loss of the examples + l1_penalties @ w + pair_penalty / 2 * |differences @ w|**2``.

    The bias is smoothed with a pseudo-count of 0.5 per class, so it is finite for any labels.
    """
    weights = np.zeros(len(l1_penalties))
    score_diffs = np.zeros(differences.height)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    active_features = all_features = range(len(weights))
    for _ in range(MAX_ITERATIONS):
        max_change = 0.0
        for feature in active_features:
            rows = examples.rows[feature]
            values = examples.values[feature]
            pair_rows = differences.rows[feature]
            pair_values = differences.values[feature]
            probs = sigmoid(margins[rows])
            gradient = (probs - labels[rows]) @ values + pair_penalty * score_diffs[
                pair_rows
            ] @ pair_values
            hessian = (
                probs * (1 - probs)
            ) @ values**2 + pair_penalty * pair_values @ pair_values
            step = max(
                _newton_step(gradient + l1_penalties[feature], hessian),
                -weights[feature],
            )
            weights[feature] += step
            margins[rows] += step * values
            score_diffs[pair_rows] += step * pair_values
            max_change = max(max_change, abs(step))
        probs = sigmoid(np.append(margins, bias))
        step = _newton_step(probs.sum() - labels.sum() - 0.5, probs @ (1 - probs))
        bias, margins = bias + step, margins + step
        if max(max_change, abs(step)) > TOLERANCE:
            active_features = np.flatnonzero(weights)
        elif active_features is all_features:
            break
        else:
            active_features = all_features
    return bias, weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _newton_step(gradient: float, hessian: float) -> float:
    return float(-gradient / max(hessian, abs(gradient) / MAX_STEP_SIZE, 1e-12))
