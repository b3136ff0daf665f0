"""Top-k selection without a full sort.

A full sort would cost more than computing the scores. Instead, each row is split into chunks. The
k-th largest chunk maximum is a threshold that at least k scores reach, and few others do. Only
those candidates are sorted.
"""

import numpy as np

from reelwise.kernels.arrays import position_in_run, find_runs

# Scores are compared at nine decimal places so that floating-point noise does not break ties.
TIE_SCALE = 1e9
GROUPS_PER_RANK = 4
MIN_SCORE_THRESHOLD = np.finfo(float).min / (2 * TIE_SCALE)
# A score this far below a threshold cannot round to the same value.
TIE_MARGIN = 1.5 / TIE_SCALE


def descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Return keys that sort scores in descending order and are equal for tied scores."""
    return -np.rint(scores * TIE_SCALE)


def top_k_per_row(
    scores: np.ndarray, depths: np.ndarray, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``depths`` scores in each row of a matrix.

    Ties are broken by lowest column index. Scores below their row's entry in ``min_scores``, or
    equal to negative infinity, are excluded.
    """
    n_columns = scores.shape[1]
    n_chunks = GROUPS_PER_RANK * int(depths.max())
    is_candidate = (
        scores >= np.maximum(min_scores, MIN_SCORE_THRESHOLD)[:, None] - TIE_MARGIN
    )
    if n_chunks <= n_columns and np.count_nonzero(is_candidate) > depths.sum():
        maxima = np.sort(
            np.maximum.reduceat(
                scores, np.arange(0, n_columns, n_columns // n_chunks), axis=1
            )
        )
        is_candidate &= (
            scores >= maxima[np.arange(len(scores)), -depths, None] - TIE_MARGIN
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), n_columns)
    columns = columns[np.lexsort((descending_sort_keys(scores[rows, columns]), rows))]
    in_top_k = position_in_run(rows) < depths[rows]
    return rows[in_top_k], columns[in_top_k]


def top_k_per_group(
    group_ids: np.ndarray,
    scores: np.ndarray,
    tie_breakers: np.ndarray,
    depth: int,
    min_score: float = 0.0,
) -> np.ndarray:
    """Return the indices of the top ``depth`` scores per group. ``group_ids`` must be sorted.

    Only scores strictly above ``min_score`` qualify. Ties go to the lowest ``tie_breakers`` value.
    """
    starts, lengths = find_runs(group_ids)
    n_chunks = GROUPS_PER_RANK * depth
    chunk_starts = starts[:, None] + lengths[:, None] * np.arange(n_chunks) // n_chunks
    maxima = np.sort(
        np.maximum.reduceat(scores, chunk_starts.ravel()).reshape(chunk_starts.shape)
    )
    thresholds = np.where(
        lengths >= n_chunks, maxima[:, -depth] - TIE_MARGIN, min_score
    ).clip(min_score)
    indices = np.flatnonzero(scores > np.repeat(thresholds, lengths))
    indices = indices[
        np.lexsort(
            (
                tie_breakers[indices],
                descending_sort_keys(scores[indices]),
                group_ids[indices],
            )
        )
    ]
    return indices[position_in_run(group_ids[indices]) < depth]
