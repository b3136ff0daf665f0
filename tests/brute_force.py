"""Brute-force reference implementations for checking the Spark jobs' numerical results."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame

from tests.comparing import to_sorted_rows, run_sql

Vectors = Mapping[int, np.ndarray]


def read_vectors(data_dir: str, table: str) -> Vectors:
    """Read a factor table into a dict of vectors keyed by id."""
    rows = to_sorted_rows(run_sql(f"SELECT * FROM {table}", data_dir))
    return {entity_id: np.array(features) for entity_id, features in rows}


def collect_vectors(factors_df: DataFrame) -> Vectors:
    """Collect the ``features`` column into a dict keyed by the first column."""
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def read_valid_triples(data_dir: str) -> list[tuple]:
    """Read the valid ``(uid, mid, rating)`` rows from the ``ratings`` table."""
    condition = "uid IS NOT NULL AND mid IS NOT NULL AND rating BETWEEN 0.5 AND 5"
    return to_sorted_rows(
        run_sql(f"SELECT uid, mid, rating FROM ratings WHERE {condition}", data_dir)
    )


def transpose_triples(triples: Iterable[tuple]) -> list[tuple]:
    """Convert ``(uid, mid, rating)`` rows to ``(mid, uid, rating)``."""
    return [(mid, uid, rating) for uid, mid, rating in triples]


def solve_ridge(
    triples: Iterable[tuple], fixed: Vectors, reg_lambda=0.1
) -> tuple[Vectors, dict]:
    """Fit a ridge regression per entity from ``(entity_id, fixed_id, rating)`` rows.

    Returns the fitted vectors and the rating counts, both keyed by entity id.
    """
    observations = defaultdict(list)
    for entity_id, fixed_id, rating in triples:
        if fixed_id in fixed:
            observations[entity_id].append((fixed[fixed_id], rating))
    vectors = {}
    for entity_id, rows in observations.items():
        design, target = map(np.array, zip(*rows))
        penalty = reg_lambda * len(rows) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return vectors, {entity_id: len(rows) for entity_id, rows in observations.items()}


def score(left: np.ndarray, right: np.ndarray, by_cosine: bool) -> float:
    """Return the dot product or, if ``by_cosine``, the cosine similarity (-1 for a zero vector)."""
    if not by_cosine:
        return float(left @ right)
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(left @ right / norm_product) if norm_product else -1.0


def brute_force_top_matches(
    queries: Vectors,
    candidates: Vectors,
    depth: int | Mapping[int, int],
    by_cosine: bool,
    excluded_pairs: Collection[tuple] = (),
) -> list[tuple]:
    """Score all pairs and return each query's top matches as ``(id, rank, match_id, score)``."""
    rows = []
    for query_id, vector in queries.items():
        scores = {
            match_id: score(vector, features, by_cosine)
            for match_id, features in candidates.items()
            if (query_id, match_id) not in excluded_pairs
        }
        ranked = sorted(
            scores, key=lambda match_id: (-round(scores[match_id], 9), match_id)
        )
        k = depth if isinstance(depth, int) else max(0, depth[query_id])
        rows += [
            (query_id, rank, match_id, scores[match_id])
            for rank, match_id in enumerate(ranked[:k], 1)
        ]
    return rows
