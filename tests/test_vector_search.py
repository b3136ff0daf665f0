"""Tests comparing each top-k search strategy against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators.cell_index import CellIndex
from reelwise.operators.vector_search import SearchLimits, top_matches
from reelwise.plans import (
    recommendations,
    recommendations_sql,
    similarity,
    similarity_sql,
)
from reelwise.runtime import create_small_dataframe
from tests.brute_force import brute_force_top_matches, score, read_vectors
from tests.building import make_vector_df
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql

BROADCAST_LIMITS = SearchLimits()
SMALL_TILE_LIMITS = SearchLimits(broadcast_rows=0, tile_rows=25)
STRATEGIES = pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, SMALL_TILE_LIMITS], ids=["broadcast", "cells"]
)
METRICS = pytest.mark.parametrize("by_cosine", [False, True], ids=["dot", "cosine"])


def make_edge_case_vectors(size: int, seed: int) -> dict[int, np.ndarray]:
    """Generate random vectors where a third are duplicates and some are parallel or zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(size, 3))
    vectors[: size // 3] = vectors[0]
    vectors[-12:-6] = vectors[size // 2] * rng.uniform(0.5, 2, (6, 1))
    vectors[-6:] = 0
    return dict(zip(((rng.permutation(size) - 9) * 2**33).tolist(), vectors))


def compute_recall(approx_rows: list[tuple], exact_rows: list[tuple]) -> float:
    """Return the fraction of approximate matches that reach their query's lowest exact score."""
    min_scores = {}
    for query_id, _, _, match_score, *_ in exact_rows:
        min_scores[query_id] = min(match_score, min_scores.get(query_id, match_score))
    return np.mean(
        [
            match_score >= min_scores[query_id] - 1e-6
            for query_id, _, _, match_score in approx_rows
        ]
    )


@STRATEGIES
@METRICS
def test_exclude_self_matches_brute_force(spark, limits, by_cosine):
    vectors = make_edge_case_vectors(300, seed=1)
    df = make_vector_df(spark, vectors)

    matches_df = top_matches(
        df, df, 4, by_cosine=by_cosine, exclude_self=True, limits=limits
    )

    assert_rows_equal(
        matches_df,
        brute_force_top_matches(
            vectors, vectors, 4, by_cosine, {(i, i) for i in vectors}
        ),
    )


@STRATEGIES
def test_any_number_of_pairs_can_be_excluded(spark, limits):
    queries = make_edge_case_vectors(40, seed=2)
    candidates = make_edge_case_vectors(200, seed=3)
    rng = np.random.default_rng(4)
    exclusion_rates = dict(zip(queries, [1.0, 0.99, 0.5, 0.0] * 10))
    pairs = [
        (q, c) for q in queries for c in candidates if rng.random() < exclusion_rates[q]
    ]
    edge_case_pairs = [(None, 0), (0, None), (0, 12345), pairs[0]]
    excluded_df = create_small_dataframe(
        spark, pairs + edge_case_pairs, "id bigint, match_id bigint"
    )
    vector_dfs = make_vector_df(spark, queries), make_vector_df(spark, candidates)

    matches_df = top_matches(*vector_dfs, 5, excluded=excluded_df, limits=limits)

    assert_rows_equal(
        matches_df, brute_force_top_matches(queries, candidates, 5, False, set(pairs))
    )


@STRATEGIES
def test_supports_per_query_k(spark, limits):
    queries = make_edge_case_vectors(20, seed=5)
    candidates = make_edge_case_vectors(1100, seed=6)
    k_by_query = dict(zip(queries, [1, 7, 2**31 - 1, 0, -1] * 4))
    queries_df = make_vector_df(spark, queries).join(
        create_small_dataframe(spark, list(k_by_query.items()), "id bigint, wish int"),
        "id",
    )

    matches_df = top_matches(
        queries_df, make_vector_df(spark, candidates), "wish", limits=limits
    )

    assert_rows_equal(
        matches_df, brute_force_top_matches(queries, candidates, k_by_query, False)
    )


@pytest.mark.parametrize("recall", [None, 0.95])
def test_cell_search_returns_no_rows_for_empty_queries(spark, recall):
    candidates_df = make_vector_df(spark, make_edge_case_vectors(40, seed=7))
    empty_queries_df = candidates_df.filter(F.lit(False))
    assert (
        top_matches(
            empty_queries_df, candidates_df, 3, recall=recall, limits=SMALL_TILE_LIMITS
        ).count()
        == 0
    )


@METRICS
def test_recall_meets_threshold_on_random_vectors(spark, by_cosine):
    vectors = dict(enumerate(np.random.default_rng(8).normal(size=(400, 30))))
    df = make_vector_df(spark, vectors)

    approx_rows = to_sorted_rows(
        top_matches(df, df, 5, by_cosine=by_cosine, recall=0.95)
    )

    assert len(approx_rows) == 5 * len(vectors)
    assert (
        compute_recall(
            approx_rows, brute_force_top_matches(vectors, vectors, 5, by_cosine)
        )
        >= 0.9
    )


def test_equal_norm_vectors_are_pruned_by_direction(spark, monkeypatch):
    samples = np.random.default_rng(9).normal(size=(1700, 5))
    vectors = list(
        enumerate(3 * samples / np.linalg.norm(samples, axis=1, keepdims=True))
    )
    users = dict(vectors[:200])
    movies = dict(vectors[200:])
    scored_counts = []
    original_visit = CellIndex._visit

    def visit_spy(index, routed, excluded):
        scored_counts.extend(
            index.cells.sizes[row.cells].sum() for row in routed.collect()
        )
        return original_visit(index, routed, excluded)

    monkeypatch.setattr(CellIndex, "_visit", visit_spy)
    vector_dfs = make_vector_df(spark, users), make_vector_df(spark, movies)

    approx_rows = to_sorted_rows(top_matches(*vector_dfs, 5, recall=0.95))

    assert (
        compute_recall(approx_rows, brute_force_top_matches(users, movies, 5, False))
        >= 0.9
    )
    assert sum(scored_counts) <= 0.25 * len(users) * len(movies)


@pytest.mark.parametrize("tables", ["larger_site", "odd_site"])
@pytest.mark.parametrize(
    ("job", "exact_sql", "sides"),
    [
        (
            recommendations.recommend_all_users_approx,
            recommendations_sql.BEST_MOVIES,
            "user movie",
        ),
        (
            similarity.movie_similarity_approx,
            similarity_sql.CLOSEST_OTHER_MOVIES,
            "movie movie",
        ),
        (similarity.similar_users_approx, similarity_sql.CLOSEST_USERS, "user user"),
    ],
    ids=["recommendations", "movies", "users"],
)
def test_approximate_jobs_return_full_top_k_with_exact_scores(
    spark, request, tables, job, exact_sql, sides
):
    data_dir = request.getfixturevalue(tables)
    left, right = sides.split()
    queries, candidates = (
        read_vectors(data_dir, f"{side}_factors") for side in (left, right)
    )
    exact_rows = to_sorted_rows(run_sql(exact_sql, data_dir))

    approx_rows = to_sorted_rows(job(spark, data_dir))

    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert len(
        {(query_id, match_id) for query_id, _, match_id, _ in approx_rows}
    ) == len(approx_rows)
    for query_id, _, match_id, match_score in approx_rows:
        assert left != right or query_id != match_id
        assert match_score == pytest.approx(
            score(queries[query_id], candidates[match_id], left == right)
        )
    assert compute_recall(approx_rows, exact_rows) >= 0.9
