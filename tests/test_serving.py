"""Tests for single-user and single-movie model queries and cold-start recommendations."""

from collections import Counter

import pytest

from reelwise.plans.recommendations import recommend_everyone
from reelwise.sources.models import read_model
from tests.brute_force import (
    brute_force_top_matches,
    solve_ridge,
    read_vectors,
    read_valid_triples,
)
from tests.building import with_row_ids, write_tables
from tests.comparing import assert_rows_equal


@pytest.fixture
def tiny_site(spark, tmp_path) -> str:
    """User 1 has a vector, user 3 rated a modelled movie and user 4 only an unknown one."""
    return write_tables(
        tmp_path,
        user_factors=[(1, [1.0, 2.0]), (2, [0.0, 0.0])],
        movie_factors=[(10, [3.0, 0.5]), (11, [-1.0, 4.0])],
        ratings=with_row_ids(
            [(1, 11, 5.0, None), (3, 10, 4.0, None), (4, 12, 2.0, None)]
        ),
    )


def test_point_queries_match_hand_computed_results(spark, tiny_site):
    model = read_model(spark, tiny_site)
    assert model.predict_one(1, 10) == 4.0
    assert model.predict_one(3, 10) is None
    assert_rows_equal(
        model.only(uid=1).recommend(5), [(1, 1, 11, 7.0), (1, 2, 10, 4.0)]
    )
    assert_rows_equal(model.only(mid=11).audience(1), [(11, 1, 1, 7.0)])


@pytest.mark.parametrize("tables", ["tiny_site", "site", "odd_site", "empty_site"])
def test_recommend_everyone_falls_back_to_fold_in_then_popularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    users, movies = (
        read_vectors(data_dir, name) for name in ("user_factors", "movie_factors")
    )
    triples = read_valid_triples(data_dir)
    rated_pairs = {(uid, mid) for uid, mid, _ in triples}
    folded_in_users, _ = solve_ridge(
        [row for row in triples if row[0] not in users], movies
    )
    expected = [
        (*row[:3], method)
        for method, vectors in (("model", users), ("folded_in", folded_in_users))
        for row in brute_force_top_matches(vectors, movies, 5, False, rated_pairs)
    ]
    rater_counts = Counter(mid for _, mid in rated_pairs)
    movies_by_popularity = sorted(
        rater_counts, key=lambda mid: (-rater_counts[mid], mid)
    )
    for uid in {uid for uid, _ in rated_pairs} - {*users, *folded_in_users}:
        unrated = [mid for mid in movies_by_popularity if (uid, mid) not in rated_pairs]
        expected += [
            (uid, rank, mid, "popular") for rank, mid in enumerate(unrated[:5], 1)
        ]

    assert_rows_equal(recommend_everyone(spark, data_dir), expected)
