"""Test numeric kernels against brute-force loops on generated input with many ties and zeros."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from reelwise.kernels.arrays import matrix_to_list_array
from reelwise.kernels.cells import fit_partitioner
from reelwise.kernels.matching import CandidateSet, normalize_rows
from tests.brute_force import brute_force_top_matches, score
from tests.comparing import assert_rows_equal

SEEDS = st.integers(0, 2**32)
hypothesis_settings = settings(max_examples=60, deadline=None, database=None)


@hypothesis_settings
@given(
    SEEDS,
    st.integers(1, 120) | st.integers(500, 900),
    st.sampled_from([2, 40]),
    st.booleans(),
)
def test_top_k_matches_brute_force(seed, num_candidates, max_abs_value, by_cosine):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_candidates) - 3
    candidates = rng.integers(
        -max_abs_value, max_abs_value + 1, (num_candidates, 2)
    ).astype(float)
    queries = rng.integers(-2, 3, (9, 2)).astype(float)
    k_per_query = rng.integers(1, 8, len(queries))
    exclusions = [
        rng.integers(-5, num_candidates, rng.integers(0, 2 * num_candidates)).tolist()
        for _ in queries
    ]
    query_table = pa.table(
        {
            "id": np.arange(len(queries)),
            "features": matrix_to_list_array(queries),
            "depth": k_per_query,
            "floor": np.full(len(queries), -np.inf),
            "skip": pa.array(exclusions, pa.list_(pa.int64())),
        }
    )
    candidate_table = pa.table(
        {"id": ids, "features": matrix_to_list_array(candidates)}
    )

    actual = pa.Table.from_batches(
        CandidateSet(candidate_table, by_cosine).match(query_table)
    ).drop_columns("depth")

    expected = brute_force_top_matches(
        dict(enumerate(queries)),
        dict(zip(ids.tolist(), candidates)),
        dict(enumerate(k_per_query)),
        by_cosine,
        {
            (query_id, candidate_id)
            for query_id, excluded_ids in enumerate(exclusions)
            for candidate_id in excluded_ids
        },
    )
    assert_rows_equal(actual, expected)


@hypothesis_settings
@given(SEEDS, st.integers(1, 6), st.booleans())
def test_scores_are_below_cell_upper_bound(seed, num_dims, by_cosine):
    rng = np.random.default_rng(seed)
    candidates, queries = rng.normal(size=(80, num_dims)), rng.normal(
        size=(10, num_dims)
    )
    candidates[:3] = 0
    if by_cosine:
        candidates, queries = normalize_rows(candidates), normalize_rows(queries)
    partitioner = fit_partitioner(candidates[:20], 9, by_cosine)
    cells, extents = partitioner.assign(candidates)
    max_extents = [
        extents[cells == cell].max(initial=0) for cell in range(partitioner.cell_count)
    ]

    upper_bounds = partitioner.ceilings(queries, np.array(max_extents))

    scores = [
        [score(query, candidate, by_cosine) for candidate in candidates]
        for query in queries
    ]
    assert (upper_bounds[:, cells] > np.array(scores) + 1e-9).all()


def test_normalize_rows_handles_extreme_magnitudes():
    vectors = np.array([[3e200, 4e200], [3e-200, 4e-200], [0.0, 0.0]])
    np.testing.assert_allclose(
        normalize_rows(vectors), [[0.6, 0.8], [0.6, 0.8], [0, 0]]
    )


def test_ranks_cosine_scores_indistinguishable_in_float32():
    rng = np.random.default_rng(1)
    vectors = np.ones(3) + 3e-4 * rng.normal(size=(1500, 3))
    candidate_table = pa.table(
        {"id": np.arange(len(vectors)), "features": matrix_to_list_array(vectors)}
    )
    query_params = {"depth": [6] * 40, "floor": [-np.inf] * 40, "skip": [[-1]] * 40}
    query_table = pa.table(candidate_table[:40].to_pydict() | query_params)

    actual = pa.Table.from_batches(
        CandidateSet(candidate_table, True).match(query_table)
    ).drop_columns("depth")

    vectors_by_id = dict(enumerate(vectors))
    assert_rows_equal(
        actual,
        brute_force_top_matches(
            dict(enumerate(vectors[:40])), vectors_by_id, 6, by_cosine=True
        ),
    )
