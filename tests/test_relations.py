"""Test connected components and clustering, including code paths that default to large inputs only."""

import numpy as np
import pytest
from reelwise.operators.grouping import find_connected_components
from reelwise.plans.similarity import user_taste_groups
from reelwise.plans.similarity_sql import ITEM_CF_NEIGHBOURS
from reelwise.runtime import create_small_dataframe
from reelwise.sources.store import FolderStore
from tests.brute_force import read_vectors
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("small_graph_links", [0, 60, 10**6])
def test_finds_connected_components_in_chain_and_star_graphs(spark, small_graph_links):
    chain = (np.random.default_rng(0).permutation(200) - 50).tolist()
    star = list(range(2**40, 2**40 + 80))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[40]) for leaf in star],
        (901, 900),
        (900, 901),
    ]
    components = [chain, star, [900, 901], [902]]
    nodes_df = create_small_dataframe(
        spark,
        [(node,) for component in components for node in component],
        "node bigint",
    )

    components_df = find_connected_components(
        nodes_df,
        create_small_dataframe(spark, edges, "a bigint, b bigint"),
        small_graph_links,
    )

    assert_rows_equal(
        components_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize(
    ("tables", "count"), [("larger_site", 20), ("odd_site", 4), ("empty_site", 0)]
)
def test_assigns_users_to_nearest_saved_centroid(
    spark, request, tmp_path, tables, count
):
    data_dir = request.getfixturevalue(tables)
    vectors = read_vectors(data_dir, "user_factors")
    unit_vectors = {
        uid: vector / np.linalg.norm(vector)
        for uid, vector in vectors.items()
        if vector.any()
    }

    rows = user_taste_groups(spark, data_dir, str(tmp_path)).collect()

    centroids = dict(FolderStore(spark, tmp_path).read("taste_centres").collect())
    cluster_ids = [row.group_id for row in rows]
    assert sorted(row.uid for row in rows) == sorted(vectors)
    assert set(centroids) == set(cluster_ids) - {None} and len(centroids) == count
    for uid, cluster_id, distance, cluster_size in rows:
        if uid in unit_vectors:
            distances = {
                key: np.linalg.norm(unit_vectors[uid] - centroids[key])
                for key in centroids
            }
            assert (
                distance
                == pytest.approx(distances[cluster_id])
                == min(distances.values())
            )
            assert cluster_size == cluster_ids.count(cluster_id)
        else:
            assert (cluster_id, distance, cluster_size) == (None, None, None)
    if unit_vectors:
        total_sum_of_squares = (
            len(unit_vectors) * np.var(list(unit_vectors.values()), axis=0).sum()
        )
        assert (
            sum((row.distance or 0) ** 2 for row in rows) <= 0.45 * total_sum_of_squares
        )
