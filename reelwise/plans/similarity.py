"""Jobs that compute movie-movie and user-user similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import neighbours
from reelwise.operators.factor_model import (
    DEFAULT_ANN_RECALL,
    NEIGHBOURS_PER_MOVIE,
    NEIGHBOURS_PER_USER,
    find_similar_movies,
    find_similar_users,
    get_vector_dimension,
)
from reelwise.operators.grouping import find_connected_components, cluster_users
from reelwise.operators.item_cf import item_neighbours
from reelwise.plans.ratings import load_latest_rating_matrix
from reelwise.runtime import materialize
from reelwise.sources.schemas import schema_of
from reelwise.sources.store import (
    get_output_store,
    read_table,
    get_or_create_working_copy,
)
from reelwise.sources.text_files import read_csv, write_csv

__all__ = [
    "movie_similarity_top10",
    "movie_similarity_legacy",
    "movie_similarity_approx",
    "similar_users_top10",
    "similar_users_approx",
    "itemcf_similarity",
    "movie_nearest_stored",
    "stored_pair_cosines",
    "similarity_table_refresh",
    "similarity_csv_export",
    "similar_movie_groups",
    "user_taste_groups",
]


def movie_similarity_top10(
    spark: SparkSession, data_dir: str, depth: int = NEIGHBOURS_PER_MOVIE
) -> DataFrame:
    """Find the nearest neighbours by cosine for each movie in the model, allowing self-matches."""
    return find_similar_movies(
        read_table(spark, data_dir, "movie_factors"), depth, exclude_self=False
    )


def movie_similarity_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similarity table in the legacy format for row-level comparison with legacy output.

    The format omits ``place``, names the neighbour column ``simId`` and duplicates the first
    movie's top-ranked row.
    """
    similarities = materialize(movie_similarity_top10(spark, data_dir))
    legacy_rows = similarities.unionByName(
        similarities.orderBy("mid", "place").limit(1)
    )
    return legacy_rows.selectExpr("mid", "sim_id AS simId", "similarity")


def movie_similarity_approx(
    spark: SparkSession,
    data_dir: str,
    depth: int = NEIGHBOURS_PER_MOVIE,
    recall: float = DEFAULT_ANN_RECALL,
) -> DataFrame:
    """Find each movie's approximate nearest neighbours, excluding self-matches."""
    return find_similar_movies(
        read_table(spark, data_dir, "movie_factors"), depth, recall=recall
    )


def similar_users_top10(
    spark: SparkSession, data_dir: str, depth: int = NEIGHBOURS_PER_USER
) -> DataFrame:
    """Find the nearest other users by cosine per user in the model, and flag ``mutual`` pairs."""
    similarities = materialize(
        find_similar_users(read_table(spark, data_dir, "user_factors"), depth)
    )
    reversed_pairs = similarities.selectExpr(
        "other_uid AS uid", "uid AS other_uid", "true AS mutual"
    )
    flagged = similarities.join(reversed_pairs, ["uid", "other_uid"], "left").fillna(
        {"mutual": False}
    )
    return flagged.select(*similarities.columns, "mutual")


def similar_users_approx(
    spark: SparkSession,
    data_dir: str,
    depth: int = NEIGHBOURS_PER_USER,
    recall: float = DEFAULT_ANN_RECALL,
) -> DataFrame:
    """Find each user's approximate nearest neighbours, excluding self-matches."""
    return find_similar_users(
        read_table(spark, data_dir, "user_factors"), depth, recall
    )


def itemcf_similarity(
    spark: SparkSession, data_dir: str, depth: int = NEIGHBOURS_PER_MOVIE
) -> DataFrame:
    """Find each movie's nearest neighbours directly from the rating matrix."""
    return item_neighbours(load_latest_rating_matrix(spark, data_dir), depth)


def movie_nearest_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's nearest neighbour in the stored similarity table, including ties."""
    return neighbours.nearest_pairs(read_table(spark, data_dir, "sim_movies"))


def stored_pair_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored movie pair with its cosine similarity under the current model."""
    vectors = read_table(spark, data_dir, "movie_factors")
    stored_pairs = read_table(spark, data_dir, "sim_movies")
    return neighbours.rescore_pairs(
        stored_pairs, vectors, get_vector_dimension(vectors)
    )


def similarity_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = NEIGHBOURS_PER_MOVIE,
) -> DataFrame:
    """Overwrite a copy of ``sim_movies`` with the model's neighbours and return the changes."""
    store = get_output_store(spark, out_dir, "similarity-refresh")
    old_pairs = get_or_create_working_copy(store, data_dir, "sim_movies")
    new_pairs = find_similar_movies(
        read_table(spark, data_dir, "movie_factors"), depth
    ).drop("place")
    return neighbours.similarity_changes(
        old_pairs, store.publish("sim_movies", new_pairs)
    )


def similarity_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the similarity table to the new folder ``sim_movies.csv`` and read it back."""
    path = (get_output_store(spark, out_dir, "export").root / "sim_movies.csv").path
    write_csv(read_table(spark, data_dir, "sim_movies"), path)
    return read_csv(spark, path, schema_of("sim_movies"))


def similar_movie_groups(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.95
) -> DataFrame:
    """Group movies into connected components, using pairs that meet ``min_similarity`` as edges."""
    stored_pairs = read_table(spark, data_dir, "sim_movies")
    nodes = stored_pairs.select(
        F.explode(F.array("mid", "sim_id")).alias("node")
    ).distinct()
    edges = stored_pairs.filter(F.col("similarity") >= min_similarity)
    components = find_connected_components(
        nodes, edges.selectExpr("mid AS a", "sim_id AS b")
    )
    return components.withColumnRenamed("node", "mid")


def user_taste_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    groups: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster users by their factor vectors and write the centroids to ``taste_centres``."""
    assignments, centroids = cluster_users(
        read_table(spark, data_dir, "user_factors"), groups, seed
    )
    get_output_store(spark, out_dir, "taste-groups").publish("taste_centres", centroids)
    return assignments
