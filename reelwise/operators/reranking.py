"""Rerank the precomputed neighbours of each user's favourite movies by predicted rating.

Joining favourites to their neighbour lists produces one row per user and neighbour. This is cheap
for short lists, but a popular movie with a very long list is a hot key that would dominate the join
output. The top candidates for all such movies come from a single vector search instead.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import rounded_score_desc
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.neighbours import MOVIE_PAIR, long_lists
from reelwise.operators.ranking import top_n_per_key
from reelwise.operators.ratings import PAIR_KEYS
from reelwise.operators.skew import join_by_id
from reelwise.operators.vector_search import find_top_matches_per_group
from reelwise.runtime import (
    prepare_lookup_table,
    materialize,
    materialize_step,
    run_concurrently,
)

SKEW_THRESHOLD_PAIRS = 1_000_000
SEARCH_COLUMNS = ["group", "id", "features"]


def rerank_neighbours(
    model: FactorModel,
    ratings: DataFrame,
    similarities: DataFrame,
    depth: int,
    skew_threshold: int = SKEW_THRESHOLD_PAIRS,
) -> DataFrame:
    """Return each user's top unrated candidates as ``(uid, place, mid, score, favourite_count)``.

    ``favourite_count`` is the number of the user's top-rated movies that have the candidate as a
    neighbour. ``ratings`` is scanned several times.
    """
    model_movie_ids = model.movies.selectExpr("mid AS sim_id")
    neighbours = (
        similarities.join(model_movie_ids, "sim_id", "left_semi")
        .select(MOVIE_PAIR)
        .distinct()
    )
    favourites, neighbours = run_concurrently(
        ratings.sparkSession,
        partial(_get_top_rated_pairs, ratings),
        partial(materialize_step, neighbours),
    )
    rated_pairs = ratings.select(PAIR_KEYS).distinct()
    if long_lists(neighbours).isEmpty():
        return _rank_candidates(
            model, _generate_candidates(favourites, neighbours), rated_pairs, depth
        )

    rated_pairs = materialize(rated_pairs)
    join_sizes = favourites.groupBy("mid").count().join(long_lists(neighbours), "mid")
    pair_count = F.col("count").cast("double") * F.col("length")
    hot_movies = prepare_lookup_table(
        join_sizes.filter(pair_count > skew_threshold).select("mid")
    )
    hot_favourites = materialize(favourites.join(hot_movies, "mid", "left_semi"))
    hot_neighbours = (
        neighbours.join(hot_movies, "mid", "left_semi")
        .toDF("group", "mid")
        .join(model.movies, "mid")
    )
    matches = find_top_matches_per_group(
        hot_favourites.join(model.users, "uid")
        .select("mid", "uid", "features")
        .toDF(*SEARCH_COLUMNS),
        materialize(
            hot_neighbours.select("group", "mid", "features").toDF(*SEARCH_COLUMNS)
        ),
        depth,
        excluded=rated_pairs.selectExpr("uid AS id", "mid AS match_id"),
    )
    candidates = _generate_candidates(
        favourites, neighbours.join(hot_movies, "mid", "left_anti")
    )
    ranked = _rank_candidates(
        model,
        candidates.union(matches.withColumn("votes", F.lit(0))),
        rated_pairs,
        depth,
    )
    return _add_favourite_counts(materialize(ranked), hot_favourites, neighbours)


def _get_top_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return each user's distinct top-rated pairs. Only these rows are shuffled by pair."""
    max_ratings = ratings.groupBy("uid").agg(F.max("rating").alias("highest"))
    ratings_with_max = join_by_id(
        ratings.select(*PAIR_KEYS, "rating"), max_ratings, "uid"
    )
    return materialize_step(
        ratings_with_max.filter("rating = highest").select(PAIR_KEYS).distinct()
    )


def _generate_candidates(favourites: DataFrame, neighbours: DataFrame) -> DataFrame:
    return favourites.join(neighbours, "mid").selectExpr(
        "uid", "sim_id AS mid", "1 AS votes"
    )


def _rank_candidates(
    model: FactorModel, candidates: DataFrame, rated_pairs: DataFrame, depth: int
) -> DataFrame:
    candidate_counts = candidates.groupBy(PAIR_KEYS).agg(
        F.sum("votes").alias("favourite_count")
    )
    scored = model.predict(
        candidate_counts.join(rated_pairs, PAIR_KEYS, "left_anti"), keep_unknown=False
    )
    return top_n_per_key(
        scored, ["uid"], [rounded_score_desc("prediction"), "mid"], depth
    ).selectExpr("uid", "place", "mid", "prediction AS score", "favourite_count")


def _add_favourite_counts(
    ranked: DataFrame, favourites: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Add the counts from ``favourites`` to ``favourite_count``, only for the rows in ``ranked``."""
    extra_counts = (
        ranked.selectExpr("uid", "mid AS sim_id")
        .join(favourites, "uid")
        .join(neighbours, MOVIE_PAIR, "left_semi")
        .groupBy("uid", F.col("sim_id").alias("mid"))
        .count()
    )
    total = F.col("favourite_count") + F.zeroifnull("count")
    return (
        ranked.join(extra_counts, PAIR_KEYS, "left")
        .withColumn("favourite_count", total)
        .select(ranked.columns)
    )
