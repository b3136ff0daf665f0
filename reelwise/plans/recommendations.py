"""Jobs that recommend movies to users, and users to movies."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.clock import during_days, utc_date
from reelwise.operators import recommend_table, serving
from reelwise.operators.factor_model import (
    DEFAULT_ANN_RECALL,
    MOVIES_PER_USER,
    NEIGHBOURS_PER_MOVIE,
    find_similar_movies,
)
from reelwise.operators.item_cf import item_neighbours, recommend_from_neighbours
from reelwise.operators.neighbours import offer_neighbours
from reelwise.operators.ranking import top_with_ties
from reelwise.operators.ratings import filter_liked_ratings
from reelwise.operators.requests import answer_requests, validate_requests
from reelwise.operators.reranking import rerank_neighbours
from reelwise.plans.ratings import load_latest_rating_matrix, read_valid_ratings
from reelwise.runtime import materialize
from reelwise.sources.models import read_model
from reelwise.sources.store import (
    get_output_store,
    read_table,
    get_or_create_working_copy,
)
from reelwise.sources.versions import DailyTable

__all__ = [
    "recommend_all_users",
    "recommend_all_users_approx",
    "recommend_unseen_movies",
    "audience_all_movies",
    "predict_requested_pairs",
    "recommend_requested_users",
    "audience_requested_movies",
    "similar_requested_movies",
    "model_request_audit",
    "recommend_cold_users",
    "recommend_everyone",
    "recommendation_reasons",
    "neighbour_candidates_rerank",
    "itemcf_recommend",
    "recommend_blended",
    "recommend_user_feed",
    "offline_list_churn",
    "recommend_table_refresh",
    "recommend_table_prune",
    "history_recommend_backfill",
]

LONG_LIST_SIZE = 10


def recommend_all_users(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Return the top-scoring movies for each user in the model, including already rated ones."""
    return read_model(spark, data_dir).recommend(depth)


def recommend_all_users_approx(
    spark: SparkSession,
    data_dir: str,
    depth: int = MOVIES_PER_USER,
    recall: float = DEFAULT_ANN_RECALL,
) -> DataFrame:
    """Return each user's approximate top movies, scoring only the most promising candidates."""
    return read_model(spark, data_dir).recommend(depth, recall=recall)


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, depth: int = LONG_LIST_SIZE
) -> DataFrame:
    """Return the top unseen movies per user in the model; even invalid ratings count as seen."""
    return read_model(spark, data_dir).recommend(
        depth, seen=read_table(spark, data_dir, "ratings")
    )


def audience_all_movies(
    spark: SparkSession, data_dir: str, depth: int = LONG_LIST_SIZE
) -> DataFrame:
    """Return the users with the highest predicted rating for each movie in the model."""
    return read_model(spark, data_dir).audience(depth)


def predict_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the queued 'predict' requests whose user and movie are both in the model."""
    pairs = _read_requests(spark, data_dir, "predict").select(
        "request_id", "uid", "mid"
    )
    return read_model(spark, data_dir).predict(pairs, keep_unknown=False)


def recommend_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of top movies for the user in each queued 'movies' request."""
    model = read_model(spark, data_dir)
    return answer_requests(
        _read_requests(spark, data_dir, "movies"),
        "uid",
        model.users,
        lambda requested_users, depth: replace(model, users=requested_users).recommend(
            depth
        ),
    )


def audience_requested_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring users for the movie in each queued 'audience' request."""
    model = read_model(spark, data_dir)
    return answer_requests(
        _read_requests(spark, data_dir, "audience"),
        "mid",
        model.movies,
        lambda requested_movies, depth: replace(
            model, movies=requested_movies
        ).audience(depth),
    )


def similar_requested_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar other movies, with titles, for each queued 'similar' request."""
    vectors = read_table(spark, data_dir, "movie_factors")
    results = answer_requests(
        _read_requests(spark, data_dir, "similar"),
        "mid",
        vectors,
        lambda requested_movies, depth: find_similar_movies(
            vectors, depth, asked=requested_movies
        ),
    )
    titles = read_table(spark, data_dir, "movies").selectExpr("mid AS sim_id", "title")
    return results.join(titles, "sim_id", "left").select(*results.columns, "title")


def model_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued request and return its status: 'ok' or the rejection reason."""
    requests = read_table(spark, data_dir, "model_requests")
    return validate_requests(requests, read_model(spark, data_dir))


def recommend_cold_users(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Recommend the unseen movies with the most raters to cold-start users (not in the model)."""
    known_users = read_table(spark, data_dir, "user_factors")
    return serving.popular_unseen(
        read_valid_ratings(spark, data_dir), known_users, depth
    )


def recommend_everyone(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Recommend unseen movies to all users via trained vectors, fold-in or popularity fallback."""
    ratings = read_valid_ratings(spark, data_dir)
    return serving.serve_everyone(read_model(spark, data_dir), ratings, depth)


def recommendation_reasons(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Explain each of a user's top unseen movies with the most similar movie they liked."""
    recommendations = materialize(recommend_unseen_movies(spark, data_dir, depth))
    likes = filter_liked_ratings(read_valid_ratings(spark, data_dir))
    return serving.with_reasons(read_model(spark, data_dir), recommendations, likes)


def neighbour_candidates_rerank(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Rerank the stored neighbours of each user's top-rated movies by predicted rating."""
    return rerank_neighbours(
        read_model(spark, data_dir),
        read_valid_ratings(spark, data_dir),
        read_table(spark, data_dir, "sim_movies"),
        depth,
    )


def itemcf_recommend(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Recommend unseen movies per user by item-based collaborative filtering, without a model."""
    ratings = load_latest_rating_matrix(spark, data_dir)
    return recommend_from_neighbours(
        ratings, item_neighbours(ratings, NEIGHBOURS_PER_MOVIE), depth
    )


def recommend_blended(
    spark: SparkSession, data_dir: str, depth: int = LONG_LIST_SIZE
) -> DataFrame:
    """Blend the offline factor model and item-based recommendations into one ranking per user."""
    recommendations_by_method = {
        "model": recommend_unseen_movies(spark, data_dir, depth),
        "itemcf": itemcf_recommend(spark, data_dir, depth),
    }
    return serving.blend(recommendations_by_method, depth)


def recommend_user_feed(
    spark: SparkSession, data_dir: str, depth: int = LONG_LIST_SIZE
) -> DataFrame:
    """Build a ranked feed per user from the stored offline and real-time recommendations."""
    return recommend_table.user_feed(read_table(spark, data_dir, "recommend"), depth)


def offline_list_churn(
    spark: SparkSession, data_dir: str, depth: int = MOVIES_PER_USER
) -> DataFrame:
    """Count the offline recommendations that a refresh would keep, drop and add for each user."""
    recommendations = recommend_all_users(spark, data_dir, depth)
    return recommend_table.list_churn(
        read_table(spark, data_dir, "recommend"), recommendations
    )


def recommend_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = MOVIES_PER_USER,
) -> DataFrame:
    """Atomically replace the offline rows in a copy of ``recommend`` with model recommendations."""
    store = get_output_store(spark, out_dir, "recommend-refresh")
    refreshed = recommend_table.replace_offline_rows(
        get_or_create_working_copy(store, data_dir, "recommend"),
        recommend_all_users(spark, data_dir, depth),
    )
    return store.publish("recommend", refreshed).withColumn(
        "origin", recommend_table.origin()
    )


def recommend_table_prune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a copy of ``recommend``, drop ineligible rows and return the pruning decisions.

    The real-time job is append-only, so the table grows without bound unless it is pruned.
    """
    store = get_output_store(spark, out_dir, "recommend-prune")
    lookup_tables = [
        read_table(spark, data_dir, name) for name in ("movies", "ratings")
    ]
    pairs = recommend_table.judge_pairs(
        get_or_create_working_copy(store, data_dir, "recommend"), *lookup_tables
    )
    decisions = store.publish("recommend_verdicts", pairs)
    store.publish(
        "recommend", decisions.filter("verdict = 'kept'").drop("copies", "verdict")
    )
    return decisions


def history_recommend_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill recommendations by applying the real-time logic to each UTC day of the history.

    Overwrites the ``recommend_history`` partitions from ``first_day`` to ``last_day``, leaves the
    other days unchanged and returns the full table.
    """
    ratings = (
        read_valid_ratings(spark, data_dir)
        .filter(during_days("rated_at", first_day, last_day))
        .select(utc_date("rated_at").alias("rated_day"), "uid", "mid", "rating")
    )
    top_ratings = top_with_ties(ratings, ["rated_day", "uid"], "rating")
    recommendations = offer_neighbours(
        top_ratings, read_table(spark, data_dir, "sim_movies"), "rated_day"
    )
    store = get_output_store(spark, out_dir, "backfill")
    table = DailyTable(store.root / "recommend_history", "rated_day")
    table.replace(recommendations, first_day, last_day)
    return table.read()


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "model_requests").filter(F.col("kind") == kind)
