"""Validation, deduplication and profiling of the rating history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.clock import utc_month
from reelwise.operators.ranking import first_per_key, latest_first, top_n_per_key

MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_LIKED_RATING = 4.0
PAIR_KEYS = ["uid", "mid"]

# Sketches with 2**14 entries are exact up to that many ids, with about 0.8% error above that.
SKETCH_SIZE_LOG2 = 14


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null user and movie ids and an in-range rating."""
    return (
        F.col("uid").isNotNull()
        & F.col("mid").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that are valid for training, without deduplicating them."""
    return ratings.filter(is_valid_rating())


def filter_liked_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows rated between ``MIN_LIKED_RATING`` and ``MAX_RATING``, inclusive."""
    return ratings.filter(F.col("rating").between(MIN_LIKED_RATING, MAX_RATING))


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'ok' for a valid row, otherwise the first failed check."""
    status = (
        F.when(F.col("uid").isNull(), "no_user")
        .when(F.col("mid").isNull(), "no_movie")
        .when(F.col("rating").isNull() | F.isnan("rating"), "no_rating")
        .when(~is_valid_rating(), "out_of_range")
        .otherwise("ok")
    )
    return ratings.withColumn("status", status)


def nullify_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Select ``(uid, mid, rating)``, nulling invalid rows so they can be counted as one group."""
    return ratings.select(
        [F.when(is_valid_rating(), F.col(c)).alias(c) for c in (*PAIR_KEYS, "rating")]
    )


def compute_pair_moments(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the rating ``count``, ``mean`` and ``scatter`` for each user-movie pair.

    ``scatter`` is the sum of squared deviations from the mean. These are sufficient statistics for
    training and scoring, so repeated ratings of a pair collapse into one row.
    """
    return ratings.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.count("*").alias("count"),
        (F.sum("rating") / F.count("*")).alias("mean"),
        (F.var_pop("rating") * F.count("*")).alias("scatter"),
    )


def mean_rating() -> Column:
    """Return an aggregate for the count-weighted mean rating of ``compute_pair_moments`` rows."""
    return F.sum(F.col("mean") * F.col("count")) / F.sum("count")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-movie pair."""
    return first_per_key(ratings, PAIR_KEYS, latest_first("rated_at", "rating_id"))


def get_latest_with_history(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating with its ``versions`` count and ``previous_rating``."""
    order = latest_first("rated_at", "rating_id")
    previous_rating = F.lead("rating").over(
        Window.partitionBy(*PAIR_KEYS).orderBy(*order)
    )
    latest_ratings = (
        top_n_per_key(ratings, PAIR_KEYS, order, 2)
        .withColumn("previous_rating", previous_rating)
        .filter(F.col("place") == 1)
    )
    version_counts = ratings.groupBy(*PAIR_KEYS).agg(F.count("*").alias("versions"))
    return latest_ratings.join(version_counts, PAIR_KEYS).select(
        *PAIR_KEYS, "rating_id", "rating", "rated_at", "versions", "previous_rating"
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the total row count and valid-rating statistics, using a single scan."""
    by_pair = nullify_invalid_ratings(ratings).groupBy(*PAIR_KEYS)
    pair_stats = by_pair.agg(
        F.count("*").alias("rows"),
        F.count("rating").alias("valid"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
        F.sum("rating").alias("total"),
    )
    summary = pair_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("total_rows"),
        F.zeroifnull(F.sum("valid")).alias("valid_rows"),
        F.count_distinct("uid").alias("user_count"),
        F.count_distinct("mid").alias("movie_count"),
        F.count("uid").alias("pair_count"),
        F.min("low").alias("min_rating"),
        F.max("high").alias("max_rating"),
        F.try_divide(F.sum("total"), F.sum("valid")).alias("mean_rating"),
    )
    matrix_size = F.col("user_count").cast("double") * F.col("movie_count")
    return summary.withColumn("density", F.try_divide("pair_count", matrix_size))


def compute_monthly_growth(ratings: DataFrame) -> DataFrame:
    """Count ratings per month and estimate monthly and cumulative distinct users and movies.

    Theta sketches keep the smallest hashes, so unlike HyperLogLog sketches their estimate does not
    depend on row order. The cumulative window only processes one row per month.
    """
    monthly_sketches = (
        ratings.filter(F.col("rated_at").isNotNull())
        .groupBy(utc_month("rated_at").alias("month_start"))
        .agg(
            F.count("*").alias("rating_rows"),
            F.theta_sketch_agg("uid", SKETCH_SIZE_LOG2).alias("users"),
            F.theta_sketch_agg("mid", SKETCH_SIZE_LOG2).alias("movies"),
        )
    )

    def estimate_cumulative_distinct(sketch_col: str) -> Column:
        union = F.theta_union_agg(sketch_col, SKETCH_SIZE_LOG2).over(
            Window.orderBy("month_start")
        )
        return F.theta_sketch_estimate(union)

    return monthly_sketches.select(
        "month_start",
        "rating_rows",
        F.theta_sketch_estimate("users").alias("user_count"),
        F.theta_sketch_estimate("movies").alias("movie_count"),
        estimate_cumulative_distinct("users").alias("users_so_far"),
        estimate_cumulative_distinct("movies").alias("movies_so_far"),
    )


def compute_movie_stats(ratings: DataFrame, model_movies: DataFrame) -> DataFrame:
    """Compute rating statistics for every movie that has ratings or is in the model."""
    rating_stats = ratings.groupBy("mid").agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("uid").alias("rater_count"),
        F.avg("rating").alias("mean_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    model_flags = model_movies.select("mid", F.lit(True).alias("in_model"))
    return rating_stats.join(model_flags, "mid", "full").fillna(
        {"rating_count": 0, "rater_count": 0, "in_model": False}
    )
