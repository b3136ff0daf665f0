"""Jobs that load, profile, clean and split the rating history."""

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import ratings as history
from reelwise.operators import splits
from reelwise.operators.dense_ids import IdDictionary, rating_counts
from reelwise.operators.ranking import top_with_ties
from reelwise.operators.rating_import import (
    upsert_parsed_ratings,
    parse_lines,
    rejected_lines,
)
from reelwise.runtime import materialize, materialize_step, run_concurrently
from reelwise.sources.database import (
    DatabaseStore,
    private_database,
    restore_non_finite,
    spell_out_non_finite,
)
from reelwise.sources.store import get_output_store, read_table
from reelwise.sources.text_files import read_lines

__all__ = [
    "ratings_validate_load",
    "rating_import_job",
    "ratings_database_roundtrip",
    "rating_profile",
    "rating_profile_approx",
    "movie_rating_stats",
    "user_top_movies",
    "ratings_latest_per_pair",
    "dense_id_dictionary",
    "split_random_rows",
    "split_three_way",
    "split_by_time",
]

APPEND_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings that have a user ID, a movie ID and an in-range rating."""
    return history.filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_latest_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid ``(uid, mid, rating)`` per user-movie pair, materialized for reuse."""
    latest_ratings = history.get_latest_ratings(read_valid_ratings(spark, data_dir))
    return materialize_step(latest_ratings.select("uid", "mid", "rating"))


def ratings_validate_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid rows to ``ratings`` and invalid rows, with a status, to ``rejected_ratings``."""
    store = get_output_store(spark, out_dir, "validated-ratings")
    ratings = read_table(spark, data_dir, "ratings")
    invalid = history.with_validation_status(ratings).filter("status != 'ok'")
    valid, rejected = run_concurrently(
        spark,
        lambda: store.publish("ratings", history.filter_valid_ratings(ratings)),
        lambda: store.publish("rejected_ratings", invalid),
    )
    return valid.withColumn("status", F.lit("ok")).unionByName(rejected)


def rating_import_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Upsert raw rating lines into the history, keeping the latest rating per user and movie.

    Reads the text files in ``files`` if given, otherwise the ``rating_dump_lines`` table.
    Writes ``current_ratings`` and ``rejected_lines``. The job is idempotent.
    """
    store = get_output_store(spark, out_dir, "rating-import")
    lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, data_dir, "rating_dump_lines")
    )
    parsed = materialize(parse_lines(lines))
    current_ratings = upsert_parsed_ratings(read_valid_ratings(spark, data_dir), parsed)
    merged, _ = run_concurrently(
        spark,
        lambda: store.publish("current_ratings", current_ratings),
        lambda: store.publish("rejected_lines", rejected_lines(parsed)),
    )
    return merged


def ratings_database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    credentials: Mapping[str, str] | None = None,
    append_from: datetime = APPEND_START_TIME,
) -> DataFrame:
    """Load the older ratings into a new database table, append the rest and read the table back.

    Without a JDBC ``url`` the job uses a private in-memory database, which requires local mode.
    """
    ratings = spell_out_non_finite(read_table(spark, data_dir, "ratings"), "rating")
    is_before_cutoff = (F.col("rated_at") < append_from).eqNullSafe(True)
    with (
        nullcontext(url) if url else private_database(spark, bulk_load=True)
    ) as jdbc_url:
        database = DatabaseStore(spark, jdbc_url, credentials if url else None)
        database.create("ratings", ratings.filter(is_before_cutoff))
        database.append_once(
            "ratings", ratings.filter(~is_before_cutoff), f"from-{append_from.date()}"
        )
        return materialize(restore_non_finite(database.read("ratings"), "rating"))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile with row, user and movie counts, rating range and density."""
    return history.profile_ratings(read_table(spark, data_dir, "ratings"))


def rating_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per month and estimate monthly and cumulative distinct users and movies."""
    return history.compute_monthly_growth(read_valid_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and averages for every movie that is rated or in the model."""
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return history.compute_movie_stats(
        read_valid_ratings(spark, data_dir), movie_factors
    )


def user_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest ratings, including ties."""
    return top_with_ties(
        read_valid_ratings(spark, data_dir).drop("rated_at"), ["uid"], "rating"
    )


def ratings_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous rating for each user-movie pair."""
    return history.get_latest_with_history(read_valid_ratings(spark, data_dir))


def dense_id_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign zero-based dense IDs to users and movies, ordered by original ID.

    Writes ``id_dictionary`` and ``dense_ratings``.
    """
    store = get_output_store(spark, out_dir, "dense-ids")
    ratings = read_valid_ratings(spark, data_dir)
    dictionary = IdDictionary.of(rating_counts(ratings).drop("rating_count"))
    entries, _ = run_concurrently(
        spark,
        lambda: store.publish("id_dictionary", dictionary.entries),
        lambda: store.publish("dense_ratings", dictionary.encode(ratings)),
    )
    return entries


def split_random_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly assign each rating to the training (80%) or validation (20%) set."""
    ratings = read_valid_ratings(spark, data_dir).drop("rated_at")
    return splits.split_by_row(ratings, splits.TWO_WAY, seed)


def split_three_way(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Split user-movie pairs 60/20/20 and write ``rating_splits``, partitioned by split name."""
    ratings = read_valid_ratings(spark, data_dir).drop("rated_at")
    split = splits.split_by_pair(ratings, splits.THREE_WAY, seed)
    return get_output_store(spark, out_dir, "splits").publish(
        "rating_splits", split, ["split_name"]
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the most recent 20% of ratings for testing and use the rest for training."""
    return splits.split_at_time(read_valid_ratings(spark, data_dir))
