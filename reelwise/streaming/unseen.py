"""Real-time recommendations that exclude movies a user has already rated."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.neighbours import (
    MINUTE_RATING,
    USER_MINUTE,
    minute_favourites,
    minute_ratings,
    unseen_neighbours,
)
from reelwise.operators.ranking import first_per_key, latest_first
from reelwise.operators.ratings import PAIR_KEYS
from reelwise.runtime import broadcast_if_small, prepare_lookup_table, run_concurrently
from reelwise.sources.store import FolderStore
from reelwise.sources.versions import VersionedTable
from reelwise.streaming.job import MicroBatch, StreamJob, TableReader


class UnseenRecommender(StreamJob):
    """Per user and minute, recommend the unrated movie most similar to their top-rated movies.

    The job buckets ``history`` by user on its first run and keeps live ratings as state. Each batch
    recomputes a user's recommendations from their earliest minute in that batch onwards, because a
    late rating also affects subsequent minutes.
    """

    def __init__(self, out: FolderStore, similarities: TableReader, history: DataFrame):
        super().__init__(out)
        self.similarities = similarities
        self.history = VersionedTable(
            out.root / "rated_before", "uid bigint, mid bigint", bucket_by="uid"
        )
        self.history.replace(history.select(PAIR_KEYS).dropna().distinct(), version=0)
        self.rated = VersionedTable(
            out.root / "live_ratings",
            MINUTE_RATING,
            lambda df: df.groupBy(*USER_MINUTE, "mid").agg(
                F.max("rating").alias("rating")
            ),
            bucket_by="uid",
        )
        order_by = [*latest_first("written_in", "similarity"), "mid"]
        self.table = VersionedTable(
            out.root / "unseen_recommend",
            "batch_start timestamp, uid bigint, mid bigint, similarity double, rating double,"
            " written_in int",
            lambda df: first_per_key(df, USER_MINUTE, order_by),
        )

    def process(self, batch: MicroBatch) -> None:
        ratings = batch.keep(minute_ratings(batch.rows))
        users = batch.keep(
            ratings.groupBy("uid").agg(F.min("batch_start").alias("since"))
        )
        user_count, _ = run_concurrently(
            self.spark, users.count, lambda: self.rated.upsert(ratings, batch.version)
        )
        users = broadcast_if_small(users, user_count)
        live_df = batch.keep(self.rated.look_up(users.select("uid"), batch.version))
        affected_df = (
            live_df.join(users, "uid").filter("batch_start >= since").drop("since")
        )

        seen_movies = (
            self.history.look_up(users.select("uid"))
            .select(*PAIR_KEYS, F.lit(-math.inf).alias("seen_at"))
            .unionByName(
                live_df.select(
                    *PAIR_KEYS, F.unix_seconds("batch_start").alias("seen_at")
                )
            )
        )
        top_rated_df = batch.keep(minute_favourites(affected_df))
        movie_ids = prepare_lookup_table(top_rated_df.select("mid").distinct())
        similarities = batch.keep(
            self.similarities().join(movie_ids, "mid", "left_semi")
        )
        candidates = unseen_neighbours(top_rated_df, similarities, seen_movies)
        # A tombstone per user and minute clears the old recommendation if no candidate remains.
        updates = candidates.unionByName(
            affected_df.select(USER_MINUTE), allowMissingColumns=True
        )
        self.table.upsert(
            updates.withColumn("written_in", F.lit(batch.version)), batch.version
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("mid").isNotNull()).drop("written_in")
