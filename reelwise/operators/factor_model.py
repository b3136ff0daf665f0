"""Prediction, recommendation and similarity search for a matrix factorization model."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import dot
from reelwise.operators.dense_ids import ENTITY_NAMES
from reelwise.operators.side_tables import look_up, should_use_lookup
from reelwise.operators.skew import join_lookup_tables
from reelwise.operators.vector_search import top_matches
from reelwise.runtime import run_concurrently, create_small_dataframe

MOVIES_PER_USER = 5
NEIGHBOURS_PER_MOVIE = 10
NEIGHBOURS_PER_USER = 10
DEFAULT_ANN_RECALL = 0.95
# For broadcast size estimates, this many factors are equivalent to one narrow row.
FACTORS_PER_ROW = 4


def get_vector_dimension(vectors: DataFrame) -> int:
    """Return the dimension of the equal-length ``features`` vectors, or 0 for an empty table."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 0


@dataclass(frozen=True)
class FactorModel:
    """User ``(uid, features)`` and movie ``(mid, features)`` factors, scored by dot product."""

    users: DataFrame
    movies: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, or 0 for an empty model."""
        return get_vector_dimension(self.movies) or get_vector_dimension(self.users)

    @cached_property
    def _counts(self) -> dict[str, int]:
        """Row counts of the factor tables, keyed by ``uid`` and ``mid``."""
        counts = run_concurrently(
            self.users.sparkSession, self.users.count, self.movies.count
        )
        return dict(zip(ENTITY_NAMES, counts))

    def vectors(self) -> DataFrame:
        """Union the user and movie factors into one table keyed by ``(side, entity_id)``."""
        users, movies = (
            df.select(F.lit(side).alias("side"), "*").withColumnRenamed(
                key, "entity_id"
            )
            for df, (key, side) in zip((self.users, self.movies), ENTITY_NAMES.items())
        )
        return users.unionByName(movies)

    def only(self, uid: int | None = None, mid: int | None = None) -> "FactorModel":
        """Filter the model to one user, one movie or both for a point query."""
        return FactorModel(
            self.users if uid is None else self.users.filter(F.col("uid") == uid),
            self.movies if mid is None else self.movies.filter(F.col("mid") == mid),
        )

    def predict_one(self, uid: int, mid: int) -> float | None:
        """Predict the rating for one user-movie pair, or return None if either id is unknown."""
        pair = create_small_dataframe(
            self.users.sparkSession, [(uid, mid)], "uid bigint, mid bigint"
        )
        return self.only(uid, mid).predict(pair).first().prediction

    def attach(
        self, pairs: DataFrame, how: str = "left", pair_count: int = 0
    ) -> DataFrame:
        """Add ``user_vector`` and ``movie_vector`` to rows with a ``uid`` and a ``mid``.

        If ``pair_count`` is given, large inputs can use a map-side lookup that avoids
        materializing them first.
        """
        users = self.users.select("uid", F.col("features").alias("user_vector"))
        movies = self.movies.select("mid", F.col("features").alias("movie_vector"))
        tables = {"uid": users, "mid": movies}
        if should_use_lookup(pair_count, tables):
            return look_up(pairs, tables, how)
        return join_lookup_tables(
            pairs, tables, how, self._counts, 1 + self.rank // FACTORS_PER_ROW
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = True) -> DataFrame:
        """Add the unclipped ``prediction``; pairs with an unknown id get null or are dropped."""
        prediction = dot("user_vector", "movie_vector", self.rank)
        with_vectors = self.attach(pairs, "left" if keep_unknown else "inner")
        return with_vectors.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(
        self,
        depth: int | str = MOVIES_PER_USER,
        seen: DataFrame | None = None,
        recall: float | None = None,
    ) -> DataFrame:
        """Return top movies per user as ``(uid, place, mid, score)``, excluding ``seen`` pairs."""
        excluded = (
            None if seen is None else seen.selectExpr("uid AS id", "mid AS match_id")
        )
        matches = top_matches(
            self.users.withColumnRenamed("uid", "id"),
            self.movies.withColumnRenamed("mid", "id"),
            depth,
            excluded=excluded,
            recall=recall,
        )
        return matches.toDF("uid", "place", "mid", "score")

    def audience(self, depth: int | str) -> DataFrame:
        """Return the highest-scoring users per movie as ``(mid, place, uid, score)``."""
        matches = top_matches(
            self.movies.withColumnRenamed("mid", "id"),
            self.users.withColumnRenamed("uid", "id"),
            depth,
        )
        return matches.toDF("mid", "place", "uid", "score")


def find_similar_movies(
    movies: DataFrame,
    depth: int | str = NEIGHBOURS_PER_MOVIE,
    *,
    exclude_self: bool = True,
    asked: DataFrame | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Rows ``(mid, place, sim_id, similarity)`` by cosine, for all movies or the ``asked`` ones."""
    matches = top_matches(
        (movies if asked is None else asked).withColumnRenamed("mid", "id"),
        movies.withColumnRenamed("mid", "id"),
        depth,
        by_cosine=True,
        exclude_self=exclude_self,
        recall=recall,
    )
    return matches.toDF("mid", "place", "sim_id", "similarity")


def find_similar_users(
    users: DataFrame, depth: int, recall: float | None = None
) -> DataFrame:
    """Return nearest neighbours by cosine similarity as ``(uid, place, other_uid, similarity)``.

    Self-matches are excluded.
    """
    vectors = users.withColumnRenamed("uid", "id")
    matches = top_matches(
        vectors, vectors, depth, by_cosine=True, exclude_self=True, recall=recall
    )
    return matches.toDF("uid", "place", "other_uid", "similarity")
