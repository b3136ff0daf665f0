"""Incremental updates to active users' factor vectors between training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.least_squares import Objective
from reelwise.operators.als import DEFAULT_LAMBDA
from reelwise.operators.factor_model import get_vector_dimension
from reelwise.operators.least_squares import best_vectors, observations
from reelwise.operators.messages import FIELDS, extract_star_ratings
from reelwise.operators.ranking import first_per_key, latest_first
from reelwise.operators.rating_matrix import solve_user_vectors
from reelwise.operators.ratings import compute_pair_moments
from reelwise.runtime import materialize_step
from reelwise.sources.store import FolderStore
from reelwise.sources.versions import VersionedTable
from reelwise.streaming.hourly_log import RATING_DELIVERY, DeliveryLog
from reelwise.streaming.job import MicroBatch, StreamJob


class UserVectorUpdater(StreamJob):
    """Refit the vector of every user who rates a movie in the model; movie vectors stay fixed.

    Each user's row accumulates the normal equations of all their ratings so far. The valid ratings
    in ``history`` are read only once, on the job's first run.
    """

    def __init__(
        self,
        out: FolderStore,
        movies: DataFrame,
        history: DataFrame,
        reg_lambda: float = DEFAULT_LAMBDA,
    ):
        super().__init__(out)
        self.movies = movies
        self.objectives = [Objective(get_vector_dimension(movies), reg_lambda)]
        self.log = DeliveryLog(out, "learned_messages", RATING_DELIVERY)
        self.table = VersionedTable(
            out.root / "user_vectors",
            "id bigint, rating_count bigint, features array<double>, equations array<double>,"
            " is_active boolean",
            lambda df: first_per_key(df, ["id"], latest_first("rating_count")),
            bucket_by="id",
        )
        if self.table.version() < 0:
            history_moments = materialize_step(
                compute_pair_moments(history).drop("scatter")
            )
            vectors = solve_user_vectors(history_moments, movies, *self.objectives)
            self.table.replace(
                vectors.withColumn("is_active", F.lit(False)), 0, is_merged=True
            )

    def process(self, batch: MicroBatch) -> None:
        new_ratings = self.log.admit(extract_star_ratings(batch.rows), batch).select(
            FIELDS
        )
        movie_factors = batch.narrow(self.movies, new_ratings.select("mid"))
        new_observations = batch.keep(
            observations(new_ratings.join(movie_factors, "mid"), "uid")
        )
        previous_state = self.table.look_up(
            new_observations.select("id"), batch.version - 1
        )
        vectors = best_vectors(
            new_observations, self.objectives, earlier=previous_state
        )
        active_vectors = vectors.withColumn("is_active", F.lit(True))
        self.table.upsert(active_vectors, batch.version, is_merged=True)

    def result(self) -> DataFrame:
        active_vectors = self.table.read().filter("is_active")
        return active_vectors.selectExpr("id AS uid", "rating_count", "features")
