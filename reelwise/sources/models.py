"""Reading and writing factor models."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwise.operators.factor_model import FactorModel
from reelwise.runtime import run_concurrently
from reelwise.sources.folders import Folder
from reelwise.sources.store import FolderStore, read_table

USERS = "user_factors"
MOVIES = "movie_factors"
METADATA = "metadata"


class InvalidModelError(ValueError):
    """Raised when a saved model is incomplete or inconsistent."""


def read_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Read a model from the ``user_factors`` and ``movie_factors`` tables in ``data_dir``."""
    return FactorModel(
        read_table(spark, data_dir, USERS), read_table(spark, data_dir, MOVIES)
    )


def save_model(model: FactorModel, path: str) -> None:
    """Atomically write the user factors, movie factors and rank to a new directory."""
    spark = model.users.sparkSession

    def write_model_tables(staging_path: str) -> None:
        store = FolderStore(spark, staging_path)
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(model.rank).alias("rank")
        )
        run_concurrently(
            spark,
            lambda: store.create(USERS, model.users.select("uid", "features")),
            lambda: store.create(MOVIES, model.movies.select("mid", "features")),
            lambda: store.create(METADATA, metadata_df),
        )

    Folder(spark, path).create(write_model_tables)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model, validating that all its tables exist and all vectors match the saved rank."""
    store = FolderStore(spark, path)
    if missing := [
        name for name in (USERS, MOVIES, METADATA) if not store.exists(name)
    ]:
        raise InvalidModelError(f"the model in {path} lacks {' and '.join(missing)}")
    rank = store.read(METADATA).first()["rank"]
    model = read_model(spark, path)
    if invalid := model.vectors().filter(~F.size("features").eqNullSafe(rank)).first():
        raise InvalidModelError(
            f"the model in {path} has rank {rank}, but the vector of {invalid.side} {invalid.entity_id}"
            f" has length {len(invalid.features or [])}"
        )
    return model
