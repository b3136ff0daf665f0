"""Track ALS loss and RMSE per iteration until the fit converges."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import dot
from reelwise.operators.als import AlsSetting, random_start
from reelwise.operators.evaluation import rows_where, squared_error
from reelwise.operators.rating_matrix import ALSState, HeldOutRatings, RatingMatrix
from reelwise.runtime import run_concurrently, create_small_dataframe


def learning_curve(
    train: DataFrame,
    validation: DataFrame,
    setting: AlsSetting,
    tolerance: float,
    seed: int = 0,
) -> DataFrame:
    """Return the loss, training RMSE and validation RMSE after each ALS iteration.

    Both inputs come from ``split_moments``. The loss is the ALS objective per training rating.
    Training stops when the relative improvement in loss drops below ``tolerance``, or after
    ``setting.iterations`` iterations.
    """
    objectives = [setting.objective()]
    ratings = RatingMatrix(train, setting.rank)
    train_count, sum_squares = train.agg(
        rows_where(), F.sum(squared_error(F.lit(0.0)))
    ).first()
    held_out = HeldOutRatings(validation, ratings)
    state = ALSState(ratings, random_start(ratings, objectives, seed), objectives)
    losses, train_rmse, validation_sse = [], [], []
    while len(losses) < setting.iterations and not _has_converged(losses, tolerance):
        state.advance(1)
        (explained, total_penalty), iteration_sse = run_concurrently(
            train.sparkSession,
            partial(_objective_terms, *state.vectors(), setting),
            partial(held_out.squared_errors, state),
        )
        train_mse = max(0.0, sum_squares - explained) / train_count
        losses.append(train_mse + total_penalty / train_count)
        train_rmse.append(math.sqrt(train_mse))
        validation_sse += iteration_sse
    state.discard()

    n_scored = held_out.scored_rows
    validation_rmse = [
        math.sqrt(sse / n_scored) if n_scored else None for sse in validation_sse
    ]
    curve = zip(range(1, len(losses) + 1), losses, train_rmse, validation_rmse)
    schema = "round_no int, loss double, train_rmse double, validation_rmse double"
    return create_small_dataframe(train.sparkSession, list(curve), schema)


def _objective_terms(users: DataFrame, movies: DataFrame, setting: AlsSetting) -> tuple:
    """Return the explained sum of squares and regularization penalty without scoring ratings."""
    penalty = (
        setting.reg_lambda
        * F.col("rating_count")
        * dot("features", "features", setting.rank)
    )
    # Movie factors were solved last, so the users' `explained` values are stale.
    factors = movies.unionByName(users.drop("explained"), allowMissingColumns=True)
    return factors.agg(F.sum(F.get("explained", 0)), F.sum(penalty)).first()


def _has_converged(losses: list[float], tolerance: float) -> bool:
    return len(losses) > 1 and losses[-1] > losses[-2] * (1 - tolerance)
