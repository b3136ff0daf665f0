"""Serve queued top-N model requests and report why a request cannot be served."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ranking import join_top_n
from reelwise.runtime import materialize

# Supported request kinds and their required arguments.
REQUIRED_ARGS_BY_KIND = {
    "predict": ("uid", "mid"),
    "movies": ("uid", "num"),
    "audience": ("mid", "num"),
    "similar": ("mid", "num"),
}


def answer_requests(
    requests: DataFrame,
    key: str,
    vectors: DataFrame,
    build_rankings: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return the top ``num`` results for the key of each ``(request_id, key, num)`` request.

    ``build_rankings(query_vectors, depth_column)`` is called once, with the largest ``num`` per key.
    """
    requests = requests.filter(F.col("num") >= 1).select("request_id", key, "num")
    max_num_per_key = requests.groupBy(key).agg(F.max("num").alias("num"))
    rankings = build_rankings(materialize(vectors.join(max_num_per_key, key)), "num")
    responses = join_top_n(requests, rankings, key)
    return responses.select("request_id", "place", *rankings.drop("place").columns)


def validate_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return ``(request_id, kind, status)`` rows, where status is 'ok' or the first failed check."""

    def requires_arg(arg_name: str) -> Column:
        return F.col("kind").isin(
            [kind for kind, args in REQUIRED_ARGS_BY_KIND.items() if arg_name in args]
        )

    def is_missing(arg_name: str) -> Column:
        return requires_arg(arg_name) & F.isnull(arg_name)

    status = (
        F.when(
            F.isnull("kind") | ~F.col("kind").isin(*REQUIRED_ARGS_BY_KIND),
            "unknown_kind",
        )
        .when(
            is_missing("uid") | is_missing("mid") | is_missing("num"),
            "missing_argument",
        )
        .when(requires_arg("num") & (F.col("num") < 1), "bad_length")
        .when(requires_arg("uid") & F.isnull("knows_user"), "unknown_user")
        .when(requires_arg("mid") & F.isnull("knows_movie"), "unknown_movie")
        .otherwise("ok")
    )
    return (
        requests.join(
            model.users.selectExpr("uid", "true AS knows_user"), "uid", "left"
        )
        .join(model.movies.selectExpr("mid", "true AS knows_movie"), "mid", "left")
        .select("request_id", "kind", status.alias("status"))
    )
