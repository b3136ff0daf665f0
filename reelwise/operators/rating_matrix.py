"""Alternating least squares (ALS) implemented as a loop of joins and grouped regressions.

Spark ML's ALS always initializes randomly, runs to completion and keeps all ratings for an id in
one task. This implementation also supports warm starts, inspecting the model between iterations,
learning biases, fitting several settings in one pass and splitting skewed ids across tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.kernels import arrays
from reelwise.kernels.excerpts import (
    ColumnReader,
    TableSubset,
    held_column,
    stored_column,
)
from reelwise.kernels.least_squares import Objective, Observations, solve_equations
from reelwise.operators.least_squares import SOLVED_COLUMNS, finish_split_ids
from reelwise.operators.side_tables import (
    SideTable,
    ParquetSideTable,
    can_read_in_place,
    build_side_table,
)
from reelwise.operators.skew import join_by_id
from reelwise.runtime import (
    prepare_lookup_table,
    materialize,
    materialize_step,
    parallelism,
    run_concurrently,
)

MAX_PAIRS_PER_BLOCK = 2_000_000
# Approximate limit on the number of vector elements that one task holds in memory.
MAX_VALUES_PER_BLOCK = 24_000_000
MAX_PAIRS_PER_SLICE = 20_000
ITERATIONS_PER_CHECKPOINT = 5
PREDICTIONS_PER_STEP = 8192
ROWS_PER_BATCH = 2048
OTHER_SIDE = {"uid": "mid", "mid": "uid"}


class NoRatingsError(ValueError):
    """Raised when there are no usable ratings to train on."""

    def __init__(self):
        super().__init__("cannot fit a model: there are no usable ratings to train on")


class RatingLists:
    """Per-user or per-movie lists of ``compute_pair_moments`` rows, hash-partitioned into blocks.

    An id with more than ``slice_size`` pairs is split into slices that are spread across blocks.
    """

    def __init__(self, pairs: DataFrame, side: str, num_blocks: int, slice_size: int):
        self.blocks = num_blocks
        pairs = pairs.selectExpr(
            f"{side} AS id", f"{OTHER_SIDE[side]} AS other", "count", "mean"
        )
        slice_counts = pairs.groupBy("id").agg(
            F.ceil(F.count("*") / slice_size).alias("slices")
        )
        split_ids = prepare_lookup_table(slice_counts.filter(F.col("slices") > 1))
        self.has_split_ids = not split_ids.isEmpty()
        self.lists = materialize_step(
            pairs.join(split_ids, "id", "left")
            .select(
                *pairs.columns, F.pmod(F.xxhash64("other"), "slices").alias("slice")
            )
            .repartition(num_blocks, "id", "slice")
            .groupBy("id", "slice")
            .agg(
                F.sort_array(F.collect_list(F.struct("other", "count", "mean"))).alias(
                    "pairs"
                )
            )
            .select(
                F.pmod(F.hash("id", "slice"), F.lit(num_blocks)).alias("block"),
                "id",
                F.isnull("slice").alias("is_whole"),
                *[
                    F.col("pairs")[name].alias(f"{name}s")
                    for name in ("other", "count", "mean")
                ],
            )
        )

    def meet(
        self,
        fixed: SideTable,
        block_fn: Callable,
        schema: str,
        own: SideTable | None = None,
    ) -> DataFrame:
        """Apply ``block_fn(lists, subset)`` to each block and the ``fixed`` rows it references.

        If ``own`` is given, a second ``TableSubset`` holds that table's rows for the lists' ids.
        When all tables are Parquet-backed, they are read directly to avoid a shuffle. Otherwise,
        their rows are shuffled once per block rather than once per rating.
        """
        tables = [fixed] if own is None else [fixed, own]
        table_indices = range(len(tables))

        def process(lists: pa.Table, readers: Sequence[ColumnReader]) -> pa.Table:
            lookup_ids = pc.list_flatten(lists["others"]), lists["id"]
            return block_fn(lists, *map(TableSubset, readers, lookup_ids))

        def process_parquet(
            files: list[list[str]], batches: Iterator[pa.RecordBatch]
        ) -> Iterator:
            if block := list(filter(len, batches)):
                readers = [partial(stored_column, paths) for paths in files]
                yield from process(pa.Table.from_batches(block), readers).to_batches(
                    ROWS_PER_BATCH
                )

        def process_shuffled(lists: pa.Table, rows: pa.Table) -> pa.Table:
            parts = [rows.filter(pc.field("side") == index) for index in table_indices]
            return process(
                lists.sort_by("id"), [partial(held_column, part) for part in parts]
            )

        if all(isinstance(table, ParquetSideTable) for table in tables):
            files = [table.files() for table in tables]
            return self.lists.mapInArrow(partial(process_parquet, files), schema)
        rows = fixed.rows.join(self._needs.toDF("reader", "id"), "id").withColumn(
            "side", F.lit(0)
        )
        if own is not None:
            id_to_block = self.lists.selectExpr(
                "block AS reader", "id", "1 AS side"
            ).distinct()
            rows = rows.unionByName(
                own.rows.join(id_to_block, "id"), allowMissingColumns=True
            )
        cogrouped = self._by(self.lists, "block").cogroup(self._by(rows, "reader"))
        return cogrouped.applyInArrow(process_shuffled, schema)

    @cached_property
    def _needs(self) -> DataFrame:
        return prepare_lookup_table(
            self.lists.select("block", F.explode("others").alias("id")).distinct()
        )

    def _by(self, df: DataFrame, block_col: str) -> GroupedData:
        """Group with one partition per block; hashing block ids would load tasks unevenly."""
        return df.repartitionById(self.blocks, block_col).groupBy(block_col)


class RatingMatrix:
    """Materialized ``compute_pair_moments`` rows, grouped by user and by movie for ALS iterations.

    Blocks and slices only partition the work. Their number does not affect the model, apart from
    floating-point rounding.

    Args:
        width: total vector dimension. Wider vectors get smaller blocks.
        max_width: largest dimension of a single objective, when fitting several.
    """

    def __init__(
        self,
        pairs: DataFrame,
        width: int,
        num_blocks: int | None = None,
        slice_size: int = MAX_PAIRS_PER_SLICE,
        max_width: int | None = None,
    ):
        spark = pairs.sparkSession
        cores = parallelism(pairs.sparkSession)
        num_pairs, *id_counts = pairs.agg(
            F.count("*"), *map(F.approx_count_distinct, OTHER_SIDE)
        ).first()
        if not num_pairs:
            raise NoRatingsError()
        self.stores_vectors = can_read_in_place(spark, max(id_counts))
        # Parquet-backed vectors are loaded one objective at a time.
        loaded_width = max_width if max_width and self.stores_vectors else width
        # The number of vectors a block needs is bounded by its pair count and the distinct ids.
        vectors_fit = (
            min(MAX_PAIRS_PER_BLOCK, max(id_counts)) * loaded_width
            <= MAX_VALUES_PER_BLOCK
        )
        block_size = (
            MAX_PAIRS_PER_BLOCK if vectors_fit else MAX_VALUES_PER_BLOCK / loaded_width
        )
        min_blocks = max(
            num_pairs / block_size, max(id_counts) * width / MAX_VALUES_PER_BLOCK
        )
        self.blocks = num_blocks or cores * math.ceil(min_blocks / cores)
        jobs = [
            partial(RatingLists, pairs, side, self.blocks, slice_size)
            for side in OTHER_SIDE
        ]
        self.by_user, self.by_movie = run_concurrently(spark, *jobs)

    def ids(self, side: str) -> DataFrame:
        """Return the distinct ``uid`` or ``mid`` values in an ``id`` column."""
        return (
            (self.by_user if side == "uid" else self.by_movie)
            .lists.select("id")
            .distinct()
        )

    def alternate(
        self, movies: DataFrame, objectives: Sequence[Objective], iterations: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run ``iterations`` ALS iterations, each updating user factors and then movie factors.

        Starts from movie factors ``(id, features)`` and returns user and movie factors as
        ``(id, rating_count, features, explained)``. The vectors of all objectives are concatenated
        in ``features``.
        """
        state = ALSState(self, movies, objectives)
        state.advance(iterations)
        return state.vectors()


class ALSState:
    """The state of an ALS fit, initialized from movie factors ``(id, features)``.

    ``users`` and ``movies`` have one vector column per objective. Each update releases the table
    it replaces, so storage stays at the size of one model regardless of the iteration count.
    """

    def __init__(
        self, ratings: RatingMatrix, movies: DataFrame, objectives: Sequence[Objective]
    ):
        self._ratings = ratings
        self.objectives = list(objectives)
        initial = self._in_columns(
            movies.select("id", F.col("features").cast("array<double>"))
        )
        self.movies = (
            ParquetSideTable(initial) if ratings.stores_vectors else SideTable(initial)
        )
        self.users = SideTable(initial.limit(0))
        self._kept: list[SideTable] = []

    def advance(self, iterations: int, num_objectives: int | None = None) -> None:
        """Run ALS iterations, keeping only the first ``num_objectives`` objectives if given."""
        if iterations < 1:
            raise ValueError("iterations must be at least 1")
        self.objectives = self.objectives[:num_objectives]
        for iteration in range(1, iterations + 1):
            is_last = iteration == iterations
            is_checkpoint = is_last or iteration % ITERATIONS_PER_CHECKPOINT == 0
            self._discard(self.users)
            self.users = self._renew(self._ratings.by_user, self.movies, is_checkpoint)
            self._discard(self.movies)
            self.movies = self._renew(self._ratings.by_movie, self.users, is_last)

    def vectors(self, run: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Return user and movie factors as ``(id, rating_count, features, explained)``.

        ``run`` selects one objective by index; by default, all are included. The results are valid
        until the next ``advance`` or ``discard``, or indefinitely after calling ``keep``.
        """
        runs = range(len(self.objectives)) if run is None else [run]
        features = F.concat(*map(_vector_column, runs)).alias("features")
        return tuple(
            table.rows.filter(F.isnotnull("id")).select(
                "id", "rating_count", features, "explained"
            )
            for table in (self.users, self.movies)
        )

    def keep(self) -> None:
        """Retain the current factor tables so that they are never released."""
        self._kept = [self.users, self.movies]

    def discard(self) -> None:
        """End the fit and release its factor tables, unless retained by ``keep``."""
        self._discard(self.users)
        self._discard(self.movies)

    def _discard(self, table: SideTable) -> None:
        if table not in self._kept:
            table.discard()

    def _renew(
        self, side: RatingLists, fixed: SideTable, is_checkpoint: bool
    ) -> SideTable:
        solved = side.meet(
            fixed, partial(_solve_block, objectives=self.objectives), SOLVED_COLUMNS
        )
        if self._ratings.stores_vectors:
            return self._store(solved, side.has_split_ids)
        if side.has_split_ids:
            solved = finish_split_ids(solved, self.objectives)
        factors = self._in_columns(solved.drop("equations"))
        return SideTable(materialize_step(factors) if is_checkpoint else factors)

    def _store(self, solved: DataFrame, has_split_ids: bool) -> ParquetSideTable:
        """Write factors to Parquet.

        Slices are written with a null ``id`` and are the only rows shuffled for aggregation.
        """
        is_slice = F.size("equations") > 0
        id_cols = {
            "owner": F.when(is_slice, F.col("id")),
            "id": F.when(~is_slice, F.col("id")),
        }
        table = ParquetSideTable(self._in_columns(solved.withColumns(id_cols)))
        if has_split_ids:
            empty_array = F.array().cast("array<double>")
            slices = table.rows.filter(F.isnull("id")).withColumns(
                {
                    "id": F.col("owner"),
                    "features": empty_array,
                    "explained": empty_array,
                }
            )
            merged = finish_split_ids(slices.select(solved.columns), self.objectives)
            table.append(self._in_columns(merged.withColumn("owner", F.col("id"))))
        return table

    def _in_columns(self, df: DataFrame) -> DataFrame:
        widths = [objective.width for objective in self.objectives]
        vector_exprs = [
            f"slice(features, {start}, {width}) AS {_vector_column(run)}"
            for run, (start, width) in enumerate(
                zip(accumulate(widths, initial=1), widths)
            )
        ]
        return df.selectExpr("*", *vector_exprs).drop("features")


class HeldOutRatings:
    """Materialized ``compute_pair_moments`` rows for evaluating models fit on a ``RatingMatrix``.

    ``rows`` is the total rating count; ``scored_rows`` counts ratings whose user and movie both
    appear in the training set.
    """

    def __init__(self, pairs: DataFrame, train_matrix: RatingMatrix):
        scored = pairs
        for side in OTHER_SIDE:
            scored = join_by_id(scored, train_matrix.ids(side).toDF(side), side)
        scored = materialize(scored)
        totals = [F.zeroifnull(F.sum(name)) for name in ("count", "scatter")]
        self._lists, (self.rows, _), (self.scored_rows, self._scatter) = (
            run_concurrently(
                pairs.sparkSession,
                partial(
                    RatingLists, scored, "uid", train_matrix.blocks, MAX_PAIRS_PER_SLICE
                ),
                pairs.agg(*totals).first,
                scored.agg(*totals).first,
            )
        )

    def squared_errors(self, state: ALSState) -> list[float]:
        """Return the sum of squared errors for each objective's current model."""
        ranks = [objective.rank for objective in state.objectives]
        score_fn = partial(_compute_squared_errors, ranks=ranks)
        sse = self._lists.meet(
            state.movies, score_fn, "model bigint, errors double", own=state.users
        )
        sse_by_model = dict(sse.groupBy("model").sum("errors").collect())
        return [
            self._scatter + sse_by_model.get(model, 0.0) for model in range(len(ranks))
        ]


def build_user_rating_lists(pairs: DataFrame) -> RatingLists:
    """Group materialized ``compute_pair_moments`` rows by user into blocks of bounded size."""
    cores = parallelism(pairs.sparkSession)
    num_blocks = cores * max(1, math.ceil(pairs.count() / MAX_PAIRS_PER_BLOCK / cores))
    return RatingLists(pairs, "uid", num_blocks, MAX_PAIRS_PER_SLICE)


def solve_user_vectors(
    pairs: DataFrame, movies: DataFrame, objective: Objective
) -> DataFrame:
    """Solve for user factors as in ``best_vectors``, holding the ``movies`` factors fixed.

    ``pairs`` holds materialized ``compute_pair_moments`` rows. Pairs with an unknown movie are
    ignored. Pairs are never shuffled with their movie vectors attached.
    """
    factors = build_side_table(movies.selectExpr("mid AS id", "features"))
    solve_fn = partial(_build_and_solve_normal_equations, objective=objective)
    schema = f"{SOLVED_COLUMNS}, is_whole boolean"
    solved = materialize_step(
        build_user_rating_lists(pairs).meet(factors, solve_fn, schema)
    )
    unsplit, slices = (
        solved.filter(cond).drop("is_whole") for cond in ("is_whole", "NOT is_whole")
    )
    return unsplit.unionByName(finish_split_ids(slices, [objective]))


def _build_and_solve_normal_equations(
    lists: pa.Table, vectors: TableSubset, objective: Objective
) -> pa.Table:
    """Return the normal equations and their solution for each list referencing a known vector."""
    lengths, counts, means = _unpack_rating_lists(lists)
    is_known = vectors.rows >= 0
    list_rows, sizes = np.unique(
        np.arange(len(lists)).repeat(lengths)[is_known], return_counts=True
    )
    observations = Observations(
        sizes, vectors.rows[is_known], counts[is_known], means[is_known]
    )
    equations = observations.equations(
        vectors.matrix("features", objective.width), objective
    )
    features, explained = solve_equations(
        equations, observations.rating_counts, objective
    )
    return pa.table(
        {
            "id": lists["id"].take(list_rows),
            "rating_count": observations.rating_counts,
            "features": arrays.matrix_to_list_array(features),
            "explained": arrays.matrix_to_list_array(explained[:, None]),
            "equations": arrays.matrix_to_list_array(equations),
            "is_whole": lists["is_whole"].take(list_rows),
        }
    )


def _vector_column(run: int) -> str:
    return f"vector_{run}"


def _solve_block(
    lists: pa.Table, vectors: TableSubset, objectives: Sequence[Objective]
) -> pa.Table:
    """Solve for the factors of unsplit lists and build partial normal equations for slices."""
    lengths, counts, means = _unpack_rating_lists(lists)
    is_whole = arrays.flat(lists["is_whole"])

    def select_observations(list_mask: np.ndarray) -> Observations:
        mask = np.repeat(list_mask, lengths)
        return Observations(
            lengths[list_mask], vectors.rows[mask], counts[mask], means[mask]
        )

    unsplit = select_observations(is_whole)
    slices = select_observations(~is_whole)
    offsets = np.cumsum([0, *[objective.width for objective in objectives]])
    features = np.zeros((len(lists), offsets[-1]))
    explained = np.zeros((len(lists), len(objectives)))
    slice_equations = []
    for run, objective in enumerate(objectives):
        fixed = vectors.matrix(_vector_column(run), objective.width)
        solution, explained[is_whole, run] = unsplit.solve(fixed, objective)
        features[is_whole, offsets[run] : offsets[run + 1]] = solution
        slice_equations.append(slices.equations(fixed, objective))
    equations = np.hstack(slice_equations)
    return pa.table(
        {
            "id": lists["id"],
            "rating_count": np.add.reduceat(counts, np.cumsum(lengths) - lengths),
            "features": arrays.matrix_to_list_array(features),
            "explained": arrays.matrix_to_list_array(explained),
            "equations": arrays.to_list_array(
                ~is_whole * equations.shape[1], equations.ravel()
            ),
        }
    )


def _compute_squared_errors(
    lists: pa.Table, movies: TableSubset, users: TableSubset, ranks: Sequence[int]
) -> pa.Table:
    lengths, counts, means = _unpack_rating_lists(lists)
    user_rows = np.repeat(users.rows, lengths)
    errors = np.zeros(len(ranks))
    for run, rank in enumerate(ranks):
        user_vecs, movie_vecs = (
            side.matrix(_vector_column(run), rank) for side in (users, movies)
        )
        for batch in arrays.pieces(np.arange(len(user_rows)), PREDICTIONS_PER_STEP):
            preds = np.einsum(
                "ij,ij->i", user_vecs[user_rows[batch]], movie_vecs[movies.rows[batch]]
            )
            errors[run] += counts[batch] @ (preds - means[batch]) ** 2
    return pa.table({"model": np.arange(len(ranks)), "errors": errors})


def _unpack_rating_lists(lists: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the list lengths and the flattened per-pair rating counts and means."""
    counts = arrays.flatten_lists(lists["counts"])
    means = arrays.flatten_lists(lists["means"])
    return arrays.list_lengths(lists["others"]), counts, means
