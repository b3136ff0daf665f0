"""Top-k search between two tables of ``(id, features)`` vectors, without a cross join.

Candidates within the size limits are broadcast. Larger tables, and all approximate searches, use
a distributed ``CellIndex``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import norm
from reelwise.kernels.matching import CandidateSet
from reelwise.operators.cell_index import (
    MATCH_SCHEMA,
    CellIndex,
    add_exclusions,
    repartition_vectors,
    repartition_with_exclusions,
)
from reelwise.runtime import prepare_lookup_table, create_small_dataframe


@dataclass(frozen=True)
class SearchLimits:
    """Broadcast size limits for a search, and the number of rows per side in each tile."""

    broadcast_rows: int = 500_000
    broadcast_numbers: int = 8_000_000
    tile_rows: int = 32_768


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    depth: int | str,
    *,
    by_cosine: bool = False,
    exclude_self: bool = False,
    excluded: DataFrame | None = None,
    recall: float | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the top candidates for each query as ``(id, place, match_id, score)`` rows.

    Scores are dot products or cosine similarities, compared at nine decimal places. Ties are broken
    by ascending id.

    Args:
        depth: the number of matches per query, or the column of ``queries`` that holds it.
        exclude_self: never match a query to the candidate with the same id.
        excluded: ``(id, match_id)`` pairs that must not be matched; any number per query.
        recall: if set, run an approximate search with this target recall.
    """
    if recall is not None and (excluded is not None or not 0 < recall <= 1):
        raise ValueError(
            "recall must lie in (0, 1] and cannot be combined with excluded pairs"
        )
    candidates = candidates.select("id", "features")
    if recall is not None and not by_cosine:
        search = partial(
            top_matches, exclude_self=exclude_self, recall=recall, limits=limits
        )
        return _search_mips_via_cosine(
            queries, candidates, partial(search, depth=depth, by_cosine=True)
        )
    num_candidates, num_dims = candidates.agg(
        F.count("*"), F.max(F.size("features"))
    ).first()
    max_depth = (
        queries.agg(F.max(depth)).first()[0] if isinstance(depth, str) else depth
    )
    max_depth = min(max_depth or 0, num_candidates)
    if max_depth < 1:
        return create_small_dataframe(queries.sparkSession, [], MATCH_SCHEMA).drop(
            "depth"
        )

    depth_col = F.col(depth) if isinstance(depth, str) else F.lit(depth)
    prepared_queries = queries.filter(depth_col >= 1).select(
        "id",
        "features",
        F.least(depth_col, F.lit(num_candidates)).cast("bigint").alias("depth"),
        F.lit(-math.inf).alias("floor"),
        (F.array("id") if exclude_self else F.array())
        .cast("array<bigint>")
        .alias("skip"),
    )
    fits_broadcast = (
        num_candidates <= limits.broadcast_rows
        and num_candidates * num_dims <= limits.broadcast_numbers
    )
    if recall is None and fits_broadcast:
        return _match_broadcast(prepared_queries, candidates, by_cosine, excluded).drop(
            "depth"
        )

    index = CellIndex(candidates, num_candidates, by_cosine, limits.tile_rows)
    if excluded is None:
        index.drop_surplus_copies(max_depth + exclude_self)
    if recall is None:
        return index.search_exactly(prepared_queries, max_depth, excluded).drop("depth")
    return index.search_approximately(prepared_queries, max_depth, recall).drop("depth")


def find_top_matches_per_group(
    queries: DataFrame,
    candidates: DataFrame,
    depth: int,
    excluded: DataFrame,
    tile_rows: int = SearchLimits.tile_rows,
) -> DataFrame:
    """Return a superset of each query's top matches within its ``group``, as ``(id, match_id)``.

    Both inputs have the columns ``(group, id, features)``. Each group is split into tiles of bounded
    size, and each tile emits its top matches per query, skipping ``excluded`` pairs.
    """

    def count_splits(df: DataFrame, split_col: str) -> DataFrame:
        return df.groupBy("group").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{split_col}s")
        )

    def assign_tiles(df: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        split_id = F.pmod(F.xxhash64("id"), F.col(f"{split_col}s")).alias(split_col)
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)
        ).alias(replica_col)
        return df.join(layout, "group").select(*df.columns, split_id, replica_ids)

    def match_tile(chunk: pa.Table, shard: pa.Table) -> pa.Table:
        matches = (
            CandidateSet(shard, by_cosine=False).match(chunk)
            if len(chunk) and len(shard)
            else []
        )
        batches = [batch.select(["id", "match_id"]) for batch in matches]
        return pa.Table.from_batches(
            batches, pa.schema({"id": pa.int64(), "match_id": pa.int64()})
        )

    layout = prepare_lookup_table(
        count_splits(queries, "chunk").join(count_splits(candidates, "shard"), "group")
    )
    tiled_candidates = assign_tiles(candidates, "shard", "chunk")
    candidate_shards = tiled_candidates.filter(F.col("chunk") == 0).selectExpr(
        "`group`", "id AS match_id", "shard"
    )
    exclusions = (
        queries.select("group", "id")
        .join(excluded, "id")
        .join(candidate_shards, ["group", "match_id"])
    )
    search_params = {
        "depth": F.lit(depth).cast("bigint"),
        "floor": F.lit(-math.inf),
        "skip": F.array().cast("array<bigint>"),
    }
    tiled_queries = assign_tiles(queries, "chunk", "shard").withColumns(search_params)
    tile_keys = ["group", "shard", "chunk"]
    chunks = add_exclusions(
        tiled_queries, exclusions, ["group", "shard", "id"]
    ).groupBy(tile_keys)
    shards = tiled_candidates.toDF(*tiled_candidates.columns).groupBy(tile_keys)
    return chunks.cogroup(shards).applyInArrow(match_tile, "id bigint, match_id bigint")


def _search_mips_via_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run a maximum inner product search (MIPS) using a cosine ``search``.

    An extra dimension pads every candidate to the maximum norm and is 0 for queries. Dot products
    are unchanged but now rank the same as cosine similarities (Bachrach et al., "Speeding up the Xbox
    recommender system using a Euclidean transformation for inner-product spaces", 2014).
    """
    vector_norm = norm("features")
    max_norm = candidates.agg(F.max(vector_norm)).first()[0] or 0.0
    padding = F.sqrt(
        F.greatest((max_norm - vector_norm) * (max_norm + vector_norm), F.lit(0.0))
    )
    matches = search(
        queries.withColumn("features", F.array_append("features", F.lit(0.0))),
        candidates.withColumn("features", F.array_append("features", padding)),
    )
    matches_with_scale = matches.join(
        queries.select("id", (max_norm * vector_norm).alias("scale")), "id"
    )
    return matches_with_scale.withColumn(
        "score", F.col("score") * F.col("scale") + 0.0
    ).drop("scale")


def _match_broadcast(
    queries: DataFrame,
    candidates: DataFrame,
    by_cosine: bool,
    excluded: DataFrame | None,
) -> DataFrame:
    """Match queries against broadcast candidates. The caller must check the broadcast size limits."""
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )
    if excluded is None:
        queries = repartition_vectors(queries)
    else:
        # Filter exclusions to candidate ids so each query's list is bounded by the broadcast limit.
        candidate_ids = F.broadcast(candidates.selectExpr("id AS match_id"))
        queries = repartition_with_exclusions(
            queries, excluded.join(candidate_ids, "match_id", "left_semi")
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_set = CandidateSet(broadcast_candidates.value, by_cosine)
        for batch in filter(len, batches):
            yield from candidate_set.match(batch)

    return queries.mapInArrow(match_partition, MATCH_SCHEMA)
