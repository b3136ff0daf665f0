"""Distributed top-k search over a vector table too large for a single task.

Candidates are partitioned into cells, and each query first probes its highest-ranked cells.

* Exact search then uses the query's k-th best score to prune every cell with a lower upper bound.
  A second pass over the remaining cells completes the results.
* Approximate search skips the second pass. It uses a sample of the queries to calibrate how many
  cells the first pass must probe to reach the target recall on the given data.

A cell's members are split into *shards* and its queries into *chunks*. Each shard-chunk pair forms
a *tile* of bounded size, so neither a large cell nor a heavily queried one lands in a single task.

Tiling replicates a query for every cell it probes, and a dot-product search probes a fixed fraction
of all cells. When possible, that search writes the cells once and reads them in place instead.

Queries are ``(id, features, depth, floor, skip)`` rows, as expected by ``CandidateSet.match``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from reelwise.functions.vectors import rounded_score_desc
from reelwise.kernels.arrays import flat, coalesce_batches, to_list_array
from reelwise.kernels.cells import (
    SAMPLE_ROWS_PER_CELL,
    SCORES_PER_BATCH,
    CellStats,
    fit_partitioner,
)
from reelwise.kernels.excerpts import ROWS_PER_BATCH, read_parquet_batches
from reelwise.kernels.matching import CandidateSet, match_norm_bands, extract_vectors
from reelwise.operators.ranking import top_n_per_key
from reelwise.operators.side_tables import ParquetSideTable, can_read_in_place
from reelwise.runtime import prepare_lookup_table, materialize, parallelism

MATCH_SCHEMA = "id bigint, place int, match_id bigint, score double, depth bigint"
MEMBER_SCHEMA = "id bigint, features array<double>, cell int, extent double"
TILE_KEYS = ["cell", "shard", "chunk"]

MIN_CELLS = 16
MAX_CELLS = 4096
TILES_PER_TASK = 16
CALIBRATION_QUERIES = 1000
EXACT_FIRST_PROBES = 1
# Larger top-k lists are not built within a single task.
MAX_IN_PLACE_DEPTH = 1000
EXCLUSIONS_PER_TASK = 2_000_000


class CellIndex:
    """An index of ``count`` candidates ``(id, features)`` in at most ``MAX_CELLS`` cells."""

    def __init__(
        self, candidates: DataFrame, count: int, by_cosine: bool, tile_rows: int
    ):
        self.by_cosine = by_cosine
        self.tile_rows = tile_rows
        cell_count = min(MAX_CELLS, max(MIN_CELLS, 2 * count // tile_rows))
        sample = _sample(candidates, count, cell_count * SAMPLE_ROWS_PER_CELL)
        partitioner = self.division = fit_partitioner(
            extract_vectors(sample, by_cosine), cell_count, by_cosine
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                cells, extents = partitioner.assign(extract_vectors(batch, by_cosine))
                yield batch.append_column("cell", cells).append_column(
                    "extent", extents
                )

        self._hold(
            repartition_vectors(candidates).mapInArrow(assign_cells, MEMBER_SCHEMA)
        )

    def drop_surplus_copies(self, max_copies: int) -> None:
        """Keep the ``max_copies`` smallest ids among duplicate vectors, as ties are broken by id.

        This requires a shuffle, so it runs only when a cell exceeds the tile size.
        """
        if self.cells.sizes.max() > self.tile_rows:
            dedup_keys = ["cell", "extent", "features"]
            self._hold(
                top_n_per_key(self.members, dedup_keys, ["id"], max_copies).drop(
                    "place"
                )
            )

    def search_exactly(
        self, queries: DataFrame, max_depth: int, exclusions: DataFrame | None
    ) -> DataFrame:
        """Probe the highest-ranked cells, then every other cell that could hold a top-k match."""
        cells = self.cells
        can_stream = not self.by_cosine and max_depth <= MAX_IN_PLACE_DEPTH
        if can_stream and can_read_in_place(queries.sparkSession, cells.sizes.sum()):
            return self._search_in_place(queries, max_depth, exclusions)

        def select_unpruned_cells(
            vectors: np.ndarray, rows: pa.RecordBatch
        ) -> np.ndarray:
            return cells.challengers(
                vectors, flat(rows["floor"]), flat(rows["last_id"])
            )

        first_pass = self._first_choice(queries, EXACT_FIRST_PROBES)
        matches = materialize(
            _merge_top_k(self._visit(first_pass, exclusions), max_depth)
        )
        thresholds = matches.filter(F.col("place") == F.col("depth")).selectExpr(
            "id", "score AS floor", "match_id AS last_id"
        )
        queries_with_thresholds = (
            first_pass.drop("floor")
            .withColumnRenamed("cells", "visited")
            .join(thresholds, "id", "left")
            .fillna({"floor": -math.inf, "last_id": 0})
        )
        second_pass = materialize(
            self._route(queries_with_thresholds, select_unpruned_cells)
            .withColumn("cells", F.array_except("cells", "visited"))
            .filter(F.size("cells") > 0)
            .select(first_pass.columns)
        )
        return _merge_top_k(
            matches.unionByName(self._visit(second_pass, exclusions)), max_depth
        )

    def search_approximately(
        self, queries: DataFrame, max_depth: int, recall: float
    ) -> DataFrame:
        """Probe only as many cells as a sample of the queries needs to reach ``recall``."""
        routed = self._first_choice(
            queries, self._probes_for(queries, max_depth, recall)
        )
        return _merge_top_k(self._visit(routed, None), max_depth)

    def _search_in_place(
        self, queries: DataFrame, max_depth: int, exclusions: DataFrame | None
    ) -> DataFrame:
        """Shuffle the queries once and match them against cells streamed from Parquet.

        Only skewed queries, which have more exclusions than the shard size, fall back to tiling.
        """
        cells = self.cells
        tile_rows = self.tile_rows
        cores = parallelism(queries.sparkSession)
        members = self.members.drop("extent").repartitionByRange(cores, "cell", "id")
        files = list(
            map(
                ParquetSideTable(members, part_by="cell").files, range(len(cells.sizes))
            )
        )

        def read_shards(cell: int) -> Iterator[pa.RecordBatch]:
            return read_parquet_batches(files[cell], ["id", "features"], tile_rows)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, tile_rows):
                yield from match_norm_bands(chunk, cells, read_shards)

        if exclusions is None:
            return repartition_vectors(queries).mapInArrow(match_batches, MATCH_SCHEMA)
        exclusion_counts = exclusions.groupBy("id").count()
        skewed_ids = prepare_lookup_table(
            exclusion_counts.filter(F.col("count") > tile_rows).select("id")
        )
        non_skewed = (
            df.join(skewed_ids, "id", "left_anti") for df in (queries, exclusions)
        )
        matches = repartition_with_exclusions(*non_skewed).mapInArrow(
            match_batches, MATCH_SCHEMA
        )
        queries, exclusions = (
            df.join(skewed_ids, "id", "left_semi") for df in (queries, exclusions)
        )
        if queries.isEmpty():
            return matches
        full_scan = queries.withColumn(
            "cells", F.lit(np.flatnonzero(cells.sizes).tolist())
        )
        return matches.unionByName(
            _merge_top_k(self._visit(full_scan, exclusions), max_depth)
        )

    def _hold(self, members: DataFrame) -> None:
        """Materialise the members and compute per-cell statistics."""
        self.members = materialize(members)
        cell_stats = self.members.groupBy("cell").agg(
            F.count("*"), F.max("extent"), F.min("id")
        )
        self.cells = CellStats.of(self.division, cell_stats.collect())

    def _probes_for(self, queries: DataFrame, max_depth: int, recall: float) -> int:
        """Estimate how many cells a query must probe to find ``recall`` of its exact matches."""
        cells, by_cosine = self.cells, self.by_cosine
        sample = _sample(queries, queries.count(), CALIBRATION_QUERIES)
        if not len(sample):
            return 1

        def match_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell_ranks = cells.preference(extract_vectors(sample, by_cosine)).argsort(
                axis=1
            )
            for batch in filter(len, batches):
                for matches in CandidateSet(batch, by_cosine).match(sample):
                    query_indices = flat(
                        pc.index_in(matches["id"], sample["id"].combine_chunks())
                    )
                    cell_ids = flat(
                        batch["cell"].take(
                            pc.index_in(matches["match_id"], batch["id"])
                        )
                    )
                    yield matches.append_column(
                        "turn", pa.array(cell_ranks[query_indices, cell_ids])
                    )

        exact_matches = _merge_top_k(
            self.members.mapInArrow(match_sample, f"{MATCH_SCHEMA}, turn bigint"),
            max_depth,
        )
        return (
            math.ceil(exact_matches.agg(F.percentile("turn", recall)).first()[0] or 0)
            + 1
        )

    def _first_choice(self, queries: DataFrame, probes: int) -> DataFrame:
        cells = self.cells

        def select_cells(vectors: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
            # Request one extra row because the query may match itself.
            return cells.first_choice(vectors, flat(rows["depth"]) + 1, probes)

        return materialize(self._route(queries, select_cells))

    def _route(
        self,
        queries: DataFrame,
        select_cells: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Add each query's ``cells`` from the mask returned by ``select_cells(vectors, rows)``."""
        by_cosine = self.by_cosine
        batch_size = SCORES_PER_BATCH // self.division.cell_count

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    rows = batch.slice(start, batch_size)
                    cell_mask = select_cells(extract_vectors(rows, by_cosine), rows)
                    cells = np.nonzero(cell_mask)[1].astype(np.int32)
                    yield rows.append_column(
                        "cells", to_list_array(cell_mask.sum(axis=1), cells)
                    )

        schema = StructType(
            [*queries.schema, StructField("cells", ArrayType(IntegerType()))]
        )
        return repartition_vectors(queries).mapInArrow(route_batches, schema)

    def _visit(self, routed: DataFrame, exclusions: DataFrame | None) -> DataFrame:
        """Return each query's top matches from every shard of its ``cells``."""
        by_cosine = self.by_cosine
        layout, tile_count = self._layout(routed)
        members = self.members.join(layout, "cell").withColumn(
            "shard", _hash_bucket("shards")
        )
        tiled_queries = (
            routed.withColumn("cell", F.explode("cells"))
            .join(layout, "cell")
            .withColumn("chunk", _hash_bucket("chunks"))
            .withColumn("shard", _explode_buckets("shards"))
        )
        if exclusions is not None:
            # Grouping exclusions by shard bounds each query's list by the shard size.
            member_shards = members.selectExpr("id AS match_id", "cell", "shard")
            shard_exclusions = exclusions.join(member_shards, "match_id")
            tiled_queries = add_exclusions(
                tiled_queries, shard_exclusions, ["id", "cell", "shard"]
            )

        def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(list(batches)).combine_chunks()
            is_query = rows["depth"].is_valid()
            chunk = rows.filter(is_query)
            shard = rows.filter(pc.invert(is_query))
            if len(chunk) and len(shard):
                yield from CandidateSet(shard, by_cosine).match(chunk)

        num_partitions = max(
            parallelism(routed.sparkSession), tile_count // TILES_PER_TASK
        )
        tile_id = (
            F.col("first_tile") + F.col("shard") * F.col("chunks") + F.col("chunk")
        )
        tile_columns = [
            (tile_id % num_partitions).cast("int").alias("task"),
            *TILE_KEYS,
        ]
        # Spark is slow to convert null arrays to Arrow, so give members an empty ``skip`` array.
        tiled_members = members.withColumn(
            "chunk", _explode_buckets("chunks")
        ).withColumn("skip", F.array())
        rows = tiled_queries.select(
            *tile_columns, "id", "features", "skip", "depth", "floor"
        ).unionByName(
            tiled_members.select(*tile_columns, "id", "features", "skip"),
            allowMissingColumns=True,
        )
        tiles = rows.repartitionById(num_partitions, "task").groupBy("task", *TILE_KEYS)
        return tiles.applyInArrow(match_tile, MATCH_SCHEMA)

    def _layout(self, routed: DataFrame) -> tuple[DataFrame, int]:
        """Return the tile layout of the probed cells (at most ``MAX_CELLS``) and the tile count."""
        spark = routed.sparkSession
        queries_per_cell = (
            routed.select(F.explode("cells").alias("cell")).groupBy("cell").count()
        )
        cell_ids, query_counts = map(
            flat, queries_per_cell.toArrow().sort_by("count").columns
        )
        chunk_rows = min(self.tile_rows, query_counts.sum() // parallelism(spark) + 1)
        shards = np.ceil(self.cells.sizes[cell_ids] / self.tile_rows).astype(np.int64)
        chunks = np.ceil(query_counts / chunk_rows).astype(np.int64)
        tiles = shards * chunks
        layout = pa.table(
            {
                "cell": cell_ids,
                "shards": shards,
                "chunks": chunks,
                "first_tile": tiles.cumsum() - tiles,
            }
        )
        return F.broadcast(spark.createDataFrame(layout)), int(tiles.sum())


def repartition_vectors(vectors: DataFrame) -> DataFrame:
    """Repartition vectors across all cores, as Spark underestimates their cost from byte size."""
    return vectors.repartition(parallelism(vectors.sparkSession), "id")


def repartition_with_exclusions(queries: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Combine ``repartition_vectors`` and ``add_exclusions`` in a single shuffle on ``id``.

    The partition count scales with the number of exclusions. Each task deduplicates its
    exclusions before the shuffle, because shared accounts produce many duplicates.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, EXCLUSIONS_PER_TASK):
            distinct_pairs = block.group_by(
                block.column_names, use_threads=False
            ).aggregate([])
            # Pairs compress much better when sorted by query id.
            yield from distinct_pairs.sort_by("id").to_batches(ROWS_PER_BATCH)

    exclusions = exclusions.select("id", "match_id").dropna()
    cores = parallelism(queries.sparkSession)
    num_partitions = cores * max(
        1, math.ceil(exclusions.count() / EXCLUSIONS_PER_TASK / cores)
    )
    exclusions = exclusions.mapInArrow(deduplicate, exclusions.schema)
    return add_exclusions(
        queries.repartition(num_partitions, "id"),
        exclusions.repartition(num_partitions, "id"),
        ["id"],
    )


def add_exclusions(
    queries: DataFrame, exclusions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Append each key's excluded ``match_id`` values to ``skip``. Callers must bound their count."""
    excluded_ids = exclusions.groupBy(*join_keys).agg(
        F.collect_set("match_id").alias("excluded")
    )
    skip = F.coalesce(F.concat("skip", "excluded"), F.col("skip"))
    return (
        queries.join(excluded_ids, join_keys, "left")
        .withColumn("skip", skip)
        .drop("excluded")
    )


def _merge_top_k(matches: DataFrame, max_depth: int) -> DataFrame:
    """Merge partial results into one top-k list per query."""
    merged = top_n_per_key(
        matches.drop("place"),
        ["id"],
        [rounded_score_desc("score"), "match_id"],
        max_depth,
    )
    return merged.filter(F.col("place") <= F.col("depth")).select(matches.columns)


def _sample(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Return a deterministic sample of at most ``size`` of the ``count`` rows."""
    id_hash = F.xxhash64("id", F.lit("sample"))
    prefiltered = vectors.filter(
        F.pmod(id_hash, F.lit(max(1, count // (2 * size)))) == 0
    )
    return prefiltered.orderBy(id_hash).limit(size).toArrow()


def _hash_bucket(bucket_count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(bucket_count_column))


def _explode_buckets(bucket_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(bucket_count_column) - 1))
