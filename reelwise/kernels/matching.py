"""Top-k search over a task's candidates for a block of queries, by dot product or cosine.

Candidates are partitioned into small cells. Each query gets an initial top-k from its
highest-priority cells, then searches only the other cells whose upper bound reaches the k-th score.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import (
    ArrowRows,
    flat,
    list_lengths,
    flatten_lists,
    matrix,
    pieces,
    position_in_run,
    concat_ranges,
    find_runs,
)
from reelwise.kernels.cells import (
    ZERO_VECTOR_COSINE,
    SAMPLE_ROWS_PER_CELL,
    SCORES_PER_BATCH,
    CellStats,
    fit_partitioner,
)
from reelwise.kernels.selection import top_k_per_row, descending_sort_keys

ROWS_PER_CELL = 512
MAX_CELLS = 128
MATCHES_PER_BATCH = 1 << 22
MAX_ID = np.iinfo(np.int64).max


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow, leaving zero rows unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def extract_vectors(rows: ArrowRows, by_cosine: bool) -> np.ndarray:
    """Return the ``features`` column as a matrix, L2-normalized if ``by_cosine`` is set."""
    vectors = matrix(rows["features"])
    return normalize_rows(vectors) if by_cosine else vectors


class _Queries(NamedTuple):
    ids: np.ndarray
    depths: np.ndarray
    floors: np.ndarray
    vectors: np.ndarray
    skip_starts: np.ndarray
    skip_counts: np.ndarray
    skipped_ids: np.ndarray

    @classmethod
    def of(cls, rows: ArrowRows, by_cosine: bool) -> Self:
        ids, k_per_query, thresholds = (
            flat(rows[name]) for name in ("id", "depth", "floor")
        )
        counts = list_lengths(rows["skip"])
        skip_fields = counts.cumsum() - counts, counts, flatten_lists(rows["skip"])
        return cls(
            ids, k_per_query, thresholds, extract_vectors(rows, by_cosine), *skip_fields
        )

    def steps(self, max_matches: np.ndarray) -> Iterator[Self]:
        """Yield batches of consecutive queries, sized by their ``max_matches`` to bound memory."""
        for start, length in zip(*find_runs(max_matches.cumsum() // MATCHES_PER_BATCH)):
            yield self.take(np.arange(start, start + length))

    def take(self, rows: np.ndarray) -> Self:
        *per_query_arrays, skipped_ids = self
        return self._make([*(array[rows] for array in per_query_arrays), skipped_ids])

    def reaches(self) -> np.ndarray:
        """Return the maximum number of candidates needed to fill each top-k, allowing for skips."""
        return self.depths + self.skip_counts

    def skipped_among(self, sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and ``sorted_ids`` indices of the pairs to skip."""
        skipped = self.skipped_ids[concat_ranges(self.skip_starts, self.skip_counts)]
        rows = np.repeat(np.arange(len(self.ids)), self.skip_counts)
        columns = np.searchsorted(sorted_ids[:-1], skipped)
        is_present = sorted_ids[columns] == skipped
        return rows[is_present], columns[is_present]

    def skipping_only(self, sorted_ids: np.ndarray) -> Self:
        """Return the queries with their skip lists restricted to ``sorted_ids``."""
        rows, columns = self.skipped_among(sorted_ids)
        counts = np.bincount(rows, minlength=len(self.ids))
        starts = counts.cumsum() - counts
        skipped = sorted_ids[columns]
        return self._replace(
            skip_starts=starts, skip_counts=counts, skipped_ids=skipped
        )


class _Matches(NamedTuple):
    queries: np.ndarray = np.empty(0, np.int64)
    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    @classmethod
    def joined(cls, partial_matches: Iterable[Self]) -> Self:
        return cls._make(map(np.concatenate, zip(cls(), *partial_matches)))

    def take(self, rows: np.ndarray) -> Self:
        return self._make(array[rows] for array in self)


class CandidateSet:
    """A bounded, non-empty set of ``(id, features)`` rows that queries are matched against."""

    def __init__(self, rows: ArrowRows, by_cosine: bool):
        rows = rows.select(["id", "features"]).sort_by("id")
        self.by_cosine = by_cosine
        self.ids = flat(rows["id"])
        self.vectors = extract_vectors(rows, by_cosine)
        self.earlier_copies = _count_preceding_duplicates(self.vectors)

        cell_count = min(MAX_CELLS, len(rows) // ROWS_PER_CELL + 1)
        sample = self.vectors[:: len(rows) // (cell_count * SAMPLE_ROWS_PER_CELL) + 1]
        partitioner = fit_partitioner(sample, cell_count, by_cosine)
        cells, extents = partitioner.assign(self.vectors)
        self.members = {
            cell: np.flatnonzero(cells == cell) for cell in np.unique(cells)
        }
        self.cells = CellStats.of(
            partitioner,
            [
                (cell, len(m), extents[m].max(), self.ids[m[0]])
                for cell, m in self.members.items()
            ],
        )

    def match(self, query_rows: ArrowRows) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``depth`` candidates as ``(id, place, match_id, score, depth)``.

        Candidates that are in the query's ``skip`` list or score below its ``floor`` are excluded.
        """
        for queries, matches, ranks in self.lists(
            _Queries.of(query_rows, self.by_cosine)
        ):
            yield _to_record_batch(queries, matches, ranks)

    def lists(
        self, queries: _Queries
    ) -> Iterator[tuple[_Queries, _Matches, np.ndarray]]:
        """Search in batches, yielding each batch of queries with its matches and their ranks."""
        for batch in queries.steps(
            np.minimum(queries.depths * len(self.members), len(self.ids))
        ):
            yield batch, *self._best(batch)

    def _best(self, queries: _Queries) -> tuple[_Matches, np.ndarray]:
        initial_cells = self.cells.first_choice(
            queries.vectors, queries.reaches(), probes=1
        )
        matches, ranks = _merge_top_k(
            self._visit(queries, initial_cells), queries.depths
        )

        is_kth = ranks == queries.depths[matches.queries]
        thresholds = queries.floors.copy()
        kth_ids = np.full(len(queries.ids), MAX_ID)
        thresholds[matches.queries[is_kth]] = matches.scores[is_kth]
        kth_ids[matches.queries[is_kth]] = matches.ids[is_kth]
        remaining_cells = (
            self.cells.challengers(queries.vectors, thresholds, kth_ids)
            & ~initial_cells
        )
        new_matches = self._visit(queries._replace(floors=thresholds), remaining_cells)
        return _merge_top_k([matches, *new_matches], queries.depths)

    def _visit(self, queries: _Queries, cell_mask: np.ndarray) -> Iterator[_Matches]:
        """Yield each query's top-k matches from every cell selected for it in ``cell_mask``."""
        max_candidates = queries.reaches()
        for cell in np.flatnonzero(cell_mask.any(axis=0)):
            query_indices = np.flatnonzero(cell_mask[:, cell])
            members = self.members[cell]
            members = members[
                self.earlier_copies[members] < max_candidates[query_indices].max()
            ]
            if not len(members):
                continue
            ids = self.ids[members]
            vectors = self.vectors[members]
            is_zero = ~vectors.any(axis=1)
            batch_size = SCORES_PER_BATCH // len(members) + 1
            if self.by_cosine:
                query_indices = query_indices[
                    _may_reach_threshold(queries, query_indices, vectors)
                ]
            for batch_indices in pieces(query_indices, batch_size):
                batch = queries.take(batch_indices)
                scores = batch.vectors @ vectors.T
                if self.by_cosine:
                    scores[:, is_zero] = scores[~batch.vectors.any(axis=1)] = (
                        ZERO_VECTOR_COSINE
                    )
                scores[batch.skipped_among(ids)] = -np.inf
                rows, columns = top_k_per_row(scores, batch.depths, batch.floors)
                yield _Matches(batch_indices[rows], ids[columns], scores[rows, columns])


def match_norm_bands(
    query_rows: ArrowRows,
    bands: CellStats,
    read_shards: Callable[[int], Iterable[ArrowRows]],
) -> Iterator[pa.RecordBatch]:
    """Search like ``CandidateSet.match``, by dot product, over candidates in norm ``bands``.

    Only one shard is held in memory at a time. Bands are processed in descending norm order, and a
    band is read only if it could still improve some query's top-k.
    """
    all_queries = _Queries.of(query_rows, by_cosine=False)
    for queries in all_queries.steps(all_queries.depths):
        thresholds = queries.floors.copy()
        kth_ids = np.full(len(queries.ids), MAX_ID)
        reindexed = queries._replace(ids=np.arange(len(thresholds)), floors=thresholds)
        matches = _Matches()
        for band_index in np.flatnonzero(bands.sizes):
            band = CellStats(
                bands.division, *(stat[[band_index]] for stat in bands[1:])
            )
            can_improve = (
                np.isinf(thresholds)
                | band.challengers(queries.vectors, thresholds, kth_ids)[:, 0]
            )
            if not can_improve.any():
                continue
            for shard in read_shards(band_index):
                new_matches = _search_shard(reindexed.take(can_improve), shard)
                needs_merge = np.isin(matches.queries, new_matches.queries)
                merged, ranks = _merge_top_k(
                    [matches.take(needs_merge), new_matches], queries.depths
                )
                kth = merged.take(ranks == queries.depths[merged.queries])
                thresholds[kth.queries], kth_ids[kth.queries] = kth.scores, kth.ids
                matches = _Matches.joined([matches.take(~needs_merge), merged])
        yield _to_record_batch(queries, *_merge_top_k([matches], queries.depths))


def _search_shard(queries: _Queries, shard: ArrowRows) -> _Matches:
    """Return a shard's top-k matches by dot product, keyed by query id rather than index."""
    candidates = CandidateSet(shard, by_cosine=False)
    results = candidates.lists(queries.skipping_only(candidates.ids))
    return _Matches.joined(
        top_k._replace(queries=batch.ids[top_k.queries]) for batch, top_k, _ in results
    )


def _to_record_batch(
    queries: _Queries, matches: _Matches, ranks: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": queries.ids[matches.queries],
            "place": ranks,
            "match_id": matches.ids,
            # Adding zero normalizes -0.0 to 0.0.
            "score": matches.scores + 0.0,
            "depth": queries.depths[matches.queries],
        }
    )


def _may_reach_threshold(
    queries: _Queries, query_indices: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of unit queries that may reach their threshold, using a fast float32 check."""
    thresholds = queries.floors[query_indices]
    if np.isinf(thresholds).all():
        return np.ones(len(query_indices), bool)
    candidates, batch_size = (
        candidates.astype(np.float32),
        SCORES_PER_BATCH // len(candidates) + 1,
    )
    batches = pieces(queries.vectors[query_indices].astype(np.float32), batch_size)
    max_scores = np.concatenate(
        [(candidates @ batch.T).max(axis=0) for batch in batches]
    )
    return (
        max_scores >= thresholds - (candidates.shape[1] + 2) * np.finfo(np.float32).eps
    )


def _merge_top_k(
    partial_matches: Iterable[_Matches], k_per_query: np.ndarray
) -> tuple[_Matches, np.ndarray]:
    """Merge partial results and return each query's top-k matches with their 1-based ranks."""
    query_indices, ids, scores = _Matches.joined(partial_matches)
    order = np.lexsort((ids, descending_sort_keys(scores), query_indices))
    ranks = position_in_run(query_indices[order]).astype(np.int32) + 1
    in_top_k = ranks <= k_per_query[query_indices[order]]
    order = order[in_top_k]
    return _Matches(query_indices[order], ids[order], scores[order]), ranks[in_top_k]


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return a lower bound on each vector's count of earlier duplicates, which win ties with it."""
    order = np.argsort(vectors.sum(axis=1), kind="stable")
    differs_from_previous = np.diff(vectors[order], axis=0).any(axis=1)
    duplicate_counts = np.empty(len(vectors), np.int64)
    duplicate_counts[order] = position_in_run(
        np.append(0, np.cumsum(differs_from_previous))
    )
    return duplicate_counts
