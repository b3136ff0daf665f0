"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.Table | pa.RecordBatch


def flat(column: ArrowColumn) -> np.ndarray:
    """Convert a column of scalars to a 1-D NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list in a column, or 0 for null."""
    return flat(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return flat(pc.list_flatten(column))


def matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = flatten_lists(column)
    return values.reshape(len(column), len(values) // len(column))


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(rows), rows.shape[1]), rows.ravel())


def pieces(values: np.ndarray | list, chunk_size: int) -> list:
    """Split ``values`` into consecutive chunks of at most ``chunk_size`` elements."""
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer whole batches and yield a table on reaching ``min_rows``; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal ``keys``."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def position_in_run(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    return concat_ranges(0, find_runs(keys)[1])
