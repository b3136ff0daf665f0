"""Scan a table in batches and keep only the rows that a task needs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from reelwise.kernels import arrays

ROWS_PER_BATCH = 16_384

# Takes a column name and returns that column's chunks in row order.
ColumnReader = Callable[[str], Iterable[pa.Array]]


class TableSubset:
    """The rows of a table whose ``key`` is in ``ids``. Columns are read one at a time.

    ``rows`` holds the row index in the subset for each of the ``ids``, or -1 if the id is missing.
    """

    def __init__(
        self, read_column: ColumnReader, ids: arrays.ArrowColumn, key: str = "id"
    ):
        table_keys = pa.chunked_array(list(read_column(key)), ids.type).combine_chunks()
        mask = pc.is_in(table_keys, ids)
        self._read = read_column
        self._is_named = arrays.flat(mask)
        self.rows = arrays.flat(pc.index_in(ids, table_keys.filter(mask)).fill_null(-1))

    def matrix(self, name: str, width: int) -> np.ndarray:
        """Read a column of numeric lists of length ``width`` as a matrix with one row per list."""
        filtered_chunks = [
            arrays.matrix(chunk)[mask] for chunk, mask in self._pieces(name)
        ]
        return np.concatenate([np.empty((0, width)), *filtered_chunks])

    def lists(self, name: str, item_type: pa.DataType) -> pa.ChunkedArray:
        """Read a column of variable-length lists."""
        return self.column(name, pa.list_(item_type))

    def column(self, name: str, data_type: pa.DataType) -> pa.ChunkedArray:
        """Read a column and cast it to ``data_type``."""
        filtered_chunks = [chunk.filter(mask) for chunk, mask in self._pieces(name)]
        return pa.chunked_array(
            [chunk.cast(data_type) for chunk in filtered_chunks], data_type
        )

    def _pieces(self, name: str) -> Iterator[tuple[pa.Array, np.ndarray]]:
        offset = 0
        for chunk in filter(len, self._read(name)):
            yield chunk, self._is_named[offset : offset + len(chunk)]
            offset += len(chunk)


def read_parquet_batches(
    files: Sequence[str], columns: list[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Read ``columns`` from Parquet files in batches of at most ``batch_size`` rows."""
    for path in files:
        with pq.ParquetFile(path, memory_map=True) as file:
            yield from file.iter_batches(batch_size, columns=columns, use_threads=False)


def stored_column(files: Sequence[str], name: str) -> Iterator[pa.Array]:
    """Read a single column from Parquet files in small chunks."""
    return (
        batch[name] for batch in read_parquet_batches(files, [name], ROWS_PER_BATCH)
    )


def held_column(table: pa.Table, name: str) -> list[pa.Array]:
    """Return the chunks of a column in an in-memory table."""
    return table[name].chunks
