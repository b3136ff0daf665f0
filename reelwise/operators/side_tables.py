"""Side tables: lookup data whose rows are each read by many tasks.

A shuffle writes a row to disk once for every task that needs it. When the shared scratch space is
a mounted directory, the table is written there once instead, and each task reads the rows it needs.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.kernels.arrays import coalesce_batches
from reelwise.kernels.excerpts import TableSubset, stored_column
from reelwise.runtime import new_scratch_path, get_shared_root
from reelwise.sources.folders import Folder

# Maximum number of rows a task scans to find the ones it needs. Larger tables are shuffled.
MAX_STREAMED_ROWS = 16_000_000
# Rows a task looks up per table scan. Smaller inputs do not justify writing the table to disk.
LOOKUP_ROWS = 2_000_000


def is_scratch_mounted(spark: SparkSession) -> bool:
    """Return whether tasks can open files in the shared scratch space by local path."""
    return Folder(spark, get_shared_root(spark)).mounted_path() is not None


def can_read_in_place(spark: SparkSession, row_count: int) -> bool:
    """Return whether tasks can directly read a ``ParquetSideTable`` with ``row_count`` rows."""
    return row_count <= MAX_STREAMED_ROWS and is_scratch_mounted(spark)


class SideTable:
    """A side table whose ``rows`` are distributed to tasks by a shuffle."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def discard(self) -> None:
        """Release the table. It must not be read afterwards."""


class ParquetSideTable(SideTable):
    """A side table stored as Parquet in a new scratch directory and read directly by tasks.

    The files are read far more often than written, so they are uncompressed; Parquet v2 encodings
    still pack integers. If ``part_by`` is set, the files are partitioned by that column.
    """

    def __init__(self, rows: DataFrame, part_by: str | None = None):
        self._part_by = part_by
        self._folder = Folder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "side-table")
        )
        super().__init__(self._write(rows, "errorifexists"))

    def append(self, rows: DataFrame) -> None:
        """Append rows with the same schema."""
        self.rows = self._write(rows, "append")

    def files(self, partition: int | None = None) -> list[str]:
        """Return the mounted file paths for the whole table or a single partition."""
        pattern = (
            "**/part-*" if partition is None else f"{self._part_by}={partition}/part-*"
        )
        return sorted(map(str, Path(self._folder.mounted_path()).glob(pattern)))

    def discard(self) -> None:
        """Delete the scratch directory created for this table."""
        spark = self._folder.spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder.path
        )
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def _write(self, rows: DataFrame, mode: str) -> DataFrame:
        writer = rows.write.option("parquet.enable.dictionary", False)
        writer = writer.option("parquet.writer.version", "v2")
        writer.parquet(self._folder.path, mode, self._part_by, compression="none")
        return rows.sparkSession.read.schema(rows.schema).parquet(self._folder.path)


def build_side_table(rows: DataFrame) -> SideTable:
    """Build a side table, backed by Parquet if tasks can read it directly. Triggers a count."""
    use_parquet = can_read_in_place(rows.sparkSession, rows.count())
    return ParquetSideTable(rows) if use_parquet else SideTable(rows)


def should_use_lookup(row_count: int, tables: Mapping[str, DataFrame]) -> bool:
    """Return whether ``look_up`` is worthwhile for ``row_count`` rows and all ``tables`` support it."""

    def supports_lookup(key: str) -> bool:
        key_count, distinct_count = (
            tables[key].agg(F.count(key), F.count_distinct(key)).first()
        )
        return key_count == distinct_count and can_read_in_place(
            tables[key].sparkSession, key_count
        )

    return row_count > LOOKUP_ROWS and all(map(supports_lookup, tables))


def look_up(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Add the columns of ``tables`` to ``rows`` with a map-side join, without shuffling ``rows``.

    Args:
        tables: lookup tables by join key name. Each key must be unique within its table.
        how: ``inner`` or ``left``.
    """
    files, value_schemas, schema = {}, {}, rows.schema
    for key, table in tables.items():
        cast_key = F.col(key).try_cast(rows.schema[key].dataType)
        side_table = ParquetSideTable(
            table.withColumn(key, cast_key).dropna(subset=key)
        )
        value_schema = side_table.rows.drop(key).schema
        files[key], value_schemas[key] = side_table.files(), to_arrow_schema(
            value_schema
        )
        schema = StructType([*schema, *value_schema])

    def join_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        subsets = {
            key: TableSubset(partial(stored_column, files[key]), block[key], key)
            for key in files
        }
        columns = [
            (key, subsets[key].column(field.name, field.type).combine_chunks())
            for key in files
            for field in value_schemas[key]
        ]
        offset = 0
        for batch in block.to_batches():
            indices = {
                key: subsets[key].rows[offset : offset + len(batch)] for key in files
            }
            new_columns = [
                col.take(pa.array(indices[key], mask=indices[key] < 0))
                for key, col in columns
            ]
            joined = pa.record_batch([*batch.columns, *new_columns], names=schema.names)
            yield (
                joined
                if how == "left"
                else joined.filter(np.min([*indices.values()], axis=0) >= 0)
            )
            offset += len(batch)

    def join_partition(
        block_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_size):
            yield from join_block(block)

    return rows.mapInArrow(partial(join_partition, LOOKUP_ROWS), schema)
