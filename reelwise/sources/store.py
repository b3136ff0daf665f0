"""The table store interface used by jobs, and its Parquet-backed implementation."""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.runtime import prepare_lookup_table, new_scratch_path
from reelwise.sources.folders import Folder
from reelwise.sources.schemas import conform_to_schema

APPENDS_DIR = "_appends"
SUPERSEDED = "_superseded"
MAX_IN_LIST_KEYS = 1000


class TableExistsError(FileExistsError):
    """Raised when a job tries to create a table that already exists."""


class Store(Protocol):
    """Storage interface for named tables."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the table."""

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically create a table and read it back."""

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a table to ``new_name``, which must not exist."""

    def append_once(
        self, name: str, df: DataFrame, token: str, replacing: DataFrame | None = None
    ) -> None:
        """Append rows to the table, using ``token`` as the idempotency key.

        Existing rows that match a row of ``replacing`` on all of its columns are deleted in the
        same commit. The first column of ``replacing`` must not contain nulls.
        """


def require_absent(store: Store, *names: str) -> None:
    """Raise if any of the tables exists, so that a job can fail before computing its output."""
    if existing := [name for name in names if store.exists(name)]:
        raise TableExistsError(f"table {', '.join(existing)} already exists")


def stage_and_commit_tables(
    store: Store,
    tables: Mapping[str, DataFrame],
    report_name: str,
    report_df: DataFrame,
) -> None:
    """Create several tables and their report, publishing them only after all are written.

    Tables are written under staging names and then renamed. The report, which must not be empty,
    is written and renamed last, so that ``resume_pending_commit`` can recover an interrupted run.
    """
    run_id = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        store.create(f"{name}_{run_id}", df)
    store.create(
        f"{report_name}_pending", report_df.withColumn("run_id", F.lit(run_id))
    )
    resume_pending_commit(store, list(tables), report_name)


def resume_pending_commit(store: Store, names: Sequence[str], report_name: str) -> bool:
    """Finish pending renames from ``stage_and_commit_tables`` and return whether there were any."""
    pending_report_name = f"{report_name}_pending"
    if not store.exists(pending_report_name):
        return False
    run_id = store.read(pending_report_name).first().run_id
    for name in names:
        if store.exists(f"{name}_{run_id}"):
            store.rename(f"{name}_{run_id}", name)
    store.rename(pending_report_name, report_name)
    return True


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a null-safe semi join on the materialized ``keys``.

    Adds a min/max predicate for each key column without nulls, and an IN list for the first column
    if it has few distinct values. Predicate pushdown then lets Parquet skip row groups and lets a
    database use its index.
    """
    first_col = keys.columns[0]
    if (
        len(values := keys.select(first_col).distinct().take(MAX_IN_LIST_KEYS + 1))
        <= MAX_IN_LIST_KEYS
    ):
        df = df.filter(F.col(first_col).isin([value for (value,) in values]))
    range_exprs = [
        F.when(F.every(F.isnotnull(name)), F.array(F.min(name), F.max(name))).alias(
            name
        )
        for name in keys.columns
    ]
    for name, (bounds,) in keys.agg(*range_exprs).toArrow().to_pydict().items():
        df = df.filter(F.col(name).between(*bounds)) if bounds else df
    return _null_safe_join(df, keys, "left_semi")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*[f"_{name}" for name in keys.columns])
    return df.join(
        renamed_keys, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in keys.columns], how
    )


class FolderStore:
    """Tables stored as ``<root>/<name>.parquet``, each a Parquet file or directory.

    Replacing a table writes a new version (``<name>.v000001.parquet`` and so on) alongside it, and
    reads use the latest version. Queries still reading an older version are unaffected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def folder(self, name: str) -> Folder:
        """Return the location of the table's current version."""
        return self._version_folder(name, self._version(name))

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.folder(name).exists()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version. With a ``schema``, a table without files reads as empty."""
        path = self.folder(name).path
        if schema is None:
            return self.spark.read.parquet(path)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        quoted_cols = ["`" + column.replace("`", "``") + "`" for column in schema.names]
        return self.spark.read.schema(schema).parquet(path).select(quoted_cols)

    def create(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically create a table and read it back."""
        require_absent(self, name)
        return self.publish(name, df, partition_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically create or replace a table and read it back."""
        version = self._version(name) + 1 if self.exists(name) else 0
        self._version_folder(name, version).create(
            df.write.partitionBy(*partition_by).parquet
        )
        return self.read(name, df.schema)

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a table to an unused name. The table must never have been replaced."""
        require_absent(self, new_name)
        self.folder(name).move_to(self.folder(new_name))

    def append_once(
        self,
        name: str,
        df: DataFrame,
        token: str,
        replacing: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows to the table, using ``token`` as the idempotency key.

        Files are first committed to a hidden directory named after the token and then moved into
        the table. A retry finds that directory and moves only the remaining files. A new table is
        created atomically with its first rows and their token, so it always has a schema.

        In an unpartitioned table, files containing rows that match ``replacing`` are rewritten
        without those rows. The old files are kept in the token's directory, hidden from readers.
        """
        table_dir = self.folder(name)
        if table_dir.is_file():
            raise NotADirectoryError(
                f"cannot append to the single file {table_dir.path}"
            )

        def initialize_table(staging_path: str) -> None:
            df.write.parquet(staging_path, partitionBy=partition_by)
            (Folder(self.spark, staging_path) / APPENDS_DIR / token).make()

        def stage_append(staging_path: str) -> None:
            files, retained_df = (
                ([], None) if replacing is None else self._split(table_dir, replacing)
            )
            output_df = (
                retained_df.unionByName(df, allowMissingColumns=True) if files else df
            )
            output_df.write.parquet(staging_path, partitionBy=partition_by)
            for file in files:
                (Folder(self.spark, staging_path) / SUPERSEDED / file).make()

        if not table_dir.exists():
            table_dir.create(initialize_table)
        commit_dir = table_dir / APPENDS_DIR / token
        if not commit_dir.exists():
            commit_dir.create(stage_append)
        commit_dir.move_files_into(table_dir)
        for file in (commit_dir / SUPERSEDED).names():
            if (table_dir / file).exists():
                (table_dir / file).move_to(commit_dir / SUPERSEDED / file / file)

    def _split(self, table_dir: Folder, keys: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the names of files with rows matching ``keys``, and their unmatched rows."""
        table_df = self.spark.read.parquet(table_dir.path)
        keys = prepare_lookup_table(keys)
        matched_df = filter_by_keys(
            table_df.select(*keys.columns, "_metadata.file_name"), keys
        )
        files = [
            unquote(file)
            for (file,) in matched_df.select("file_name").distinct().collect()
        ]
        df = self.spark.read.schema(table_df.schema).parquet(
            *[(table_dir / f).path for f in files]
        )
        return files, _null_safe_join(df, keys, "left_anti")

    def _version(self, name: str) -> int:
        pattern = re.compile(rf"{re.escape(name)}\.v([0-9]+)\.parquet")
        return max(
            (int(m[1]) for m in map(pattern.fullmatch, self.root.names()) if m),
            default=0,
        )

    def _version_folder(self, name: str, version: int) -> Folder:
        return self.root / (
            f"{name}.v{version:06}.parquet" if version else f"{name}.parquet"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(FolderStore(spark, data_dir).read(name), name)


def get_output_store(
    spark: SparkSession, out_dir: str | None, label: str
) -> FolderStore:
    """Return a job's output store at ``out_dir``, or at a new path in the shared scratch space."""
    return FolderStore(spark, out_dir or new_scratch_path(spark, label))


def get_or_create_working_copy(out: FolderStore, data_dir: str, name: str) -> DataFrame:
    """Return the job's working copy of a source table, creating it on first use."""
    if not out.exists(name):
        return out.create(name, read_table(out.spark, data_dir, name))
    return conform_to_schema(out.read(name), name)
