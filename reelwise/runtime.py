"""Cluster resources: the shared scratch space, reliable checkpoints and concurrent jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return the task count needed to saturate the cluster, accounting for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, get_shuffle_partitions(spark))
    return cores


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory that all executors can access and that survives executor loss.

    If none is configured in local mode, create a temporary directory that is removed on exit.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reelwise-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{get_shared_root(spark)}/reelwise/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared scratch space, truncating its lineage."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def write_scratch_table(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet, which suits large or wide DataFrames."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_step(frame: DataFrame) -> DataFrame:
    """Materialize one iteration's result and clean up its shuffle files so they don't accumulate."""
    result = materialize(frame)
    frame.rdd.cleanShuffleDependencies()
    return result


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def can_broadcast(rows: int) -> bool:
    """Return whether ``rows`` is within the broadcast limit, assuming a few fixed-width columns."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if the row count allows it, assuming a few fixed-width columns."""
    return frame.hint("broadcast") if can_broadcast(rows) else frame


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize a lookup table with a few fixed-width columns for a join on skewed keys.

    The table is counted and broadcast if small enough. Otherwise the join shuffles and relies on
    AQE to split skewed partitions, which AQE cannot do for a side fed directly by an aggregation.
    """
    table = materialize(frame)
    return broadcast_if_small(table, table.count())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
