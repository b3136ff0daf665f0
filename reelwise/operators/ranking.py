"""Per-key top-N and row numbering that avoid shuffling all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.skew import Join, lookup_join
from reelwise.runtime import materialize

# Up to this limit, Spark applies a partial top-N per key in each task before the shuffle.
MAX_PRE_SHUFFLE_LIMIT = 1000

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``."""
    if limit > MAX_PRE_SHUFFLE_LIMIT:
        ranked = number_rows(df, keys, order_by, "place").filter(
            F.col("place") <= limit
        )
        return ranked.withColumn("place", F.col("place").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_number", row_number)
        .filter(F.col("_number") == 1)
        .drop("_number")
    )


def latest_first(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last, treating null as oldest."""
    return [F.desc_nulls_last(column) for column in columns]


def top_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, join_fn: Join = lookup_join
) -> DataFrame:
    """Return the rows with the maximum ``value_col`` per key, including ties.

    A rank window would send all ties for a hot key to one task. Instead, the maximum is partially
    aggregated before the shuffle and joined back to the rows with ``join_fn``.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return join_fn(df, max_per_key, [*keys, value_col], "left_semi").select(df.columns)


def join_top_n(requests: DataFrame, rankings: DataFrame, key: str) -> DataFrame:
    """Join each request to the ranked rows for its key where ``place <= num``.

    The range join uses bins that double in size, so a small request never scans a long ranking.
    """

    def bin_index(column: str) -> Column:
        return F.length(F.bin(column))

    binned_requests = requests.withColumn(
        "band", F.explode(F.sequence(F.lit(1), bin_index("num")))
    )
    # Spark cannot estimate the size of the rankings, so force a sort-merge join over a broadcast.
    binned_rankings = rankings.withColumn("band", bin_index("place")).hint("merge")
    return (
        binned_requests.join(binned_rankings, [key, "band"])
        .filter("place <= num")
        .drop("band")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key, for groups of any size. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted. A row's number is its position among its key's rows in
    the partition plus that key's row count in earlier partitions. Only the per-partition counts
    pass through a window.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*keys, "_range", (running_count - F.col("_last")).alias("_shift"))
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )
