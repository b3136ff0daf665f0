"""Join strategies for skewed data, where a hot key may account for a large share of the rows."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.side_tables import look_up, should_use_lookup
from reelwise.runtime import (
    materialize,
    can_broadcast,
    parallelism,
    get_shuffle_partitions,
)

MIN_HOT_KEY_ROWS = 128
# Minimum salts per hot key. With only a few, they could all hash to the same partition.
MIN_SALTS = 8
# Target size of each table per tile, measured in narrow rows (a few fixed-width columns).
TILE_SIZE = 4_000_000

# Signature of a join strategy: ``(rows, table, keys, how)``.
Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def adaptive_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join, leaving skew handling to adaptive query execution. Suitable for a single micro-batch."""
    return rows.join(table, list(keys), how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    size: int | None = None,
) -> DataFrame:
    """Join without sending a hot key of ``rows`` to a single task, regardless of session config.

    Uses a broadcast join if ``table`` is small enough, and a salted join otherwise.

    Args:
        size: the table size in narrow rows (a few fixed-width columns). If omitted, the table must
            have narrow rows, and is materialized and counted.
    """
    if size is None:
        table = materialize(table)
        size = table.count()
    if can_broadcast(size):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(materialize(rows), table, keys, how)


def join_by_id(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join, like ``lookup_join``, to a table with one narrow row per ``key``.

    ``rows`` is scanned several times rather than materialized, and is only shuffled as a last resort.
    """
    table = materialize(table)
    if can_broadcast(table.count()):
        return rows.join(F.broadcast(table), key)
    if should_use_lookup(rows.count(), {key: table}):
        return look_up(rows, {key: table})
    return salted_join(rows, table, [key])


def join_lookup_tables(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str,
    row_counts: Mapping[str, int],
    row_width: int = 1,
) -> DataFrame:
    """Join ``rows``, like ``lookup_join``, to each of ``tables``, a mapping of join key to table.

    Sequential joins would carry one large table's columns through the next table's shuffle. If that
    costs more than replicating the tables a few times, a single grid join is used instead. Where
    possible, large inputs use ``look_up``, which avoids both the shuffle and the replication.

    Args:
        how: ``inner`` or ``left``.
        row_counts: the number of rows in each table.
        row_width: the size of one table row, measured in narrow rows (a few fixed-width columns).
    """
    sizes = {key: row_counts[key] * row_width for key in tables}
    large_keys = [key for key in tables if not can_broadcast(sizes[key])]
    remaining_keys = list(tables)
    if large_keys:
        rows = materialize(rows)
        min_buckets = parallelism(rows.sparkSession) ** (1 / len(large_keys))
        buckets = {
            key: math.ceil(max(min_buckets, sizes[key] / TILE_SIZE))
            for key in large_keys
        }
        replica_count = sum(
            row_counts[key] * (math.prod(buckets.values()) // buckets[key] - 1)
            for key in large_keys
        )
        total_rows = rows.count()
        large_tables = {key: tables[key] for key in large_keys}
        if should_use_lookup(total_rows, large_tables):
            rows = look_up(rows, large_tables, how)
            remaining_keys = [key for key in tables if key not in large_keys]
        elif replica_count < total_rows:
            rows = _grid_join(rows, tables, how, buckets)
            remaining_keys = [key for key in tables if key not in large_keys]
        else:
            rows = salted_join(rows, tables[large_keys[0]], large_keys[:1], how)
            remaining_keys.remove(large_keys[0])
    for key in remaining_keys:
        rows = lookup_join(rows, tables[key], [key], how, sizes[key])
    return rows


def _grid_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str,
    buckets: Mapping[str, int],
) -> DataFrame:
    """Hash each key into ``buckets[key]`` buckets and join in one tile per bucket combination.

    Each table row is replicated to every tile of its bucket. Table rows with a hot key are
    replicated to all tiles, so the matching ``rows`` can be assigned to any bucket.
    """
    num_tiles = math.prod(buckets.values())
    frequent_items = rows.freqItems(
        list(buckets), max(1 / (4 * num_tiles), 1e-4)
    ).first()
    tile_id = F.lit(0)
    stride = 1
    replicated_tables = {}
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    for (key, num_buckets), hot_values in zip(buckets.items(), frequent_items):
        is_hot = F.col(key).isin([value for value in hot_values if value is not None])
        row_hash = F.xxhash64(F.lit(key), *rows.columns, F.spark_partition_id())
        bucket_hash = F.when(is_hot, row_hash).otherwise(F.xxhash64(F.lit(key), key))
        tile_id += F.pmod(bucket_hash, F.lit(num_buckets)) * stride
        bucket = F.pmod(
            F.xxhash64(F.lit(key), _cast_join_key(rows, tables[key], key)),
            F.lit(num_buckets),
        )
        in_bucket = F.expr(f"_tile DIV {stride} % {num_buckets}") == bucket
        replicated_tables[key] = (
            tables[key].withColumn("_tile", all_tile_ids).filter(in_bucket | is_hot)
        )
        stride *= num_buckets

    joined = rows.withColumn("_tile", tile_id.cast("int")).repartitionById(
        num_tiles, "_tile"
    )
    for key, table in replicated_tables.items():
        build_side = table.repartitionById(num_tiles, "_tile").hint("shuffle_hash")
        joined = joined.join(build_side, ["_tile", key], how)
    return joined.drop("_tile")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | int = 1,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, keys, how)``, salting hot keys to spread them across tasks.

    A key is hot if it would fill more than a quarter of a partition, so there are fewer than four
    per partition and they can be broadcast. The salt is a hash of the row's values and partition
    id, which also spreads exact duplicates and is stable across task retries. Matching rows in
    ``table`` are replicated for every salt. ``rows`` is scanned several times.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        weight: the number of rows that each input row counts as when measuring skew.
        max_task_rows: use more partitions than the session default if a task would exceed this.
    """
    weighted_count = F.sum(F.lit(weight))
    key_hash = F.xxhash64(*keys)
    total_weight = rows.agg(weighted_count).first()[0] or 0
    min_partitions = math.ceil(total_weight / max_task_rows) if max_task_rows else 1
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), min_partitions)
    skew_threshold = max(total_weight / num_partitions / 4, MIN_HOT_KEY_ROWS)
    if total_weight <= skew_threshold:
        return rows.join(table, list(keys), how)
    hot_keys = materialize(
        rows.groupBy(key_hash.alias("_busy_key"))
        .agg(F.ceil(MIN_SALTS * weighted_count / skew_threshold).alias("_salts"))
        .filter(F.col("_salts") > MIN_SALTS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        is_hot = F.xxhash64(*[_cast_join_key(rows, df, key) for key in keys]) == F.col(
            "_busy_key"
        )
        flagged = df.join(F.broadcast(hot_keys), is_hot, "left")
        return flagged.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    left = with_salt(
        rows, F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    )
    right = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if min_partitions > 1:
        left, right = (
            side.repartition(num_partitions, *keys, "_salt") for side in (left, right)
        )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _cast_join_key(rows: DataFrame, df: DataFrame, key: str) -> Column:
    """Cast a key of ``df`` to its type in ``rows``, since a number's hash depends on its type."""
    target_type, source_type = (
        side.schema[key].dataType.simpleString() for side in (rows, df)
    )
    return (
        F.col(key) if target_type == source_type else F.col(key).try_cast(target_type)
    )
