"""Helpers for building small test datasets and setting up tests."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise.runtime import create_small_dataframe
from reelwise.sources.schemas import schema_of


def parse_utc(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named table's declared schema."""
    schema = to_arrow_schema(schema_of(name))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as one Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a sequential id, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_vector_df(
    spark: SparkSession, vectors: Mapping[int, np.ndarray], id_col="id"
) -> DataFrame:
    """Build an ``(id_col, features)`` DataFrame from vectors keyed by id."""
    rows = [
        (int(entity_id), [float(x) for x in vector])
        for entity_id, vector in vectors.items()
    ]
    return create_small_dataframe(
        spark, rows, f"{id_col} bigint, features array<double>"
    )


def generate_low_rank_ratings(
    n_users: int, n_movies: int, per_user: int, seed: int = 0
) -> list[tuple]:
    """Generate ``ratings`` rows from a rank-3 model, spread over the first half of 2025."""
    rng = np.random.default_rng(seed)
    user_factors = rng.normal(size=(n_users, 2))
    movie_factors = rng.normal(size=(n_movies, 2))
    rows = []
    for user in range(n_users):
        for movie in rng.choice(n_movies, per_user, replace=False).tolist():
            rating = np.clip(
                np.round(2 * (3 + 0.8 * user_factors[user] @ movie_factors[movie])) / 2,
                0.5,
                5,
            )
            rated_at = parse_utc(f"2025-{rng.integers(1, 7):02}-15")
            rows.append((user + 2**40, -movie, float(rating), rated_at))
    return with_row_ids(rows)


def capture_return_values(monkeypatch, target: object, name: str) -> list:
    """Spy on the function ``name`` of ``target`` and return a list that collects its results."""
    results, original_fn = [], getattr(target, name)

    def spy(*args):
        results.append(original_fn(*args))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
