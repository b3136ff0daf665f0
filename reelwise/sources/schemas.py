"""Schema definitions and validation for the rating site's tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TABLE_SCHEMAS = {
    "ratings": "rating_id bigint, uid bigint, mid bigint, rating double, rated_at timestamp",
    "rating_messages": (
        "msg_id bigint, topic string, msg_key string, msg_value string,"
        " sent_at timestamp, received_at timestamp"
    ),
    "rating_dump_lines": "line_id bigint, file_name string, line_text string",
    "movies": (
        "mid bigint, film_code string, title string, release_year int, director string,"
        " actors array<string>"
    ),
    "movie_updates": (
        "update_id bigint, film_code string, title string, year_text string, director string,"
        " actors_text string, collected_at timestamp"
    ),
    "poster_fetches": (
        "fetch_id bigint, film_code string, http_status int, poster_url string,"
        " fetched_at timestamp"
    ),
    "user_factors": "uid bigint, features array<double>",
    "movie_factors": "mid bigint, features array<double>",
    "sim_movies": "mid bigint, sim_id bigint, similarity double",
    "recommend": "uid bigint, mid bigint, rating double",
    "model_requests": "request_id bigint, kind string, uid bigint, mid bigint, num int",
    "broker_records": (
        "record_id bigint, record_key binary, record_value binary, topic string, partition_no int,"
        " record_offset bigint, appended_at timestamp"
    ),
    "broker_commits": (
        "commit_id bigint, group_name string, topic string, partition_no int, next_offset bigint,"
        " committed_at timestamp"
    ),
}

# Maps each declared type to the source types that may be cast to it.
COMPATIBLE_TYPES = {
    LongType: IntegralType,
    IntegerType: (ByteType, ShortType),
    DoubleType: NumericType,
    TimestampType: TimestampNTZType,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the declared columns of ``table`` (or just ``columns``), cast to their declared types.

    Narrower numeric types are widened and TIMESTAMP_NTZ values are interpreted as UTC. All other
    mismatches are reported together in one ``SchemaError``.
    """
    schema = schema_of(table)
    expected_fields = [schema[name] for name in columns or schema.names]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_fields:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(
        [_cast_field(field, actual_types[field.name]) for field in expected_fields]
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    return actual == expected or isinstance(
        actual, COMPATIBLE_TYPES.get(type(expected), ())
    )


def _cast_field(field: StructField, actual_type: DataType) -> Column:
    column = F.col(field.name)
    if actual_type == field.dataType:
        return column
    if isinstance(actual_type, TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, column)).alias(
            field.name
        )
    return column.cast(field.dataType).alias(field.name)
