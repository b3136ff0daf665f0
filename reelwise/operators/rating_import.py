"""Parse incoming ``uid::mid::rating::unix_seconds`` lines and upsert them into stored ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.fields import (
    UNIX_SECONDS,
    UNSIGNED_DECIMAL,
    UNSIGNED_INTEGER,
    parse_number,
    split_fields,
)
from reelwise.operators.ratings import MAX_RATING, MIN_RATING, PAIR_KEYS

ASCII_WHITESPACE = " \t\n\v\f\r"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into four fields and a ``status``: 'ok', 'blank' or an error code."""
    uid, mid, rating, seconds = (
        F.btrim(F.get("_fields", index), F.lit(ASCII_WHITESPACE)) for index in range(4)
    )
    parsed = lines.withColumn("_fields", split_fields("line_text")).withColumns(
        {
            "uid": parse_number(uid, UNSIGNED_INTEGER, "bigint"),
            "mid": parse_number(mid, UNSIGNED_INTEGER, "bigint"),
            "rating": parse_number(rating, UNSIGNED_DECIMAL, "double"),
            "rated_at": F.timestamp_seconds(
                parse_number(seconds, UNIX_SECONDS, "bigint")
            ),
        }
    )
    trimmed_line = F.btrim(F.coalesce("line_text", F.lit("")), F.lit(ASCII_WHITESPACE))
    status = (
        F.when(trimmed_line == "", "blank")
        .when(F.size("_fields") != 4, "wrong_field_count")
        .when(F.isnull("uid"), "bad_uid")
        .when(F.isnull("mid"), "bad_mid")
        .when(F.isnull("rating"), "bad_rating")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(F.isnull("rated_at"), "bad_time")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("_fields")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid, non-blank lines with their source file and rejection ``reason``."""
    rejected = parsed.filter(~F.col("status").isin("ok", "blank"))
    return rejected.select(
        "line_id", "file_name", "line_text", F.col("status").alias("reason")
    )


def upsert_parsed_ratings(existing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the latest rating per pair, with an ``outcome`` of 'inserted', 'updated' or 'kept'.

    Existing rows take precedence over incoming lines with the same timestamp, so the import is
    idempotent.
    """
    columns = [*PAIR_KEYS, "rating", "rated_at"]
    incoming = parsed.filter(F.col("status") == "ok")
    combined = existing.selectExpr(
        *columns, "true AS stored", "rating_id AS position"
    ).unionByName(
        incoming.selectExpr(*columns, "false AS stored", "line_id AS position")
    )
    latest = combined.groupBy(*PAIR_KEYS).agg(
        F.max(F.struct("rated_at", "stored", "position", "rating")).alias("winner"),
        F.bool_or("stored").alias("was_stored"),
    )
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("winner.stored"), "kept")
        .otherwise("updated")
    )
    return latest.select(
        *PAIR_KEYS, "winner.rating", "winner.rated_at", outcome.alias("outcome")
    )
