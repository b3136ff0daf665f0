"""Parse raw ``uid::mid::rating`` messages from batch or streaming DataFrames into ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, window_start
from reelwise.functions.fields import (
    SEPARATOR,
    SIGNED_DECIMAL,
    SIGNED_INTEGER,
    parse_number,
    split_fields,
)

FIELDS = ["uid", "mid", "rating"]
WHITESPACE_CHARS = " \t\r\n"
MIN_STARS = 1
MAX_STARS = 5
# An integer matching this pattern always fits in 64 bits.
SHORT_INTEGER_PATTERN = r"[0-9]{1,18}"
DELAY_THRESHOLDS = {"a_minute": MINUTE, "ten_minutes": 10 * MINUTE, "an_hour": HOUR}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value``, adding ``status`` and, for 'ok' rows, ``uid``, ``mid`` and ``rating``.

    The first three fields must be 64-bit integers. Text without a separator is unrelated log
    output and is marked 'ignored'; any other status identifies the first failed validation check.
    """
    fields = F.col("_fields")
    parsed = messages.withColumn("_fields", split_fields("msg_value")).withColumns(
        {
            name: parse_number(F.get(fields, index), SIGNED_INTEGER, "bigint")
            for index, name in enumerate(FIELDS)
        }
    )
    status = (
        F.when(fields.isNull() | (F.size(fields) < 2), "ignored")
        .when(F.size(fields) == 2, "too_short")
        .when(F.isnull("uid"), "bad_uid")
        .when(F.isnull("mid"), "bad_mid")
        .when(F.isnull("rating"), "bad_rating")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        *messages.columns,
        "status",
        F.when(is_valid, F.col("uid")).alias("uid"),
        F.when(is_valid, F.col("mid")).alias("mid"),
        F.when(is_valid, F.col("rating").cast("double")).alias("rating"),
    )


def extract_ratings(messages: DataFrame) -> DataFrame:
    """Return well-formed messages with ``uid``, ``mid`` and ``rating`` (not range-checked)."""
    prefixes = [F.substring_index("msg_value", SEPARATOR, count) for count in (1, 2, 3)]
    parsed_fields = [
        F.substring_index(prefix, SEPARATOR, -1).try_cast("bigint").alias(name)
        for prefix, name in zip(prefixes, FIELDS)
    ]
    # `inline` blocks pushdown of the null filter, which would otherwise parse the text again.
    return (
        messages.filter(_matches_leading_fields(SIGNED_INTEGER))
        .select("*", F.inline(F.array(F.struct(*parsed_fields))))
        .dropna(subset=FIELDS)
        .withColumn("rating", F.col("rating").cast("double"))
    )


def extract_star_ratings(messages: DataFrame) -> DataFrame:
    """Return well-formed messages with a rating of one to five stars."""
    return extract_ratings(messages).filter(
        F.col("rating").between(MIN_STARS, MAX_STARS)
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages that look like ratings but fail to parse, with their ``status``."""
    parsed = parse_messages(
        messages.filter(~_matches_leading_fields(SHORT_INTEGER_PATTERN))
    )
    return parsed.filter(~F.col("status").isin("ok", "ignored")).drop(*FIELDS)


def recover_messages(rejected: DataFrame) -> DataFrame:
    """Recover ratings from messages rejected only for a fractional rating or extra whitespace.

    The ``fault`` column records the cause as 'fraction' or 'white_space'.
    """
    uid, mid, rating = (
        F.btrim(F.get(split_fields("msg_value"), index), F.lit(WHITESPACE_CHARS))
        for index in range(3)
    )
    integer_part = parse_number(
        F.substring_index(rating, ".", 1), SIGNED_INTEGER, "bigint"
    )
    parsed_rating = F.when(
        integer_part.isNotNull(), parse_number(rating, SIGNED_DECIMAL, "double")
    )
    return rejected.withColumns(
        {
            "uid": parse_number(uid, SIGNED_INTEGER, "bigint"),
            "mid": parse_number(mid, SIGNED_INTEGER, "bigint"),
            "rating": parsed_rating,
            "fault": F.when(rating.contains("."), "fraction").otherwise("white_space"),
        }
    ).dropna(subset=FIELDS)


def event_time() -> Column:
    """Return the event time: ``sent_at``, falling back to ``received_at`` when null."""
    return F.coalesce("sent_at", "received_at")


def delay_seconds() -> Column:
    """Return the delay from a message's event time to its arrival, in seconds."""
    return (
        F.unix_micros("received_at") - F.unix_micros(event_time())
    ) / MICROS_PER_SECOND


def profile_delays(messages: DataFrame) -> DataFrame:
    """Count distinct early, late and undated (null ``sent_at``) messages.

    Results are grouped by arrival hour and topic.
    """
    delay = delay_seconds()
    return (
        messages.select("msg_id", "topic", "sent_at", "received_at")
        .distinct()
        .groupBy(window_start("received_at", HOUR).alias("hour_start"), "topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("sent_at")).alias("undated"),
            F.count_if(delay < 0).alias("clock_ahead"),
            *[
                F.count_if(delay > secs).alias(f"over_{name}")
                for name, secs in DELAY_THRESHOLDS.items()
            ],
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _matches_leading_fields(field_pattern: str) -> Column:
    prefix_pattern = SEPARATOR.join([field_pattern] * len(FIELDS))
    return F.col("msg_value").rlike(rf"\A{prefix_pattern}(?:{SEPARATOR}|\z)")
