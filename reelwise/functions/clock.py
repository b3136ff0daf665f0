"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned tumbling window of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Count the whole periods of ``seconds`` between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(periods_since_epoch(timestamp, HOUR), F.lit(24)).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def during_days(timestamp_col: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown to file scans."""
    start, end = ((day - EPOCH).days * DAY for day in (first_day, last_day))
    return (F.col(timestamp_col) >= F.timestamp_seconds(F.lit(start))) & (
        F.col(timestamp_col) < F.timestamp_seconds(F.lit(end + DAY))
    )
