"""Parse numeric fields from the ``uid::mid::rating`` format of messages and rating files.

A cast alone would accept padding and exponents, so each field is validated against a regex
first. The patterns end in ``\\z`` because ``$`` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

SIGNED_INTEGER = r"[+-]?[0-9]+"
SIGNED_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
UNSIGNED_INTEGER = r"[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
UNIX_SECONDS = r"[0-9]{1,10}"


def split_fields(text: Column | str) -> Column:
    """Split ``text`` on the separator, preserving empty fields."""
    return F.split(text, SEPARATOR, -1)


def parse_number(field: Column, pattern: str, data_type: str) -> Column:
    """Cast ``field`` to ``data_type``; return null if it fails ``pattern`` or overflows."""
    return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))
