"""Text cleaning functions for film registry records."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WHITE_SPACE = r"\p{IsWhite_Space}"
NON_WHITE_SPACE = r"\P{IsWhite_Space}"
FOUR_DIGITS = r"(?<![0-9])[0-9]{4}(?![0-9])"
NAME_SEPARATOR = r" ?\| ?"


@F.pandas_udf(StringType())
def compose_accents(text: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, for which Spark has no built-in function."""
    return text.str.normalize("NFC")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim; return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " ")), F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; return null if ``text`` is blank."""
    return F.regexp_substr(
        text, F.lit(f"(?s){NON_WHITE_SPACE}(?:.*{NON_WHITE_SPACE})?")
    )


def is_not_blank(text: Column | str) -> Column:
    """Check whether ``text`` contains a non-whitespace character; return false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(NON_WHITE_SPACE)), F.lit(False))


def extract_first_year(text: Column | str) -> Column:
    """Extract the first run of exactly four ASCII digits as an integer."""
    return F.regexp_substr(text, F.lit(FOUR_DIGITS)).cast("int")


def parse_name_list(text: Column) -> Column:
    """Split a ``|``-delimited list into distinct names, preserving order; return null if empty."""
    names = F.array_remove(F.split(normalize_whitespace(text), NAME_SEPARATOR), "")
    return F.nullif(F.array_distinct(names), F.array().cast("array<string>"))
