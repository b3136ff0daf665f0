"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.runtime import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ña é".split()
# Column names that the operators use themselves, to test for name collisions.
CLASHING_COLUMNS = (
    "key row count length n_words words label fingerprint component_id text_hash doc term position"
    " score spans masked kept piece start offset sequence_id ids n_tokens license _salt"
).split()


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of pseudo-words. Texts of 50 or more words pass every quality rule."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


# Null and duplicate ids; null, empty, blank, non-ASCII and very long texts; and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ÉCOLE İstanbul 😀 漢字\xa0x y \x00"),
    (6, generate_prose(30_000, seed=6)),
    (7, generate_prose(80, seed=7)),
    (7, generate_prose(80, seed=7)),
    (8, generate_prose(90, seed=8)),
    (8, generate_prose(70, seed=9)),
    (None, generate_prose(60, seed=10)),
    (None, None),
    (-(2**62), generate_prose(75, seed=11)),
]


def corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra null columns to expose name collisions."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit(None).cast("string"))
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).withColumns(extra_columns)


def make_corpus_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a corpus from ``texts`` with sequential ids starting at 0."""
    return corpus(spark, list(enumerate(texts)))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_generated_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a generated table as tuples, without using Spark."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
