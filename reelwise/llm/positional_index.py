"""A positional inverted index on Parquet, with join-based phrase and proximity search.

Each block of documents is inverted within its partition into one posting list per term, so building
the index needs no shuffle and list size is bounded by block size, even for common terms.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.kernels.arrays import flat, concat_ranges, to_list_array
from reelwise.llm.blocks import map_text_batches, split_words, iter_text_blocks
from reelwise.llm.corpus import text_hash, select_texts
from reelwise.operators.skew import salted_join
from reelwise.runtime import prepare_lookup_table, materialize, new_scratch_path

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel term whose posting list stores each document's end position, id and text hash.
END_OF_DOCUMENT = ""
POSTING_LIST_SCHEMA = (
    "term string, frequency bigint, docs array<bigint>, positions array<int>,"
    " doc_ids array<bigint>, text_hashes array<bigint>"
)
# Postings are joined within position buckets of this size to bound the number of pairs compared.
POSITION_BUCKET_SIZE = 32
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_COLUMN = 16


def tokenize_for_index(text: Column) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted posting lists. Each indexed row has a surrogate key ``doc``, unrelated to its id."""

    lists: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        terms: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index all documents into the new directory ``path``, or into the shared scratch space.

        If the search phrases are known in advance, ``terms`` may list each ``term`` they use.
        If it is small enough to broadcast, posting lists for other terms are not stored.
        """
        keyed_texts = select_texts(
            documents,
            text_hash().alias("text_hash"),
            F.monotonically_increasing_id().alias("doc"),
        )
        spark = documents.sparkSession
        posting_lists = map_text_batches(
            keyed_texts, _build_posting_lists, POSTING_LIST_SCHEMA
        )
        if terms is not None:
            end_marker = spark.range(1).select(F.lit(END_OF_DOCUMENT).alias("term"))
            if _fits_broadcast(
                required_terms := terms.select("term").union(end_marker).distinct()
            ):
                posting_lists = posting_lists.join(
                    F.broadcast(required_terms), "term", "left_semi"
                )
        path = path or new_scratch_path(spark, "index")
        posting_lists.write.parquet(path, compression="zstd")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(POSTING_LIST_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``(doc, doc_id, text_hash, n_words)`` for each indexed row."""
        end_markers = self.lists.filter(F.col("term") == END_OF_DOCUMENT)
        entries = F.inline(F.arrays_zip("docs", "doc_ids", "text_hashes", "positions"))
        return end_markers.select(
            entries.alias("doc", "doc_id", "text_hash", "n_words")
        )

    def postings(self, terms: DataFrame) -> DataFrame:
        """Return ``(term, doc, position)`` for every occurrence of each ``term`` in ``terms``."""
        entries = F.inline(F.arrays_zip("docs", "positions")).alias("doc", "position")
        return _filter_by_terms(self.lists, terms).select("term", entries)

    def search(self, phrases: DataFrame, max_gaps: int = 0) -> DataFrame:
        """Return matches ``(phrase, doc, start, end, gaps)`` for ``(phrase, words)`` queries.

        A phrase matches at ``start`` if its words appear in order with at most ``max_gaps`` other
        words among them. ``end`` is the earliest possible exclusive end; exact matches have no gaps.

        Candidate starts are the positions of a phrase's rarest word minus its offset in the phrase.
        The second-rarest word prunes nearly all candidates. Posting lists of common words are read
        only for the remaining documents.
        """
        words = materialize(self._by_rarity(phrases))
        rarest = words.filter(F.col("rarity") == 1).select("term", "phrase", "offset")
        candidates = _join_words(self.postings(rarest), rarest, "term").select(
            "phrase", "doc", (F.col("position") - F.col("offset")).alias("origin")
        )
        second_rarest = words.filter(F.col("rarity") == F.least(F.lit(2), "n_words"))
        filtered = _join_postings(
            candidates,
            second_rarest,
            self.postings(second_rarest),
            max_gaps,
            "left_semi",
        )
        remaining = materialize(filtered.select(candidates.columns).distinct())

        candidate_docs = prepare_lookup_table(remaining.select("doc").distinct())
        postings = self.postings(words).join(candidate_docs, "doc", "left_semi")
        return _chain_occurrences(
            _join_postings(remaining, words, postings, max_gaps, "inner"), max_gaps
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return ``(phrase, n_words, offset, term, rarity)``; a phrase's rarest word ranks 1."""
        exploded_words = F.posexplode("words").alias("offset", "term")
        words = phrases.select(
            "phrase", F.size("words").alias("n_words"), exploded_words
        )
        block_frequencies = _filter_by_terms(
            self.lists.select("term", "frequency"), words
        )
        frequencies = block_frequencies.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.zeroifnull("frequency"), "offset"
        )
        with_frequency = salted_join(words, frequencies, ["term"], "left")
        return with_frequency.select(
            *words.columns, F.row_number().over(rarity_window).alias("rarity")
        )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(pc.ascii_lower(block["text"]))
        sorted_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        term_order = sorted_keys & 0xFFFFFFFF
        doc_keys = flat(block["doc"])
        docs = np.append(doc_keys, np.repeat(doc_keys, words.per_text)[term_order])
        positions = np.append(
            words.per_text, concat_ranges(0, words.per_text)[term_order]
        )
        lengths = np.append(len(block), np.bincount(words.codes))
        metadata_lengths = np.append(len(block), np.zeros(len(words.terms), int))
        yield pa.record_batch(
            {
                "term": pa.concat_arrays([pa.array([END_OF_DOCUMENT]), words.terms]),
                "frequency": lengths,
                "docs": to_list_array(lengths, docs),
                "positions": to_list_array(lengths, positions.astype(np.int32)),
                "doc_ids": to_list_array(metadata_lengths, block["doc_id"]),
                "text_hashes": to_list_array(metadata_lengths, block["text_hash"]),
            }
        )


def _fits_broadcast(words: DataFrame) -> bool:
    row_bytes = F.octet_length("term") + BYTES_PER_COLUMN * len(words.columns)
    return (words.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _filter_by_terms(posting_lists: DataFrame, words: DataFrame) -> DataFrame:
    terms = words.select("term").distinct()
    return _join_words(posting_lists, terms, "term", "left_semi", F.col("frequency"))


def _join_words(
    df: DataFrame,
    words: DataFrame,
    key: str,
    how: str = "inner",
    weight: Column | int = 1,
) -> DataFrame:
    """Join phrase words to a large DataFrame: broadcast if they fit, otherwise use a salted join."""
    if _fits_broadcast(words):
        return df.join(F.broadcast(words), key, how)
    return salted_join(df, words, [key], how, weight)


def _join_postings(
    candidates: DataFrame,
    words: DataFrame,
    postings: DataFrame,
    max_gaps: int,
    how: str,
) -> DataFrame:
    """Join each word of a candidate to postings within ``max_gaps`` of its expected position."""
    expected_position = F.col("origin") + F.col("offset")
    first_bucket, last_bucket = (
        F.floor((expected_position + shift) / POSITION_BUCKET_SIZE)
        for shift in (-max_gaps, max_gaps)
    )
    probes = _join_words(candidates, words, "phrase")
    probes = probes.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, last_bucket))
    )
    aliased_postings = postings.selectExpr(
        "doc AS found_in", "term AS found", "position"
    )
    join_conditions = [
        F.col("doc") == F.col("found_in"),
        F.col("stretch") == F.floor(F.col("position") / POSITION_BUCKET_SIZE),
        F.col("term") == F.col("found"),
        F.abs(F.col("position") - expected_position) <= max_gaps,
    ]
    return probes.join(aliased_postings, join_conditions, how)


def _chain_occurrences(occurrences: DataFrame, max_gaps: int) -> DataFrame:
    """Match greedily from each first-word occurrence, taking each next word's earliest position."""

    def advance(acc: Column, word: Column) -> Column:
        is_next = word["offset"] == acc["offset"] + 1
        return F.when(is_next & (word["position"] > acc["position"]), word).otherwise(
            acc
        )

    grouped = occurrences.groupBy("phrase", "doc", "origin", "n_words").agg(
        F.sort_array(F.collect_list(F.struct("offset", "position"))).alias("nearby")
    )
    first_words = F.explode(F.filter("nearby", lambda word: word["offset"] == 0))
    return (
        grouped.withColumn("first", first_words)
        .withColumn("last", F.aggregate("nearby", "first", advance))
        .filter(F.col("last.offset") == F.col("n_words") - 1)
        .groupBy("phrase", "doc", F.col("first.position").alias("start"), "n_words")
        .agg((F.min("last.position") + 1).alias("end"))
        .withColumn("gaps", F.col("end") - F.col("start") - F.col("n_words"))
        .filter(F.col("gaps") <= max_gaps)
        .drop("n_words")
    )
