"""Count all tokens in a corpus and map them to a network's small symbol set.

A token is a case-sensitive run of alphanumeric characters or of punctuation, identified by its
64-bit hash. The most frequent tokens get dedicated symbols. The rest share one symbol per word
form, a bucket derived from the token's capitalization and suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelwise.kernels.arrays import flat, to_list_array
from reelwise.llm.blocks import (
    WORD_AND_PUNCTUATION_CLASSES,
    map_text_batches,
    split_at_offsets,
    split_words,
    sum_runs,
    iter_text_blocks,
    utf8_bytes,
)
from reelwise.llm.corpus import select_texts
from reelwise.runtime import create_small_dataframe, write_scratch_table
from reelwise.sources.store import FolderStore

MAX_BROADCAST_TOKENS = 500_000
# One in this many symbols is reserved for a word form instead of a single token.
SYMBOLS_PER_FORM = 4
SYMBOL_TYPE = np.dtype("<u2")
COMMON_COLUMNS = ("token", "symbol", "count")
ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, symbols binary, log_share double, rare_tokens array<bigint>"


@dataclass(frozen=True)
class Vocabulary:
    """Exact token counts, broadcast for common tokens and stored in a table for rare ones.

    ``common`` holds sorted hashes with their symbols and counts; ``rare`` holds ``(token, count)``
    rows. ``symbol_counts`` uses add-one smoothing on each word form to allow for unseen tokens.
    """

    common: Broadcast
    rare: DataFrame
    symbol_counts: np.ndarray

    @classmethod
    def count(
        cls,
        documents: DataFrame,
        num_symbols: int,
        max_broadcast: int = MAX_BROADCAST_TOKENS,
    ) -> "Vocabulary":
        """Build a vocabulary by counting every token in ``documents``."""
        if not 2 * SYMBOLS_PER_FORM <= num_symbols <= np.iinfo(SYMBOL_TYPE).max:
            raise ValueError(f"a vocabulary cannot have {num_symbols} symbols")
        num_forms = num_symbols // SYMBOLS_PER_FORM
        counts = write_scratch_table(_count_tokens(documents, num_forms), "vocabulary")
        top_tokens = (
            counts.orderBy(F.desc("count"), "token")
            .limit(num_symbols - num_forms)
            .toArrow()
        )
        is_common = F.col("count") > _find_rare_count_threshold(counts, max_broadcast)
        is_common |= F.col("token").isin(top_tokens["token"].to_pylist())
        common = counts.filter(is_common).toArrow().sort_by("token")
        hashes = flat(common["token"])
        token_symbols = flat(common["form"]).copy()
        dedicated_symbols = num_forms + np.arange(len(top_tokens))
        token_symbols[hashes.searchsorted(flat(top_tokens["token"]))] = (
            dedicated_symbols
        )

        symbol_counts = np.ones(num_symbols, np.int64)
        for form, total in counts.groupBy("form").agg(F.sum("count")).collect():
            symbol_counts[form] += total
        np.subtract.at(
            symbol_counts, flat(top_tokens["form"]), flat(top_tokens["count"])
        )
        symbol_counts[dedicated_symbols] = flat(top_tokens["count"])
        sc = documents.sparkSession.sparkContext
        common_broadcast = sc.broadcast((hashes, token_symbols, flat(common["count"])))
        return cls(
            common_broadcast,
            counts.filter(~is_common).select("token", "count"),
            symbol_counts,
        )

    def save(self, store: FolderStore) -> None:
        """Create the ``common_tokens``, ``rare_tokens`` and ``symbols`` tables in ``store``."""
        common = pa.table(dict(zip(COMMON_COLUMNS, self.common.value)))
        symbol_rows = list(enumerate(self.symbol_counts.tolist()))
        store.create("common_tokens", store.spark.createDataFrame(common))
        store.create("rare_tokens", self.rare)
        store.create(
            "symbols",
            create_small_dataframe(
                store.spark, symbol_rows, "symbol int, count bigint"
            ),
        )

    @classmethod
    def load(cls, store: FolderStore) -> "Vocabulary":
        """Load the vocabulary saved in ``store``. Rare tokens are read lazily from the store."""
        common = store.read("common_tokens").toArrow().sort_by("token")
        common_broadcast = store.spark.sparkContext.broadcast(
            tuple(flat(common[name]) for name in COMMON_COLUMNS)
        )
        symbol_counts = flat(store.read("symbols").toArrow().sort_by("symbol")["count"])
        return cls(common_broadcast, store.read("rare_tokens"), symbol_counts)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode documents into a scratch table with ``ENCODED_SCHEMA`` plus a unique ``row`` id.

        ``log_share`` sums the log of each token's relative frequency within its symbol. Tokens
        missing from the broadcast use a count of 1 in that sum and are listed in ``rare_tokens``.
        """
        common = self.common
        symbol_counts = self.symbol_counts

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                terms, codes, lengths = split_words(
                    block["text"], WORD_AND_PUNCTUATION_CLASSES
                )
                hashes, symbols, counts = _look_up(
                    terms, common.value, len(symbol_counts)
                )
                log_rel_freqs = np.log(np.maximum(counts, 1) / symbol_counts[symbols])
                is_rare = (counts == 0)[codes]
                byte_offsets = np.append(0, np.cumsum(lengths)) * SYMBOL_TYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "n_tokens": lengths,
                        "symbols": split_at_offsets(
                            symbols.astype(SYMBOL_TYPE)[codes],
                            byte_offsets,
                            pa.binary(),
                        ),
                        "log_share": sum_runs(log_rel_freqs[codes], lengths),
                        "rare_tokens": to_list_array(
                            sum_runs(is_rare, lengths), hashes[codes[is_rare]]
                        ),
                    }
                )

        encoded = map_text_batches(
            select_texts(documents), encode_partition, ENCODED_SCHEMA
        )
        with_row_ids = encoded.withColumn("row", F.monotonically_increasing_id())
        return write_scratch_table(with_row_ids, "symbols")


def _look_up(
    terms: pa.Array, common: tuple, num_symbols: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes, symbols and counts of ``terms``. Terms not in ``common`` have count 0."""
    hashes = _hash_terms(terms)
    symbols = _compute_word_forms(terms, num_symbols // SYMBOLS_PER_FORM)
    common_hashes, common_symbols, common_counts = common
    sort_order = np.argsort(hashes)
    positions = common_hashes.searchsorted(hashes[sort_order])
    is_common = positions < common_hashes.searchsorted(hashes[sort_order], "right")
    matched_indices = sort_order[is_common]
    positions = positions[is_common]
    counts = np.zeros(len(hashes), np.int64)
    symbols[matched_indices], counts[matched_indices] = (
        common_symbols[positions],
        common_counts[positions],
    )
    return hashes, symbols, counts


def _count_tokens(documents: DataFrame, num_forms: int) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], WORD_AND_PUNCTUATION_CLASSES)
            columns = [
                _hash_terms(words.terms),
                _compute_word_forms(words.terms, num_forms),
                np.bincount(words.codes),
            ]
            yield pa.record_batch(columns, ["token", "form", "count"])

    partial_counts = map_text_batches(
        select_texts(documents),
        count_partition_tokens,
        "token bigint, form int, count bigint",
    )
    return partial_counts.groupBy("token").agg(
        F.min("form").alias("form"), F.sum("count").alias("count")
    )


def _find_rare_count_threshold(counts: DataFrame, max_common: int) -> int:
    """Return the lowest count exceeded by at most ``max_common`` tokens."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    top_counts = histogram.orderBy(F.desc("count")).limit(max_common + 1).toArrow()
    exceeds_limit = np.cumsum(flat(top_counts["tokens"])) > max_common
    return int(flat(top_counts["count"])[exceeds_limit].max(initial=0))


def _hash_terms(terms: pa.Array) -> np.ndarray:
    term_bytes = flat(terms.cast(pa.binary()))
    return np.fromiter(map(xxh64_intdigest, term_bytes), np.uint64, len(terms)).view(
        np.int64
    )


def _compute_word_forms(terms: pa.Array, num_forms: int) -> np.ndarray:
    data, offsets = utf8_bytes(terms)
    byte_values = np.frombuffer(data, np.uint8)
    starts = offsets[:-1]
    ends = offsets[1:]
    suffix_hash = (
        byte_values[np.maximum(ends - 2, starts)].astype(np.int32) * 31
        + byte_values[ends - 1]
    )
    is_capitalized = (byte_values[starts] >= ord("A")) & (
        byte_values[starts] <= ord("Z")
    )
    return (suffix_hash % (num_forms // 2) + is_capitalized * (num_forms // 2)).astype(
        np.int32
    )
