"""Exact corpus token statistics, derived from a single histogram of document lengths."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.tokenizing import map_token_ids
from reelwise.runtime import prepare_lookup_table, materialize

# Suffix sums are computed within length bins of this width, and a single task combines the bins.
# Populating n bins takes BIN_WIDTH * n**2 / 2 tokens, so the bin count is small for any corpus.
BIN_WIDTH = 64


def length_histogram(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``(n_tokens, n_docs)``: the number of documents with each tokenized length.

    Every row is counted, including duplicates and null ids. Null and empty texts have length 0,
    long texts are not truncated, and no special tokens are added. Empty input produces no rows.
    """

    def count_lengths(
        doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*np.unique(lengths, return_counts=True)], ["n_tokens", "n_docs"]
        )

    partial_counts = map_token_ids(
        documents, tokenizer_file, count_lengths, "n_tokens bigint, n_docs bigint"
    )
    return partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


@dataclass(frozen=True)
class LengthProfile:
    """A length histogram with suffix sums, for computing statistics without rescanning the corpus.

    ``sums`` has the columns ``n_tokens``, ``n_docs``, ``docs_from`` and ``tokens_from`` (summed over
    documents of at least that length), ``total_docs`` and ``total_tokens``.
    """

    sums: DataFrame

    @classmethod
    def of(cls, histogram: DataFrame) -> "LengthProfile":
        """Add suffix sums to ``(n_tokens, n_docs)`` rows, which must have distinct lengths."""
        binned = materialize(histogram).withColumn(
            "band", F.floor(F.col("n_tokens") / BIN_WIDTH)
        )
        doc_sum = F.sum("n_docs")
        token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))
        global_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("band"))
        higher_bins = global_window.rowsBetween(Window.unboundedPreceding, -1)
        all_bins = global_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bin_totals = binned.groupBy("band").agg(
            doc_sum.alias("docs"), token_sum.alias("tokens")
        )
        bin_offsets = bin_totals.select(
            "band",
            _coalesce_zero(F.sum("docs").over(higher_bins)).alias("docs_above"),
            _coalesce_zero(F.sum("tokens").over(higher_bins)).alias("tokens_above"),
            F.sum("docs").over(all_bins).alias("total_docs"),
            F.sum("tokens").over(all_bins).alias("total_tokens"),
        )
        bin_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
        return cls(
            binned.join(prepare_lookup_table(bin_offsets), "band").select(
                "n_tokens",
                "n_docs",
                (F.col("docs_above") + doc_sum.over(bin_window)).alias("docs_from"),
                (F.col("tokens_above") + token_sum.over(bin_window)).alias(
                    "tokens_from"
                ),
                "total_docs",
                "total_tokens",
            )
        )

    def by_length(self) -> DataFrame:
        """Return each observed length, its quantile and truncation metrics at that context limit.

        Up to the next length, raising the limit by one token keeps ``truncated_docs`` more tokens.
        """
        length = F.col("n_tokens")
        n_docs = F.col("n_docs")
        longer_docs = F.col("docs_from") - n_docs
        longer_tokens = F.col("tokens_from") - n_docs * length
        return self.sums.select(
            length,
            n_docs,
            ((F.col("total_docs") - longer_docs) / F.col("total_docs")).alias(
                "quantile"
            ),
            *_truncation_metrics(
                length, longer_docs, longer_tokens, F.col("total_tokens")
            ),
            "total_docs",
            "total_tokens",
        )

    def totals(self) -> DataFrame:
        """Return one ``(total_docs, total_tokens, longest)`` row; all zeros for an empty corpus."""
        return self.sums.agg(
            _coalesce_zero(F.max("docs_from")).alias("total_docs"),
            _coalesce_zero(F.max("tokens_from")).alias("total_tokens"),
            _coalesce_zero(F.max("n_tokens")).alias("longest"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``(share, n_tokens)``: the smallest length covering each fraction of documents.

        The length is null for an empty corpus.
        """
        cumulative_docs = F.col("total_docs") - F.col("docs_from") + F.col("n_docs")

        def compute_quantile(probability: float) -> Column:
            reaches_quantile = cumulative_docs >= F.col("total_docs") * F.lit(
                Decimal(str(probability))
            )
            length = F.min(F.when(reaches_quantile, F.col("n_tokens")))
            return F.struct(
                F.lit(float(probability)).alias("share"), length.alias("n_tokens")
            )

        return self._answer(
            [compute_quantile(probability) for probability in probabilities]
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return ``(limit, truncated_docs, kept_tokens, lost_tokens)`` for each context limit."""

        def compute_metrics(limit: Column) -> Column:
            longer_docs, longer_tokens = (
                _coalesce_zero(
                    F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum)))
                )
                for suffix_sum in ("docs_from", "tokens_from")
            )
            total_tokens = _coalesce_zero(F.max("total_tokens"))
            return F.struct(
                limit.alias("limit"),
                *_truncation_metrics(limit, longer_docs, longer_tokens, total_tokens),
            )

        return self._answer(
            [compute_metrics(F.lit(limit).cast("bigint")) for limit in limits]
        )

    def _answer(self, agg_structs: list[Column]) -> DataFrame:
        return self.sums.agg(F.array(*agg_structs).alias("answers")).select(
            F.inline("answers")
        )


def _truncation_metrics(
    limit: Column, longer_docs: Column, longer_tokens: Column, total_tokens: Column
) -> list[Column]:
    lost_tokens = longer_tokens - longer_docs * limit
    return [
        longer_docs.alias("truncated_docs"),
        (total_tokens - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    ]


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
