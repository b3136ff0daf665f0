"""Pack documents into training sequences using best-fit decreasing on a length histogram.

Chunks of equal length are interchangeable, so bin packing can run on their counts, in time that
depends only on the sequence length (based on Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The plan lists slots for each length, and the n-th chunk of a given
length is assigned to the n-th slot for that length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.kernels.arrays import concat_ranges
from reelwise.llm.blocks import split_at_offsets
from reelwise.llm.tokenizing import map_token_ids
from reelwise.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    create_small_dataframe,
    write_scratch_table,
)

SEQUENCE_TOKENS = 2048
TOKEN_TYPE = np.dtype("<u4")
BUCKETS_PER_PARTITION = 8


class SlotRange(NamedTuple):
    """Slots for chunks of a given ``length`` whose rank is in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` on holds ``per_sequence`` chunks at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Pack all tokens and return ``(doc_id, piece, start, length, ids, sequence_id, offset)`` rows.

    Every row is packed, including duplicates and rows with a null id; extra columns are ignored.
    Null or empty text yields only ``eos_id``, long text is chunked but never truncated, and empty
    input returns no rows. Chunks of equal length are ordered by a hash of their id.
    """
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_file, capacity, eos_id), capacity
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and chunk documents into ``(doc_id, piece, start, length, ids)`` rows.

    ``ids`` holds little-endian 32-bit token ids, with ``eos_id`` appended to each document. Only
    documents longer than ``capacity`` are split. The remainder comes first, followed by full
    chunks, so that the end of the document has a full context window.
    """

    def chunk_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        token_ids = np.insert(token_ids, np.cumsum(lengths), eos_id).astype(
            TOKEN_TYPE, copy=False
        )
        num_full_chunks, remainders = np.divmod(lengths, capacity)
        doc_indices = np.repeat(np.arange(len(lengths)), num_full_chunks + 1)
        chunk_indices = concat_ranges(0, num_full_chunks + 1)
        chunk_ends = remainders[doc_indices] + 1 + chunk_indices * capacity
        chunk_lengths = np.minimum(chunk_ends, capacity)
        byte_offsets = np.append(0, np.cumsum(chunk_lengths)) * TOKEN_TYPE.itemsize
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_ends - chunk_lengths,
                "length": chunk_lengths,
                "ids": split_at_offsets(token_ids, byte_offsets, pa.binary()),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_token_ids(documents, tokenizer_file, chunk_batch, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``."""
    row_id = F.monotonically_increasing_id()
    staged_chunks = write_scratch_table(
        chunks.drop("sequence_id", "offset").select(
            "length",
            F.xxhash64(F.coalesce("doc_id", row_id), "piece").alias("draw"),
            row_id.alias("serial"),
            F.struct("*").alias("row"),
        ),
        "pieces",
    )
    histogram = dict(staged_chunks.groupBy("length").count().collect())
    plan = plan_slots(histogram, capacity)
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    slots = broadcast_if_small(
        create_small_dataframe(chunks.sparkSession, plan, schema), len(plan)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(staged_chunks, histogram)
        .join(slots, "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Consecutive sequences with the same layout are run-length encoded as
    ``(free_space, first_id, run_length)``, so one step fills an entire run regardless of its size.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan, open_runs, num_sequences = [], [], 0
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        assigned = 0
        while remaining := num_chunks - assigned:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_id, run_length = open_runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = num_sequences
                run_length = -(-remaining // (capacity // length))
                num_sequences += run_length
            per_sequence = min(free_space // length, remaining)
            filled = min(run_length, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    assigned + per_sequence * filled,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += per_sequence * filled
            insort(open_runs, (free_space - per_sequence * length, first_id, filled))
            if filled < run_length:
                insort(open_runs, (free_space, first_id + filled, run_length - filled))
    return plan


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``(sequence_id, n_tokens, pieces, ids)`` row per sequence."""
    contents = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), contents.alias("contents")
    )
    token_ids = F.aggregate(
        F.col("contents.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    chunk_metadata = F.transform("contents", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        chunk_metadata.alias("pieces"),
        token_ids.alias("ids"),
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank chunks from 0 within each length, bucketing frequent lengths to rank them in parallel."""
    spark = chunks.sparkSession
    rows_per_bucket = (
        sum(histogram.values())
        // (BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    buckets_per_length = {
        length: -(-count // rows_per_bucket) for length, count in histogram.items()
    }
    bucket_counts = create_small_dataframe(
        spark, list(buckets_per_length.items()), "length bigint, buckets bigint"
    )
    bucketed = chunks.join(
        broadcast_if_small(bucket_counts, len(buckets_per_length)), "length"
    ).withColumn("bucket", F.pmod("draw", "buckets"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_offsets.select(
        "length", "bucket", (running_total - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy("draw", "serial")
    return bucketed.join(
        broadcast_if_small(bucket_offsets, sum(buckets_per_length.values())),
        ["length", "bucket"],
    ).withColumn("rank", F.col("before") + F.row_number().over(bucket_window) - 1)
