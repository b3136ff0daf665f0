"""Test sequence packing against a per-chunk best-fit decreasing reference and by round trip."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from reelwise.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    plan_slots,
)
from reelwise.llm.tokenizing import default_tokenizer_file
from tests.llm.building import EDGE_CASE_ROWS, count_row_occurrences, corpus


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def encode_text(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(text), 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def assert_best_fit(placements, capacity: int) -> None:
    """Assert ``(sequence, offset, length)`` placements are contiguous and match best-fit loads."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for chunks in map(sorted, sequences.values()):
        offsets, lengths = zip(*chunks)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    loads = sorted(sum(length for _, length in chunks) for chunks in sequences.values())
    assert loads == best_fit_loads([length for *_, length in placements], capacity)


def extract_placements(rows) -> list[tuple]:
    return [(row.sequence_id, row.offset, row.length) for row in rows]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, start, end, first_sequence, per_sequence, offset in plan_slots(
            histogram, 24
        )
        for i in range(end - start)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert_best_fit(placements, 24)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_slots({9: 1}, 8)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + n, " a" * n) for n in (126, 127, 128, 255, 256))]
    packed = pack_documents(corpus(spark, rows), capacity=128).cache()
    expected = reference_chunks(rows, 128)
    assert count_row_occurrences(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    assert_best_fit(extract_placements(packed.collect()), 128)
    unpacked = Counter(
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for sequence in assemble_sequences(packed).collect()
        for chunk in sequence.pieces
    )
    assert unpacked == Counter(
        (doc_id, chunk_index, ids) for doc_id, chunk_index, _, _, ids in expected
    )


def test_assignment_with_skewed_lengths_is_independent_of_partitioning(spark):
    length = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 16 + 1)
    chunks = spark.range(1500).select(
        F.col("id").alias("doc_id"), length.alias("length")
    )
    chunks = chunks.withColumns({"piece": F.lit(0), "rank": F.lit("mine")})
    first, second = (
        sorted(assign_chunks_to_sequences(chunks.repartition(n), 16).collect())
        for n in (1, 5)
    )
    assert first == second and {row.rank for row in first} == {"mine"}
    assert_best_fit(extract_placements(first), 16)


def test_empty_table(spark):
    assert pack_documents(corpus(spark, [])).collect() == []
