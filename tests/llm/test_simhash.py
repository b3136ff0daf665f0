"""Test SimHash fingerprints and connected components against a brute-force Python reference."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from reelwise import runtime
from reelwise.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from reelwise.runtime import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    corpus,
    make_corpus_df,
    generate_prose,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_size]).encode(), 42) for i in starts
    ]
    digests = [h.intdigest() for h in hashes]
    return sum(
        1 << b for b in range(64) if 2 * sum(d >> b & 1 for d in digests) > len(digests)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(a, b) <= max_distance
    ]


def expected_groups(rows) -> Counter:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in hashed_rows}
    components = reference_components(fingerprints, brute_force_edges(fingerprints, 2))
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in hashed_rows
    )


def test_assigns_edge_case_rows_to_expected_groups(spark):
    rows = near_duplicate_groups(corpus(spark, EDGE_CASE_ROWS)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == expected_groups(EDGE_CASE_ROWS)
    assert {row.component_size for row in rows if row.fingerprint == 0} == {4}


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference_for_short_tied_and_long_texts(length):
    for text in ("", "A", "a b", "a b c d", "a b c d e f", "a b " * 40_000):
        assert fingerprint(text.encode(), length) % 2**64 == reference_fingerprint(
            text, length
        )


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, limit):
    rng = random.Random(limit)
    bits = [1 << shift for shift in range(0, 63, 4)] + [-(2**63)]
    fingerprints = {
        sum(rng.sample(bits, rng.randint(0, 4 + 3 * limit))) for _ in range(80)
    }
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints] * 2, "fingerprint bigint"
    )
    edges = link_similar_fingerprints(fingerprints_df, limit).collect()
    assert all(0 < distance(a, b) <= limit for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, limit)
    )


def test_keeps_exactly_one_row_per_group(spark):
    documents_df = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, generate_prose(80, seed=7)),
            (0, generate_prose(80, 7).swapcase()),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    dropped_rows = [(2, ""), EDGE_CASE_ROWS[2], (None, None)]
    expected = {*EDGE_CASE_ROWS, (0, generate_prose(80, 7).swapcase())}.difference(
        dropped_rows
    )
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("broadcast_rows", [runtime.MAX_BROADCAST_ROWS, 0])
def test_deduplicates_heavily_repeated_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (None, generate_prose(60, seed=0)),
        *((n, generate_prose(60, n)) for n in range(1, 9)),
    ]
    duplicates = [(20, generate_prose(60, seed=5))] * 3
    documents_df = corpus(spark, rows + rows[:2] * 200 + duplicates)
    deduped_df = drop_near_duplicates(
        documents_df.withColumn("tags", F.create_map(F.lit(1), "doc_id"))
    )
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(rows)


def test_handles_skewed_group_sizes(spark):
    base_text = generate_prose(3000, seed=1)
    texts = [f"{base_text} edition{n % 50}" for n in range(400)] + [
        generate_prose(60, n) for n in range(2, 40)
    ]
    deduped_df = drop_near_duplicates(make_corpus_df(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [
        0,
        *range(400, 438),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0
