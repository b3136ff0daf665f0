"""Test token statistics against values computed directly from per-document lengths."""

import math
from fractions import Fraction
from reelwise.llm.token_counts import LengthProfile, length_histogram
from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_ROWS, corpus
from tests.llm.test_packing import encode_text


def expected_truncation_stats(
    lengths: list[int], max_length: int
) -> tuple[int, int, int]:
    retained_tokens = sum(min(length, max_length) for length in lengths)
    return (
        sum(length > max_length for length in lengths),
        retained_tokens,
        sum(lengths) - retained_tokens,
    )


def test_profile_includes_all_edge_case_rows(spark):
    lengths = sorted(len(encode_text(text)) for _, text in EDGE_CASE_ROWS)
    profile = LengthProfile.of(length_histogram(corpus(spark, EDGE_CASE_ROWS)))
    assert_rows_equal(profile.totals(), [(len(lengths), sum(lengths), lengths[-1])])
    limits = [0, 1, 100, lengths[-2], 4096, 8191, 10**9]
    assert_rows_equal(
        profile.truncated(limits),
        [(n, *expected_truncation_stats(lengths, n)) for n in limits],
    )
    probabilities = [0.0, 0.3, 0.5, 0.93, 1.0]
    ranks = {
        q: max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in probabilities
    }
    assert_rows_equal(
        profile.quantiles(probabilities),
        [(q, lengths[n - 1]) for q, n in ranks.items()],
    )


def test_empty_table(spark):
    profile = LengthProfile.of(length_histogram(corpus(spark, [])))
    assert profile.by_length().collect() == []
    assert_rows_equal(profile.totals(), [(0, 0, 0)])
    assert_rows_equal(profile.quantiles([0.5]), [(0.5, None)])
    assert_rows_equal(profile.truncated([8]), [(8, 0, 0, 0)])
