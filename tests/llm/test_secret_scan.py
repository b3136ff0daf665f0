"""Test secret detection and redaction against pure-Python regex and entropy baselines."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reelwise.llm.secret_scan import (
    CHARACTER_CLASSES,
    WINDOWS_PER_CHUNK,
    SecretScanner,
    has_high_entropy,
    max_window_entropy,
)
from tests.llm.building import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    collect_by_doc_id,
    corpus,
    make_corpus_df,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]

# All credentials in this file are fake test values and grant no access.
HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
BASE64_SECRET = "q7Zr+Lm2Xv9/Tb4KwN8pHs1JdY6cFg3A"
ACCESS_KEY = "AKIA" + "MADEUP" * 3
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
    "thequickbrownfoxjumpsoverthelazydog",
    "AbstractSingletonProxyFactoryBeanWithQuickJump",
    "src/main/python/quick_brown-fox/jumps_over2",
    "1b4e28ba-2fa1-4d3c-a3f5-ef19b5a7633b",
    f"sha512-{BASE64_SECRET}",
    f"EXAMPLE{BASE64_SECRET}",
    "3141592653589793238462",
    "Ab1" * 20,
]


def find_baseline_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_spans(spark, texts, scanner=SecretScanner()) -> list[list[tuple]]:
    rows_by_id = collect_by_doc_id(scanner.find(make_corpus_df(spark, texts)))
    return [list(map(tuple, rows_by_id[doc_id].spans)) for doc_id in range(len(texts))]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        *" =:'\"\n😀é",
        "abc",
        "abc123",
        " = ",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:23],
        HEX_SECRET.upper(),
        ACCESS_KEY,
        ACCESS_KEY[:19],
        BASE64_SECRET,
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)
    ]
    return [*random_texts, "token: token: abcdefgh", f"é😀 secret={HEX_SECRET} " * 400]


def test_pattern_spans_use_code_point_offsets_and_are_sorted(spark):
    texts = make_edge_case_texts()
    for text, spans in zip(texts, scan_spans(spark, texts)):
        assert [
            span for span in spans if not span[0].startswith("entropy")
        ] == find_baseline_spans(text)


def test_incremental_entropy_matches_brute_force(spark):
    rng, window_size = random.Random(1), 20
    alphabets = ["a", "ab", string.hexdigits, string.printable]
    texts = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (20, 21, 64, 700)]

    def compute_entropy(window: str) -> float:
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    max_entropy_col = max_window_entropy(F.col("text"), window_size).alias("peak")
    for text, actual in (
        make_corpus_df(spark, texts).select("text", max_entropy_col).collect()
    ):
        windows = [
            text[i : i + window_size] for i in range(len(text) - window_size + 1)
        ]
        assert actual == pytest.approx(max(map(compute_entropy, windows)), abs=1e-9)


def test_detects_single_high_entropy_window_at_any_offset(spark):
    rule = CHARACTER_CLASSES[1]._replace(min_entropy=math.log2(20) - 0.01)
    max_offset = 2 * WINDOWS_PER_CHUNK + 5
    texts = [
        ("a" * offset + string.ascii_lowercase[:num_distinct]).ljust(
            max_offset + num_distinct, "b"
        )
        for num_distinct in (20, 19)
        for offset in range(max_offset + 1)
    ]
    flagged_df = make_corpus_df(spark, texts).filter(
        has_high_entropy(F.col("text"), rule)
    )
    assert sorted(collect_by_doc_id(flagged_df)) == list(range(max_offset + 1))


def test_fully_redacts_encoded_files_and_secret_lists(spark):
    padding = "A" * 300_000
    texts = [
        f"é {BASE64_SECRET * 30_000}.",
        f"{padding}{BASE64_SECRET} {padding}",
        "é😀 token=abc123\n" * 20_000,
    ]
    redacted = collect_by_doc_id(
        SecretScanner().redact(make_corpus_df(spark, texts), "█")
    )
    expected = ["é █.", f"█ {padding}", "é😀 token=█\n" * 20_000]
    assert [redacted[doc_id].text == text for doc_id, text in enumerate(expected)] == [
        True
    ] * 3


def test_entropy_detects_secrets_missed_by_patterns(spark):
    padded = "A" * 200 + BASE64_SECRET.replace("+", "").replace("/", "") + "A" * 200
    assert scan_spans(
        spark,
        [
            f"é {HEX_SECRET.upper()}.",
            f"😀 {BASE64_SECRET}",
            padded,
            f"id_{HEX_SECRET.upper()}",
        ],
    ) == [
        [("entropy_hex", 2, 42)],
        [("entropy_base64", 2, 34)],
        [("entropy_alphanumeric", 0, 430)],
        [("entropy_hex", 3, 43)],
    ]


def test_reports_overlapping_pattern_and_entropy_spans(spark):
    (spans,) = scan_spans(spark, [f'token = "{HEX_SECRET}"'])
    assert spans == [("assign", 9, 49), ("hex", 9, 49), ("entropy_hex", 9, 49)]


def test_allow_list_suppresses_only_entropy_matches(spark):
    assert scan_spans(spark, [*NON_SECRETS, "password=example"]) == [
        *([] for _ in NON_SECRETS),
        [("assign", 9, 16)],
    ]
    assert (
        sum(map(bool, scan_spans(spark, NON_SECRETS, SecretScanner(allow_list=()))))
        >= 5
    )


def test_redact_replaces_exactly_the_detected_spans(spark):
    texts = make_edge_case_texts()
    documents_df = make_corpus_df(spark, texts).withColumn("n_chars", F.lit(-1))
    redacted = collect_by_doc_id(SecretScanner().redact(documents_df, "█", "n_chars"))
    for doc_id, (text, spans) in enumerate(zip(texts, scan_spans(spark, texts))):
        secret_offsets = {i for _, start, end in spans for i in range(start, end)}
        expected = "".join(
            "█" if i in secret_offsets else char for i, char in enumerate(text)
        )
        assert re.sub("█+", "█", redacted[doc_id].text) == re.sub("█+", "█", expected)
        assert redacted[doc_id].n_chars == (len(redacted[doc_id].text) if spans else -1)


def test_edge_case_rows_pass_through_unchanged(spark):
    documents_df = corpus(spark, EDGE_CASE_ROWS)
    redacted_df = SecretScanner().redact(documents_df, length_column="n_chars")
    assert redacted_df.columns == documents_df.columns
    assert count_row_occurrences(redacted_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    )
    span_counts_df = (
        SecretScanner().find(documents_df).withColumn("spans", F.size("spans"))
    )
    assert count_row_occurrences(span_counts_df, "doc_id", "spans") == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_table(spark):
    assert SecretScanner().find(corpus(spark, [])).collect() == []
