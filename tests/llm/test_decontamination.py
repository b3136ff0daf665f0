"""Test phrase and proximity search against a brute-force Python reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from reelwise import runtime
from reelwise.llm import positional_index
from reelwise.llm.decontamination import drop_contaminated, find_contamination
from reelwise.llm.positional_index import PositionalIndex
from reelwise.runtime import create_small_dataframe
from tests.building import session_settings
from tests.llm.building import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    corpus,
    make_corpus_df,
    generate_prose,
)

QUESTION = "What is the Capital of that small land, and why is it so far north?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Again: {QUESTION}"),
    (3, "ÉCOLE İstanbul"),
    (4, "la la la la la la la la la la la"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
    (7, generate_prose(30_000, seed=6)[-150:]),
]
DOCUMENTS = [
    *EDGE_CASE_ROWS,
    (20, f"intro {QUESTION.upper()} outro. {QUESTION}"),
    (21, "what is the capital of that very small land and why is"),
    (22, "what is the capital of that small land and"),
    (23, "la " * 500),
    (24, "école İstanbul"),
    (None, "a nameless-item"),
    (8, "is_the capital/of that small land and why is"),
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_phrase_matches(
    words: list[str], phrase: list[str], max_gaps: int
) -> list[tuple[int, int]]:
    matches = []
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for pos, word in enumerate(
            words[start : start + len(phrase) + max_gaps], start
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                matches.append((start, pos + 1))
                break
    return matches


def expected_row(doc_id, text) -> tuple:
    words, hit_positions, exact_ids, near_ids = (
        tokenize_words(text),
        set(),
        set(),
        set(),
    )
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_words(item_text)
        for pos in range(max(len(item_words) - 9, min(len(item_words), 1))):
            for start, end in find_phrase_matches(words, item_words[pos : pos + 10], 0):
                hit_positions |= set(range(start, end))
                exact_ids.add(item_id)
            near_ids |= {
                item_id
                for _ in find_phrase_matches(words, item_words[pos : pos + 10], 2)
            }
    sorted_ids = [
        tuple(sorted(map(str, ids - {None})))
        for ids in (exact_ids, near_ids - exact_ids)
    ]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        *sorted_ids,
    )


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def assert_matches_reference(spark) -> None:
    actual = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            tuple(pos for span in spans for pos in range(*span)),
            tuple(exact_ids),
            tuple(near_ids),
        )
        for doc_id, n_words, n_hit, spans, exact_ids, near_ids in find_contamination(
            corpus(spark, DOCUMENTS), make_benchmark_df(spark)
        ).collect()
    )
    assert actual == Counter(expected_row(*row) for row in DOCUMENTS)


def test_edge_case_documents_and_items_match_reference(spark):
    assert expected_row(*DOCUMENTS[-6])[-1] == ("10", "9")
    assert_matches_reference(spark)


def test_benchmark_too_large_to_broadcast_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(positional_index, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference(spark)


def test_drops_only_contaminated_rows(spark):
    documents = corpus(spark, DOCUMENTS)
    decontaminated = drop_contaminated(documents, make_benchmark_df(spark))
    assert decontaminated.columns == documents.columns
    assert count_row_occurrences(decontaminated, "doc_id", "text") == Counter(
        r for r in DOCUMENTS if not expected_row(*r)[2]
    )


@pytest.mark.parametrize("max_gaps", [0, 3])
def test_saved_index_finds_all_phrase_matches(spark, tmp_path, max_gaps):
    rng = random.Random(max_gaps)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 120)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 6)) for _ in range(40)]
    PositionalIndex.build(
        make_corpus_df(spark, list(map(" ".join, texts))), f"{tmp_path}/index"
    )
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    queries = create_small_dataframe(
        spark, list(enumerate(phrases)), "phrase bigint, words array<string>"
    )
    matches = index.search(queries, max_gaps).join(index.documents(), "doc")
    assert count_row_occurrences(
        matches, "doc_id", "phrase", "start", "end", "gaps"
    ) == Counter(
        (doc_id, phrase_id, start, end, end - start - len(phrase))
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start, end in find_phrase_matches(words, phrase, max_gaps)
    )


def test_empty_tables(spark):
    assert find_contamination(corpus(spark, []), make_benchmark_df(spark)).count() == 0
    result = find_contamination(
        corpus(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert count_row_occurrences(result, "doc_id", "n_words", "n_hit") == {
        (1, 15, 0): 1
    }
