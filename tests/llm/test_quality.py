"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F
from reelwise.llm.quality import (
    MEASURE_NAMES,
    REPEATED_PHRASES,
    RULES,
    TOO_SHORT,
    WORD_CHARACTER,
    Cascade,
    QualityRule,
    CascadeStep,
    order_rules,
)
from tests.building import session_settings
from tests.comparing import get_physical_plan
from tests.llm.building import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    collect_by_doc_id,
    corpus,
    make_corpus_df,
    generate_prose,
)

WORDS = generate_prose(120, seed=1).split()
# Each synthetic text is built to fail only the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_prose(49, seed=2),
    "repeated_phrases": generate_prose(40, seed=3) + " " + generate_prose(40, seed=3),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "many_symbols": " ".join(f"{word}#" for word in WORDS),
    "mostly_capitals": " ".join(WORDS).upper(),
    "mostly_digits": " ".join(str(n * 7919) for n in range(100)),
    "repeated_lines": " ".join(WORDS) + "\nmenu" * 5,
    "cut_off_lines": "...\n".join(generate_prose(20, seed) for seed in range(5)),
}


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_cascade(*rules: QualityRule) -> Cascade:
    return Cascade([CascadeStep(rule, 0, 0) for rule in rules])


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragment_pools = ["a", "b", "a\x01", "1", "10", "é#", "A"], [
        " ",
        " ",
        "\n",
        "\r\n",
        "\t ",
    ]
    texts = [
        "".join(
            rng.choice(pool)
            for _ in range(rng.randint(0, 40))
            for pool in fragment_pools
        )
        for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "x " * 20_000, "a a a a", "a a a"], 100),
    ]
    actual = count_row_occurrences(
        make_cascade(*RULES).report(corpus(spark, rows)), "doc_id", *MEASURE_NAMES
    )
    assert actual == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_its_failing_text_regardless_of_order(spark):
    documents = make_corpus_df(
        spark, [*FAILING_TEXT_BY_RULE.values(), generate_prose(50, seed=4)]
    )
    for rules in (RULES, RULES[::-1]):
        rows_by_id = collect_by_doc_id(make_cascade(*rules).report(documents))
        assert [rows_by_id[doc_id].rejected_by for doc_id in sorted(rows_by_id)] == [
            *FAILING_TEXT_BY_RULE,
            None,
        ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda m: F.assert_true(m.n_words >= 50).isNotNull()
    )
    documents = make_corpus_df(
        spark, ["short", generate_prose(60, seed=5)]
    ).repartition(2)
    assert count_row_occurrences(
        make_cascade(TOO_SHORT, raising_rule).keep(documents), "doc_id"
    ) == {(1,): 1}


def test_filtering_report_splits_each_text_only_once(spark, site):
    report = make_cascade(*RULES).report(
        spark.read.parquet(f"{site}/documents.parquet")
    )
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(report.filter("kept AND n_repeat_words > 0"))
    assert plan.count(f"{WORD_CHARACTER}+") == 1


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, lambda m: F.lit(False))
        for name in ("dear", "cheap", "echo", "rare")
    ]
    costs = [100, 1, 2, 4]
    outcome_counts = {
        (1, 1, 1, 0): 30,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 2,
        (0, 0, 0, 0): 48,
    }
    outcomes = [
        Row(rejects=rejects, documents=n, nanoseconds=[n * cost for cost in costs])
        for rejects, n in outcome_counts.items()
    ]
    steps = order_rules(rules, outcomes)
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "echo"]
    assert [step.rejected_share for step in steps] == [30 / 100, 2 / 70, 20 / 68, 0]


def test_planning_measures_cost_and_selectivity(spark):
    texts = [generate_prose(10 if n % 2 else 1500, seed=n) for n in range(400)]
    cascade = Cascade.plan(
        make_corpus_df(spark, texts), [REPEATED_PHRASES, TOO_SHORT], 200
    )
    first, second = cascade.steps
    assert first.rule is TOO_SHORT and 0.35 < first.rejected_share < 0.65
    assert second.nanoseconds > first.nanoseconds > 0


def test_filter_preserves_columns_and_duplicate_rows(spark):
    documents = corpus(spark, EDGE_CASE_ROWS)
    filtered = Cascade.plan(documents).keep(documents)
    assert filtered.columns == documents.columns
    expected = Counter(
        row for row in EDGE_CASE_ROWS if reference_metrics(row[1])[0] >= 50
    )
    assert count_row_occurrences(filtered, "doc_id", "text") == expected


def test_empty_table(spark):
    cascade = Cascade.plan(corpus(spark, []))
    assert [step.rule for step in cascade.steps] == list(RULES)
    assert cascade.report(corpus(spark, [])).collect() == []
