"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

A document is dropped as soon as one rule rejects it, so rule order affects cost but not the result.
Rules are profiled on a sample and run in descending order of rejections per unit of time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwise.llm.corpus import select_texts, sanitize_text
from reelwise.llm.expressions import let

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
PHRASE_WORDS = 3
SAMPLE_ROWS = 2000
MEASURE_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Measures:
    """Text statistics available to rules. Each is an expression, evaluated only when needed."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, words: Column) -> "Measures":
        """Build the measures from a text and its tokenized words."""
        return cls(
            text,
            n_words=F.size(words).cast("bigint"),
            word_chars=F.length(F.array_join(words, "")).cast("bigint"),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint"),
            n_dup_lines=let(_lines(text), _count_duplicates).cast("bigint"),
            n_repeat_words=_count_repeated_phrase_words(words).cast("bigint"),
        )

    @classmethod
    def in_columns(cls) -> "Measures":
        """Reference precomputed measure columns by name."""
        return cls(F.col("text"), *map(F.col, MEASURE_NAMES))

    def count(self, regex: str) -> Column:
        """Count the matches of ``regex`` in the text."""
        return F.regexp_count(self.text, F.lit(regex))

    def over_share_of_lines(self, line_count: Column, max_fraction: float) -> Column:
        """Check whether ``line_count`` exceeds both 1 and ``max_fraction`` of non-blank lines."""
        return let(
            line_count,
            lambda count: (count > 1)
            & (count > max_fraction * F.size(_lines(self.text))),
        )


class QualityRule(NamedTuple):
    """A named rejection predicate. A null result does not reject the text."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m.n_words < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words
)

# These rules are language-agnostic. Most follow Rae et al., "Scaling language models", 2021.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "odd_word_length",
        lambda m: ~F.try_divide(m.word_chars, m.n_words).between(2.5, 12),
    ),
    QualityRule("many_symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    QualityRule("mostly_capitals", lambda m: m.count(r"\p{Lu}") > 0.4 * m.word_chars),
    QualityRule("mostly_digits", lambda m: m.count("[0-9]") > 0.4 * m.word_chars),
    QualityRule("repeated_lines", lambda m: m.over_share_of_lines(m.n_dup_lines, 0.5)),
    QualityRule(
        "cut_off_lines",
        lambda m: m.over_share_of_lines(m.count(r"(?m)(?:\.\.\.|…)$"), 0.3),
    ),
)


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its sampled cost and rejection rate among documents reaching it."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order.

    Each row is evaluated independently on its full text, including duplicates and null ids. Null
    text is treated as empty, which the default rules reject. Empty input produces no rows.
    """

    steps: Sequence[CascadeStep]

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Profile and order the rules using a uniform sample of about ``sample_rows`` documents."""
        fraction = min(1.0, sample_rows / max(documents.count(), 1))
        return cls(
            order_rules(
                rules, _profile_rules(documents.sample(fraction, seed=0), rules)
            )
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        return documents.filter(_with_measures(self._first_rejection).isNull())

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, all ``Measures`` counts, ``kept`` and ``rejected_by`` for each row.

        If several rules would reject a document, ``rejected_by`` names the first in cascade order.
        """

        def to_struct(measures: Measures) -> Column:
            return F.struct(
                *[getattr(measures, name).alias(name) for name in MEASURE_NAMES]
            )

        # A generator stops the optimizer from inlining the measures into downstream filters.
        return (
            select_texts(documents, F.inline(F.array(_with_measures(to_struct))))
            .withColumn("rejected_by", self._first_rejection(Measures.in_columns()))
            .withColumn("kept", F.isnull("rejected_by"))
            .drop("text")
        )

    def _first_rejection(self, measures: Measures) -> Column:
        rejections = [
            F.when(rule.rejects(measures), rule.name) for rule, *_ in self.steps
        ]
        return F.coalesce(*rejections, F.lit(None).cast("string"))


def order_rules(
    rules: Sequence[QualityRule], outcomes: Sequence[Row]
) -> list[CascadeStep]:
    """Order rules greedily from ``(rejects, documents, nanoseconds)`` rows with per-rule arrays.

    Each step picks the rule with the most rejections per unit cost among the remaining documents,
    excluding those already rejected. Ties are broken by lower cost, then by input order.
    """
    sample_size = max(sum(outcome.documents for outcome in outcomes), 1)
    pending_costs = {
        index: sum(outcome.nanoseconds[index] for outcome in outcomes) / sample_size
        for index in range(len(rules))
    }
    steps = []
    while pending_costs:
        n_remaining = max(sum(outcome.documents for outcome in outcomes), 1)
        rejection_rates = {
            i: sum(o.documents for o in outcomes if o.rejects[i]) / n_remaining
            for i in pending_costs
        }
        best = min(
            pending_costs,
            key=lambda i: (
                -rejection_rates[i] / max(pending_costs[i], 1),
                pending_costs[i],
            ),
        )
        steps.append(
            CascadeStep(rules[best], rejection_rates[best], pending_costs.pop(best))
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return steps


def _profile_rules(sample: DataFrame, rules: Sequence[QualityRule]) -> list[Row]:
    """Evaluate and time every rule on every row in a single job, using the executor's clock."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def time_condition(condition: Column) -> Column:
        rejects = F.coalesce(condition, F.lit(False))
        return F.struct(
            nano_time().alias("began"),
            rejects.alias("rejects"),
            nano_time().alias("ended"),
        )

    def evaluate_rules(measures: Measures) -> Column:
        return F.array(*[time_condition(rule.rejects(measures)) for rule in rules])

    trials = sample.select(_with_measures(evaluate_rules).alias("trials"))
    durations = [
        F.col("trials")[i]["ended"] - F.col("trials")[i]["began"]
        for i in range(len(rules))
    ]
    return (
        trials.groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(
            F.count("*").alias("documents"),
            F.array(*map(F.sum, durations)).alias("nanoseconds"),
        )
        .collect()
    )


def _with_measures(build_expr: Callable[[Measures], Column]) -> Column:
    return let(
        sanitize_text(),
        lambda text: let(
            _extract_words(text), lambda words: build_expr(Measures.of(text, words))
        ),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of ``PHRASE_WORDS`` words.

    N-grams are compared by hash first; only the few with matching hashes are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + i] for i in range(PHRASE_WORDS)]

    def covered_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return let(start, lambda first: F.sequence(first, first + PHRASE_WORDS - 1))

    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    hashed = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), 32) + pos
    )
    candidate_starts = F.transform(
        _filter_duplicate_prefixes(hashed, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts, lambda pos: F.concat_ws(" ", *ngram_at(pos), pos)
    )
    duplicates = _filter_duplicate_prefixes(
        candidate_ngrams, lambda entry: F.substring_index(entry, " ", PHRASE_WORDS)
    )
    count = F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, covered_positions)))
    )
    return F.when(F.size(words) > PHRASE_WORDS, count).otherwise(0)


def _filter_duplicate_prefixes(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return entries that share a prefix (their most significant part). Entries must be distinct."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        indices = F.slice(F.sequence(F.lit(0), F.size(ordered)), 2, F.size(ordered) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: get_prefix(ordered[i]) == get_prefix(ordered[i - 1])
        )
        pairs = F.transform(
            duplicate_indices, lambda i: F.array(ordered[i - 1], ordered[i])
        )
        return F.when(
            F.size(ordered) > 0, F.array_distinct(F.flatten(pairs))
        ).otherwise(ordered)

    return let(F.sort_array(entries), find_adjacent_duplicates)
