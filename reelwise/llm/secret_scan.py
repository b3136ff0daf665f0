"""Credential detection and redaction using only built-in Spark functions.

Regex patterns match known secret formats. Other secrets are detected by entropy: a long run of one
character class is flagged if the Shannon entropy of any sliding window reaches the class's
threshold, unless the allow-list matches it as a word, an identifier or a placeholder.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import select_texts, sanitize_text
from reelwise.llm.expressions import Substring, let, prefix_scan, with_substrings


class SecretPattern(NamedTuple):
    """A regex whose ``group`` ends the match and captures a secret of at least ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An ASCII alphabet with its ``window`` size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_entropy=3.0),
    CharacterClass("entropy_alphanumeric", "0-9A-Za-z", window=20, min_entropy=3.7),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", window=24, min_entropy=4.0),
)

ALLOW_LIST = (
    # Words and numbers, alone or joined into an identifier or a path.
    r"^(?:(?:[A-Z]?+[a-z]++|[A-Z]*+)[0-9]*+(?:[+/_-]|$))++$",
    # Camel-case identifiers.
    r"^[+/_-]*+(?:[A-Z]{0,5}+[a-z]{2,}+[0-9]{0,4}+[+/_-]*+)++[A-Z]{0,5}+$",
    # UUIDs and package integrity hashes.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|sample|dummy|placeholder|changeme|x{6}|abcdefgh|01234567)",
)

MASK = "[SECRET]"
SPANS_TYPE = "array<struct<start: int, order: int, end: int>>"
ASCII_CODES = 128
WINDOWS_PER_CHUNK = 256
# Sums of n * log2(n) are stored as fixed-point integers to avoid floating-point drift.
FIXED_POINT_SCALE = 1 << 40


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret scanner. The allow-list suppresses only entropy-based findings.

    With ``whole_matches``, a pattern's span also covers the matched text before the secret, such
    as the variable name in an assignment.
    """

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` for each input row, including duplicates and null ids.

        Null and empty texts have no spans, and long texts are scanned in full. Other columns are
        ignored, and empty input produces no rows.
        """
        return select_texts(documents).select(
            "doc_id", self.spans(F.col("text")).alias("spans")
        )

    def redact(
        self, documents: DataFrame, mask: str = MASK, length_column: str | None = None
    ) -> DataFrame:
        """Replace each secret or overlapping group with ``mask``, preserving all rows and columns.

        Rows with no secrets or null text are unchanged. In redacted rows, ``length_column`` is
        updated to the new character count, if that column exists.
        """

        def mask_secrets(text: Column) -> Column:
            return let(
                self.spans(text),
                lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
            )

        row, masked_text = F.col("row"), F.col("masked")
        redacted_row = row.withField("text", masked_text)
        if length_column in documents.columns:
            length = F.length(masked_text).cast(
                documents.schema[length_column].dataType
            )
            redacted_row = redacted_row.withField(length_column, length)
        # A generator stops the optimizer from repeating the scan for every column that needs it.
        masked_expr = F.explode(F.array(let(sanitize_text(), mask_secrets))).alias(
            "masked"
        )
        return (
            documents.select(F.struct("*").alias("row"), masked_expr)
            .select(
                F.when(masked_text.isNull(), row).otherwise(redacted_row).alias("row")
            )
            .select("row.*")
        )

    def spans(self, text: Column) -> Column:
        """Return secret spans ``(kind, start, end)`` as 0-based code point offsets, end exclusive.

        Spans are sorted by start, then by rule order. A secret may be reported by both pattern
        and entropy detection.
        """
        kinds = F.lit([rule.kind for rule in (*self.patterns, *self.classes)])

        def label_span(span: Column) -> Column:
            bounds = span["start"].alias("start"), span["end"].alias("end")
            return F.struct(kinds[span["order"]].alias("kind"), *bounds)

        span_arrays = [
            _pattern_spans(text, rule, rule_index, self.whole_matches)
            for rule_index, rule in enumerate(self.patterns)
        ]
        if self.classes:
            span_arrays.append(
                let(F.sort_array(self._entropy_spans(text)), _drop_covered_spans)
            )
        return F.transform(F.sort_array(F.concat(*span_arrays)), label_span)

    def _entropy_spans(self, text: Column) -> Column:
        class_union = "".join(f"[{rule.alphabet}]" for rule in self.classes)
        min_window = min(rule.window for rule in self.classes)
        allow_regex = "|".join(f"(?:{entry})" for entry in self.allow_list) or "(?!)"

        def scan_candidate(candidate: Column, end: Column) -> Column:
            def scan_all_classes(start: Column) -> Column:
                rules = enumerate(self.classes, len(self.patterns))
                return F.concat(
                    *[
                        _high_entropy_spans(candidate, start, rule, i)
                        for i, rule in rules
                    ]
                )

            return F.when(
                ~candidate.rlike(allow_regex),
                let(end - F.length(candidate), scan_all_classes),
            )

        return _flat_map_matches(
            text, f"[{class_union}]{{{min_window},}}", 0, scan_candidate
        )


def has_high_entropy(run: Column, rule: CharacterClass) -> Column:
    """Check whether any window in a run of the class's characters meets its entropy threshold.

    The run is split into overlapping chunks so that every window fits in one. Evaluation stops at
    the first high-entropy chunk and skips chunks with too few distinct characters to qualify.
    Encoded files and padding therefore cost little more to scan than to read.
    """
    max_chunk_length = WINDOWS_PER_CHUNK + rule.window - 1
    chunk_regex = (
        f"(?s)(?=(.{{{rule.window},{max_chunk_length}}})).{{1,{WINDOWS_PER_CHUNK}}}"
    )

    def has_high_entropy_window(chunk: Column) -> Column:
        has_enough_distinct = F.size(F.array_distinct(F.split(chunk, ""))) >= int(
            2**rule.min_entropy
        )
        return has_enough_distinct & (
            max_window_entropy(chunk, rule.window) >= rule.min_entropy
        )

    return F.exists(
        F.regexp_extract_all(run, F.lit(chunk_regex), 1), has_high_entropy_window
    )


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string at least ``window`` long.

    Entropy in bits per character is ``log2(window) - S / window``, where ``S`` sums ``n * log2(n)``
    over the character counts. Each step changes two counts and updates ``S`` incrementally. Counts
    are encoded as the characters of a string, so ``overlay`` can update one without a loop.
    """
    if not 1 < window < ASCII_CODES:
        raise ValueError(f"a window has 2 to {ASCII_CODES - 1} characters")

    def scaled_n_log_n(count: Column) -> Column:
        return (count * F.log2(F.greatest(count, F.lit(1))) * FIXED_POINT_SCALE).cast(
            "bigint"
        )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        return let(
            F.ascii(F.substr(state["counts"], code, F.lit(1))),
            lambda count: make_state(
                F.overlay(state["counts"], F.char(count + delta), code),
                state["total"] + scaled_n_log_n(count + delta) - scaled_n_log_n(count),
                (
                    F.least(state["lowest"], state["total"])
                    if delta < 0
                    else state["lowest"]
                ),
            ),
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            after_eviction = F.when(
                pos >= window, update_count(acc, codes[pos - window], -1)
            )
            return let(
                after_eviction.otherwise(acc),
                lambda state: update_count(state, codes[pos], 1),
            )

        zero_counts = F.repeat(F.char(F.lit(0)), ASCII_CODES)
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        positions = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(
            positions,
            initial_state,
            slide_window,
            lambda acc: F.least(acc["lowest"], acc["total"]),
        )

    characters = F.regexp_extract_all(candidate, F.lit("(?s)."), 0)
    min_total = let(
        F.transform(characters, lambda character: F.ascii(character) + 1),
        find_min_total,
    )
    return math.log2(window) - min_total / (FIXED_POINT_SCALE * window)


def _pattern_spans(
    text: Column, rule: SecretPattern, rule_index: int, whole_matches: bool
) -> Column:
    group = 0 if whole_matches else rule.group

    def to_span(match: Column, end: Column) -> Column:
        return _span(match, end, rule_index)

    def keep_if_long_enough(span: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    def filter_by_length(spans: Column) -> Column:
        secrets = F.regexp_extract_all(text, F.lit(rule.regex), rule.group)
        valid_spans = F.array_compact(F.zip_with(spans, secrets, keep_if_long_enough))
        return F.when(F.size(spans) > 0, valid_spans).otherwise(spans)

    return let(_flat_map_matches(text, rule.regex, group, to_span), filter_by_length)


def _high_entropy_spans(
    candidate: Column, start: Column, rule: CharacterClass, rule_index: int
) -> Column:
    def to_span(run: Column, end: Column) -> Column:
        return F.when(has_high_entropy(run, rule), _span(run, start + end, rule_index))

    return _flat_map_matches(
        candidate, f"[{rule.alphabet}]{{{rule.window},}}", 0, to_span
    )


def _span(secret: Column, end: Column, rule_index: int) -> Column:
    return F.array(F.struct(end - F.length(secret), F.lit(rule_index), end)).cast(
        SPANS_TYPE
    )


def _flat_map_matches(
    text: Column, regex: str, group: int, to_spans: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_spans(group text, match end)`` to each match and flatten the non-null results.

    Spark does not expose match offsets, so they are a cumulative sum of match and gap lengths.
    """
    segment_lengths = let(
        F.regexp_extract_all(text, F.lit(regex), 0),
        lambda matches: F.zip_with(
            F.slice(F.split(text, regex), 1, F.size(matches)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        ),
    )
    end_offsets = prefix_scan(segment_lengths, lambda acc, length: acc + length)
    spans_per_match = F.zip_with(
        F.regexp_extract_all(text, F.lit(regex), group), end_offsets, to_spans
    )
    spans = F.flatten(F.array_compact(spans_per_match))
    return F.when(text.rlike(regex), spans).otherwise(F.array().cast(SPANS_TYPE))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end of the spans preceding each sorted span, then the overall maximum."""
    return F.array_prepend(
        prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end)), 0
    )


def _drop_covered_spans(spans: Column) -> Column:
    def keep_if_uncovered(span: Column, prev_max_end: Column) -> Column:
        return F.when(span["end"] > prev_max_end, span)

    return F.array_compact(
        F.zip_with(spans, _running_max_end(spans), keep_if_uncovered)
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def join_segments(substring: Substring) -> Column:
        def build_segment(start: Column, prev_max_end: Column) -> Column:
            masked = F.concat(substring(prev_max_end, start), F.lit(mask))
            return F.when(start.isNull(), F.substr(text, prev_max_end + 1)).when(
                start >= prev_max_end, masked
            )

        return F.array_join(
            F.zip_with(spans["start"], _running_max_end(spans), build_segment), ""
        )

    return with_substrings(text, join_segments)
