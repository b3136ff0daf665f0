"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.corpus import sanitize_text, exclude_documents
from reelwise.llm.expressions import let
from reelwise.llm.positional_index import PositionalIndex, tokenize_for_index
from reelwise.operators.skew import salted_join
from reelwise.runtime import materialize

WINDOW_WORDS = 10
MAX_GAPS = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gaps: int = MAX_GAPS,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, items, near_items)`` for each input row.

    A window is an n-gram of ``window_words`` words from a benchmark row ``(item_id, text)``, or the
    whole item if it is shorter. ``n_hit`` counts the document words covered by exact window
    matches, ``spans`` holds their ``(start, end)`` ranges, and ``items`` the matched item ids as
    sorted strings. ``near_items`` lists items that match only with up to ``max_gaps`` inserted words.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents and
    those with a null id are evaluated independently. Duplicate items count once; items with a null
    id produce hits but are not listed. Other columns are ignored. An empty corpus yields no rows,
    and an empty benchmark yields no hits.
    """
    index, matches, phrase_items = _search_benchmark_windows(
        documents, benchmark, window_words, max_gaps
    )
    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    empty_items = F.array().cast("array<string>")
    return (
        index.documents()
        .join(_merge_hit_spans(matches.filter(F.col("gaps") == 0)), "doc", "left")
        .join(_collect_matched_items(matches, phrase_items), "doc", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("bigint"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", empty_spans).alias("spans"),
            F.coalesce("items", empty_items).alias("items"),
            F.coalesce("near_items", empty_items).alias("near_items"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gaps: int = 0,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` matches a window, preserving all columns.

    Only exact matches count unless ``max_gaps`` is positive. Null and empty texts are kept, as are
    all duplicates of a clean row.
    """
    index, matches, _ = _search_benchmark_windows(
        documents, benchmark, window_words, max_gaps
    )
    contaminated = index.documents().join(matches.select("doc").distinct(), "doc")
    return exclude_documents(documents, contaminated)


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return an ``(item_id, words)`` row for each sliding window of each benchmark item."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = let(
        tokenize_for_index(sanitize_text()),
        lambda words: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
            ),
            lambda start: F.transform(
                F.sequence(start, F.least(start + window_words - 1, F.size(words))),
                lambda position: F.get(words, position - 1),
            ),
        ),
    )
    items = benchmark.filter(F.size(tokenize_for_index(sanitize_text())) > 0)
    return items.select(
        F.col("item_id").cast("string"), F.explode(windows).alias("words")
    )


def _search_benchmark_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int, max_gaps: int
) -> tuple[PositionalIndex, DataFrame, DataFrame]:
    """Return the index, its matches for all distinct windows, and a ``(phrase, item_id)`` mapping."""
    windows = benchmark_windows(benchmark, window_words)
    phrases = materialize(
        windows.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    index = PositionalIndex.build(
        documents, terms=phrases.select(F.explode("words").alias("term"))
    )
    matches = materialize(index.search(phrases, max_gaps))
    return index, matches, windows.join(phrases, "words").drop("words")


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and return ``(doc, n_hit, spans)``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    return (
        matches.withColumn("opening", F.when(is_span_start, F.col("start")))
        .select("doc", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Collect each document's exact and near-match item ids as ``(doc, items, near_items)``."""
    best_matches = matches.groupBy("doc", "phrase").agg(F.min("gaps").alias("gaps"))
    exact_items = F.collect_set(F.when(F.col("gaps") == 0, F.col("item_id")))
    return (
        salted_join(best_matches, phrase_items, ["phrase"])
        .groupBy("doc")
        .agg(
            F.sort_array(exact_items).alias("items"),
            F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
                "near_items"
            ),
        )
    )
