"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Passages containing legal keywords are matched to templates by cosine similarity of sparse TF-IDF
vectors. Terms used by fewer licenses get higher weights, so names and versions dominate the score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.corpus import select_texts
from reelwise.llm.license_templates import TEMPLATES, LicenseTemplate
from reelwise.operators.skew import salted_join
from reelwise.runtime import (
    broadcast_if_small,
    prepare_lookup_table,
    materialize,
    create_small_dataframe,
)

MIN_SIMILARITY = 0.75
# An excerpt of one license can resemble another, so additional licenses need a near-exact match.
MIN_ADDITIONAL_LICENSE_SIMILARITY = 0.95
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*+(?:\.\d+)*+)?"
    r"(?:\.(?:txt|md|rst|lesser|lib))?$"
)
GRANT_PATTERN = (
    "licen[cs]|permission|public domain|redistribut|(?:released|distributed) under|cc0"
)
LEGAL_TEXT_PATTERN = f"(?i){GRANT_PATTERN}|copyright|rights reserved"
GRANT_LINE_TO_END_PATTERN = rf"(?ims)^[^\n]*?(?:{GRANT_PATTERN}).*"
TERM_PATTERN = r"\d++(?:\.\d++)*+|[\p{L}\d]++"
COMMENT_PATTERN = (
    r"(?ms)(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++|/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)"
)
PARAGRAPH_BREAK = r"\n[^\p{L}\d\n]*+\n"
SENTENCE_BREAK = r"\n|(?<=[.!?])[ \t]++(?=\p{Lu})"
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_OPERATOR = r"(?i)\s(?:OR|AND)\s"
SPDX_QUALIFIER = r"(?i)-only\b|-or-later\b|\sWITH\s.*"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``(doc_id, path, license, similarity, origin, declared_in, other_licenses)`` per file.

    ``origin`` is ``notice`` or ``license_file`` if the license comes from the file's own text,
    ``inherited`` if it comes from the nearest license file (``declared_in``) up the directory tree,
    and otherwise ``none`` with a null license. An unmatched license file and the files that inherit
    from it get ``NOASSERTION``. The highest-similarity match is selected per file and per
    directory, with ties broken by license, then path, in ascending order. ``other_licenses`` is a
    sorted array of additional licenses from the declaring text, such as the rest of an SPDX
    expression, and from sibling license files.

    Each input row produces one output row, including duplicates and rows with a null id. The full
    text is searched for notices; null or empty text has none. A file with a null path inherits no
    license. Extra columns are ignored, and empty input returns no rows.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned = materialize(
        select_texts(files, F.col("path").cast("string")).select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _extract_passages(F.col("text"), is_license_file).alias("passages"),
        )
    )
    passages = scanned.select("file", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.unhex(F.md5("text")))
    matches = match_templates(passages.select("passage", "text").distinct(), templates)
    accepted_matches = matches.filter(F.col("similarity") >= min_similarity)
    file_matches = _aggregate_file_licenses(passages.drop("text"), accepted_matches)
    default_license = F.when(is_license_file, UNKNOWN_LICENSE)
    classified = materialize(
        scanned.join(prepare_lookup_table(file_matches), "file", "left").select(
            "file",
            "doc_id",
            "path",
            F.coalesce("best.fallback", F.lit(True)).alias("fallback"),
            F.coalesce("best.license", default_license).alias("license"),
            "best.similarity",
            F.coalesce("licenses", F.array(default_license)).alias("licenses"),
            _directory_parts(F.col("path")).alias("directory"),
        )
    )
    all_licenses = F.array_distinct(F.flatten(F.collect_set("licenses")))
    best_match = _best("path").withField("licenses", all_licenses)
    declarations = (
        classified.filter(is_license_file)
        .groupBy("directory")
        .agg(best_match.alias("best"))
    )
    resolved = salted_join(
        classified,
        _resolve_directory_licenses(classified, declarations),
        ["directory"],
        "left",
    )

    has_own_license = F.col("license").isNotNull()
    origin = F.when(is_license_file, "license_file").when(has_own_license, "notice")
    origin = origin.when(F.col("best").isNotNull(), "inherited").otherwise("none")

    def resolve_field(name: str) -> Column:
        return F.when(has_own_license, F.col(name)).otherwise(F.col("best")[name])

    declared_licenses = F.when(origin == "notice", F.col("licenses")).otherwise(
        F.col("best.licenses")
    )
    other_licenses = F.sort_array(
        F.array_remove(declared_licenses, resolve_field("license"))
    )
    return resolved.select(
        "doc_id",
        "path",
        resolve_field("license").alias("license"),
        resolve_field("similarity").alias("similarity"),
        origin.alias("origin"),
        resolve_field("path").alias("declared_in"),
        F.coalesce(other_licenses, F.array()).alias("other_licenses"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Score distinct ``(passage, text)`` rows against the templates by TF-IDF cosine similarity.

    Returns ``(passage, license, fallback, similarity)`` for each passage-template pair that shares
    a term. The term weight is ``(1 + ln(count)) * ln(1 + licenses / licenses using the term)``.
    Terms that appear in no license are given a document frequency of 1.
    """
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    schema = "template int, license string, text string, fallback boolean"
    templates_df = create_small_dataframe(passages.sparkSession, rows, schema)
    max_terms = sum(len(template.text) for template in templates)
    num_licenses = len({template.license for template in templates})
    template_terms = _term_counts(templates_df, "template")
    doc_freqs = template_terms.join(templates_df, "template").groupBy("term")
    doc_freqs = broadcast_if_small(
        doc_freqs.agg(F.count_distinct("license").alias("users")), max_terms
    )

    def compute_normalized_tfidf(counts: DataFrame, key: str) -> DataFrame:
        weight = (1 + F.log("count")) * F.log1p(
            num_licenses / F.coalesce("users", F.lit(1))
        )
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
        return counts.join(doc_freqs, "term", "left").select(
            key, "term", (weight / norm).alias("x")
        )

    template_vectors = materialize(
        compute_normalized_tfidf(template_terms, "template")
    ).withColumnRenamed("x", "y")
    return (
        compute_normalized_tfidf(
            _term_counts(passages.repartition("passage"), "passage"), "passage"
        )
        .join(broadcast_if_small(template_vectors, max_terms), "term")
        .groupBy("passage", "template")
        .agg(F.round(F.sum(F.col("x") * F.col("y")), 6).alias("similarity"))
        .join(broadcast_if_small(templates_df.drop("text"), len(rows)), "template")
        .select("passage", "license", "fallback", "similarity")
    )


def _aggregate_file_licenses(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each file's best match and all its declared licenses as ``(file, best, licenses)``."""
    best_matches = matches.groupBy("passage").agg(_best()).select("passage", "best.*")
    is_declared = (F.col("similarity") >= MIN_ADDITIONAL_LICENSE_SIMILARITY) & ~F.col(
        "fallback"
    )
    return (
        salted_join(passages, best_matches, ["passage"])
        .groupBy("file")
        .agg(
            _best(),
            F.collect_set(F.when(is_declared, F.col("license"))).alias("licenses"),
        )
        .withColumn(
            "licenses", F.sort_array(F.array_union("licenses", F.array("best.license")))
        )
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract comments, paragraphs, sentences and whole license files that contain legal keywords.

    Longer passages also get a variant without the titles and author names preceding the grant.
    """
    blocks = F.concat(
        F.array(F.when(is_license_file, text)),
        F.regexp_extract_all(text, F.lit(COMMENT_PATTERN), 0),
        F.split(text, PARAGRAPH_BREAK),
    )
    grant_pattern = F.lit(GRANT_LINE_TO_END_PATTERN)
    variants = F.transform(
        blocks, lambda block: F.array(block, F.regexp_substr(block, grant_pattern))
    )
    candidates = F.concat(
        F.flatten(variants),
        F.split(text, SENTENCE_BREAK),
        _split_spdx_expressions(text),
    )
    legal_passages = F.array_distinct(
        F.filter(candidates, lambda passage: passage.rlike(LEGAL_TEXT_PATTERN))
    )
    return F.when(text.rlike(LEGAL_TEXT_PATTERN), legal_passages)


def _split_spdx_expressions(text: Column) -> Column:
    """Split SPDX expressions such as ``MIT OR Apache-2.0`` into one tag per license."""
    expressions = F.regexp_extract_all(text, F.lit(f"{SPDX_TAG}(.*)"), 1)
    return F.transform(
        F.flatten(
            F.transform(
                expressions, lambda expression: F.split(expression, SPDX_OPERATOR)
            )
        ),
        lambda spdx_id: F.concat(
            F.lit(SPDX_TAG), F.regexp_replace(spdx_id, SPDX_QUALIFIER, "")
        ),
    )


def _term_counts(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, term, count)`` after normalizing spellings such as licence, GPLv3 and 3.0."""
    normalized = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(
        normalized, r"(?:\b|(?<=gpl))v(?=\d)|(?<=\d)\.0\b", " "
    )
    terms = F.explode(F.regexp_extract_all(normalized, F.lit(TERM_PATTERN), 0))
    return texts.select(key, terms.alias("term")).groupBy(key, "term").count()


def _best(*tiebreakers: str) -> Column:
    distance = (1 - F.coalesce("similarity", F.lit(0.0))).alias("distance")
    return F.min(
        F.struct("fallback", distance, "license", *tiebreakers, "similarity")
    ).alias("best")


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a path, or an empty array for a top-level file."""
    parts = F.split(F.regexp_replace(path, "(?:^|/)[^/]*+\\z", ""), "/")
    return F.filter(parts, lambda part: ~part.isin("", "."))


def _resolve_directory_licenses(files: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return ``(directory, best)`` using each directory's declaration or its nearest ancestor's."""
    depth = F.explode(F.sequence(F.lit(0), F.size("below")))
    directories = materialize(
        files.select(F.col("directory").alias("below")).dropna().distinct()
    )
    ancestors = directories.withColumn("depth", depth).withColumn(
        "directory", F.slice("below", 1, F.col("depth"))
    )
    return (
        salted_join(ancestors, declarations, ["directory"])
        .groupBy(F.col("below").alias("directory"))
        .agg(F.max_by("best", "depth").alias("best"))
    )
