"""Near-duplicate detection using SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within Hamming distance ``d`` if and only if flipping about ``d / 2`` bits of
each yields the same value. Each distinct fingerprint therefore emits all its variants within half
the distance, and a single shuffle on the variant co-locates all similar fingerprints.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelwise.llm.blocks import map_text_batches
from reelwise.llm.corpus import (
    select_distinct_documents,
    text_hash,
    select_texts,
    exclude_documents,
)
from reelwise.operators.grouping import label_components
from reelwise.operators.skew import salted_join
from reelwise.runtime import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each input row.

    Fingerprints at most ``max_distance`` bits apart are linked into connected components. Each is
    identified by its smallest ``doc_id``, or null if all its ids are null. Null and empty texts have
    fingerprint 0 and are linked normally; long texts are read in full; duplicate rows count as
    separate members. Other columns are ignored, and empty input produces no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with null ids ordered last and ties broken by the
    smaller text hash. Among rows with identical id and text, an arbitrary one is kept.
    """
    members = materialize(_assign_components(documents, shingle_words, max_distance))
    is_canonical = F.col("precedence") == F.col("leader")
    non_canonical_keys = members.filter(~is_canonical).select("doc_id", "text_hash")
    canonical_counts = (
        members.filter(is_canonical).groupBy("doc_id", "text_hash").count()
    )
    duplicate_keys = materialize(
        canonical_counts.filter(F.col("count") > 1).drop("count")
    )
    if duplicate_keys.isEmpty():
        return exclude_documents(documents, non_canonical_keys)
    unique_documents = exclude_documents(
        documents, non_canonical_keys.union(duplicate_keys)
    )
    return unique_documents.union(select_distinct_documents(documents, duplicate_keys))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few is one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting all fingerprints within ``max_distance``.

    The ``fingerprint`` column is deduplicated first, so a variant's group size is bounded by the
    number of variants per fingerprint: 65 for a distance up to 2, and 2,081 up to 4. Members link to
    the one nearest to the variant rather than pairwise, which yields the same connected components.
    """
    flip_mask = F.explode(
        F.from_json(
            F.lit(str(_hamming_masks((max_distance + 1) // 2))), "array<bigint>"
        )
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", flip_mask.alias("flips"))
        .select(
            F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("variant"), "flips"
        )
        .repartition("variant")
        .withColumn("b", F.col("variant").bitwiseXOR(F.col("flips")))
    )
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("flips"), "b")
    pairs = variants.select(F.first("b").over(variant_window).alias("a"), "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.filter(distance.between(1, max_distance)).distinct()


def _hamming_masks(radius: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``radius`` bits set."""
    bits = [1 << position for position in range(FINGERPRINT_BITS - 1)] + [
        -1 << (FINGERPRINT_BITS - 1)
    ]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance cannot be negative")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64()
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_texts(documents, text_hash().alias("text_hash"))
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    fingerprinted = materialize(map_text_batches(texts, add_fingerprints, schema))
    labels = label_components(link_similar_fingerprints(fingerprinted, max_distance))
    labels = labels.withColumnRenamed("node", "fingerprint")
    members = materialize(
        salted_join(fingerprinted, labels, ["fingerprint"], "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )
    precedence = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    components = members.groupBy("label").agg(
        F.min(precedence).alias("leader"), F.count("*").alias("component_size")
    )
    return salted_join(members, components, ["label"]).withColumn(
        "precedence", precedence
    )
