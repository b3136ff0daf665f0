"""Vectorized helpers to split a partition's texts into size-bounded blocks and tokenize them."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwise.kernels.arrays import flat, find_runs

BLOCK_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a lookup table from each byte to its 1-based class id, or 0 if it has no class."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
PUNCTUATION = string.punctuation.encode()
NON_ASCII = bytes(range(0x80, 0x100))
WORD_CLASSES = build_byte_class_table(ALPHANUMERIC + NON_ASCII)
WORD_AND_PUNCTUATION_CLASSES = build_byte_class_table(
    ALPHANUMERIC + NON_ASCII, PUNCTUATION
)


class EncodedWords(NamedTuple):
    """The concatenated words of several texts, dictionary-encoded as ``codes`` into ``terms``."""

    terms: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def map_text_batches(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's Arrow batch size to ``BLOCK_BYTES`` if unset.

    Spark's default suits numeric data; executors hold several off-heap copies of each batch.
    """
    if texts.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        texts.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)
    return texts.mapInArrow(func, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose total text size exceeds ``block_bytes`` by at most one text."""
    for batch in batches:
        sizes = flat(pc.binary_length(batch[column]))
        for start, length in zip(*find_runs((np.cumsum(sizes) - sizes) // block_bytes)):
            yield batch.slice(start, length)
    # The Python worker outlives its task and would otherwise retain Arrow's freed memory while idle.
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = texts.buffers()[2] or pa.py_buffer(b"")
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Return the class id of each byte."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def split_at_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return the string or binary values between consecutive byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, class_table: bytes = WORD_CLASSES) -> EncodedWords:
    """Tokenize texts into maximal runs of same-class bytes, treating class 0 as a delimiter."""
    data, offsets = utf8_bytes(texts)
    class_ids = classify_bytes(data, class_table)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = class_ids[boundaries[:-1]] != 0
    words = (
        split_at_offsets(data, boundaries, pa.string())
        .filter(is_word)
        .dictionary_encode()
    )
    word_counts = np.diff(np.searchsorted(boundaries[:-1][is_word], offsets))
    return EncodedWords(words.dictionary, flat(words.indices), word_counts)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` with the given lengths. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    sums[lengths > 0] = np.add.reduceat(values, starts, dtype=sums.dtype)
    return sums
