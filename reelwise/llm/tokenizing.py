"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.kernels.arrays import flat, list_lengths, flatten_lists, to_list_array
from reelwise.llm.blocks import (
    ALPHANUMERIC,
    NON_ASCII,
    PUNCTUATION,
    build_byte_class_table,
    classify_bytes,
    map_text_batches,
    split_at_offsets,
    sum_runs,
    iter_text_blocks,
    utf8_bytes,
)
from reelwise.llm.corpus import select_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 48 << 20
CHUNKS_PER_CALL = 256
TOKEN_LIST_TYPE = pa.list_(pa.uint32())

# UTF-8 lead bytes of the non-ASCII Unicode whitespace characters.
WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
LETTER, MARK, OTHER_VISIBLE, BLANK = range(1, 5)
CHUNK_CLASSES = build_byte_class_table(
    ALPHANUMERIC,
    PUNCTUATION,
    NON_ASCII.translate(None, WHITE_SPACE_LEAD_BYTES),
    b" \r\n",
)


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def map_token_ids(
    documents: DataFrame,
    tokenizer_file: str | None,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize each block of documents and apply ``build_batch(doc_ids, ids, ids_per_document)``.

    The vocabulary file is read on the driver and broadcast, so executors need no local copy.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = is_plain_byte_level_bpe(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for block in iter_text_blocks(batches):
            encoder = encoder or Encoder(broadcast_json.value, by_word)
            yield build_batch(block["doc_id"], *encoder.encode(block["text"]))

    return map_text_batches(select_texts(documents), encode_batches, schema)


def is_plain_byte_level_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes words independently."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With ``by_word``, texts are split into chunks at guaranteed token boundaries. Each distinct
    chunk is encoded once and cached, which avoids most of the work. Only texts that contain a
    special token are passed to the tokenizer unsplit.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.by_word = by_word
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.speller = Tokenizer(self.tokenizer.model)
        self.speller.pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.speller.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self.by_word:
            ids = _encode(self.tokenizer, texts)
            return flatten_lists(ids), list_lengths(ids)
        data, offsets = utf8_bytes(texts)
        special_tokens = [token for token in self.added if token.encode() in data]
        if not special_tokens:
            return self._encode_chunks(data, offsets)
        has_special = np.any(
            [flat(pc.match_substring(texts, token)) for token in special_tokens], axis=0
        )
        ids, lengths = self._encode_chunks(*utf8_bytes(texts.filter(~has_special)))
        parts = [
            to_list_array(lengths, ids),
            _encode(self.tokenizer, texts.filter(has_special)),
        ]
        ids = pa.concat_arrays(parts).take(has_special.argsort(kind="stable").argsort())
        return flatten_lists(ids), list_lengths(ids)

    def _encode_chunks(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _word_boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = split_at_offsets(data, boundaries, pa.string()).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return flatten_lists(ids), sum_runs(
            list_lengths(ids), np.diff(boundaries.searchsorted(offsets))
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self.chunks.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = flat(pc.index_in(chunks, self.chunks).fill_null(-1)).copy()
        if len(uncached := chunks.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(
                len(uncached)
            )
            self.chunks = pa.concat_arrays([self.chunks, uncached])
            self.ids = pa.concat_arrays([self.ids, self._spell(uncached)])
        return self.ids.take(cache_indices)

    def _spell(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, batching adjacent ones into one call when their tokens cannot merge."""
        data, offsets = utf8_bytes(chunks)
        is_batch_start = np.ones(len(offsets), bool)
        is_batch_start[1:-1] = ~_word_boundaries(data, offsets)[offsets[1:-1] - 1]
        is_batch_start[::CHUNKS_PER_CALL] = True
        ids = flatten_lists(
            _encode(
                self.speller,
                split_at_offsets(data, offsets[is_batch_start], pa.string()),
            )
        )
        token_ends = np.cumsum(self.token_bytes[ids])
        return to_list_array(np.diff(token_ends.searchsorted(offsets, "right")), ids)

    def _forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.string()), pa.array([], TOKEN_LIST_TYPE)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([t.as_py()], add_special_tokens=False)
        for t in texts
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for (encoding,) in encodings],
        TOKEN_LIST_TYPE,
    )


def _word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the gaps between adjacent bytes where byte-level BPE always splits.

    The last byte of a whitespace run is split from the rest only if the same text continues
    after it.
    """
    byte_classes = classify_bytes(data, CHUNK_CLASSES)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    continues_text = np.append(
        (byte_classes >= LETTER) & (byte_classes <= OTHER_VISIBLE), False
    )
    continues_text[offsets] = False
    at_whitespace = (after == BLANK) & (
        (before == LETTER) | (before == MARK) | continues_text[2:]
    )
    return at_whitespace | (before == LETTER) & (after == MARK)
