"""Test that block-level word splitting and encoding match processing each text individually."""

import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.llm import tokenizing
from reelwise.llm.blocks import split_words, sum_runs, iter_text_blocks
from reelwise.llm.tokenizing import (
    Encoder,
    default_tokenizer_file,
    is_plain_byte_level_bpe,
)

TEXT_FRAGMENTS = [
    *"aZ9 .,'_-\n\r\t\x00\x1c\x85\xa0é漢😀“ 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "word",
    "42",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)
WHITESPACE_TEXTS = st.lists(st.text(" \n\ra.漢", max_size=5))
WHITESPACE_MERGING_TOKENIZER = "blank merging"


def get_tokenizer_json(name: str) -> str:
    if name != WHITESPACE_MERGING_TOKENIZER:
        return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    # Like the vocabularies of code models, this one merges spaces and line breaks into tokens.
    merges = [(first, second) for first in "ĠĊč" for second in "ĠĊč"]
    tokens = [*sorted(ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = get_tokenizer_json(name)
    return Encoder(
        tokenizer_json, is_plain_byte_level_bpe(tokenizer_json)
    ), Tokenizer.from_str(tokenizer_json)


def assert_encodings_match(name: str, texts: list[str]) -> None:
    encoder, reference_tokenizer = encoders(name)
    ids, lengths = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text) for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.terms.take(words.codes).to_pylist() == [
        w for matches in expected for w in matches
    ]


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_tokenizer(texts):
    assert encoders("byte_bpe_50k.json")[0].by_word
    assert_encodings_match("byte_bpe_50k.json", texts)


def test_special_token_encoding_matches_tokenizer():
    assert_encodings_match(
        "byte_bpe_50k.json", ["a <|endoftext|> b", "<|endof", "text|>"]
    )


@given(WHITESPACE_TEXTS)
@example(["  ", " ", "a"])
@example(["a\n\n", "a"])
@settings(deadline=None, max_examples=400)
def test_whitespace_does_not_merge_across_texts(texts):
    encoders.cache_clear()
    assert encoders(WHITESPACE_MERGING_TOKENIZER)[0].by_word
    assert_encodings_match(WHITESPACE_MERGING_TOKENIZER, texts)


def test_long_texts_are_tokenized_in_chunks(monkeypatch):
    input_lengths = []
    original_encode = tokenizing._encode

    def encode_spy(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
        input_lengths.extend(map(len, texts.to_pylist()))
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(tokenizing, "_encode", encode_spy)
    cjk_text = "\n".join(chr(0x4E00 + line) * 9 for line in range(3000))
    assert_encodings_match(
        "byte_bpe_50k.json", ["word " * 9000, "a<|endoftext|>", cjk_text, ""]
    )
    assert max(input_lengths) <= 10 * tokenizing.CHUNKS_PER_CALL


def test_non_byte_level_tokenizer_encodes_whole_texts():
    assert not encoders("word_bpe_49k.json")[0].by_word
    assert_encodings_match(
        "word_bpe_49k.json", ["Hello,  World's end", "", "ÉCOLE 12.5"]
    )


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 0)
    for start in (0, 300):
        assert_encodings_match(
            "byte_bpe_50k.json", [" ".join(f"w{n}" for n in range(start, 900))]
        )


def test_default_tokenizer_file_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        default_tokenizer_file()


def test_blocks_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * length for length in (0, 30, 500, 10, 0, 60, 60, 60, 1)]
    batch = pa.record_batch({"text": texts})
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks([batch, batch[:0]], 100)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(sum(map(len, block[:-1])) < 100 for block in blocks)


def test_empty_runs_sum_to_zero():
    assert sum_runs(np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
