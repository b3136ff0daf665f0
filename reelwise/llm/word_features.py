"""Extract word and word-stem features from text.

A whole-word feature, suffixed with ``$``, has value 1 whenever the word is present, so additional
text cannot dilute it. A stem feature counts the distinct words with that prefix. Long texts contain
a few such words by chance, so the count is damped by the square root of the text's vocabulary size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import flat, find_runs
from reelwise.llm.blocks import split_words

STEM_LENGTHS = (3, 4, 5, 6, 7)
WORD_END = "$"
UNDAMPED_WORDS = 100
MAX_FEATURE_VALUE = 3
# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class FeatureMatches(NamedTuple):
    """The text index, feature index, distinct word count and feature value of each match."""

    texts: np.ndarray
    features: np.ndarray
    words: np.ndarray
    values: np.ndarray


class WordSets:
    """The distinct lowercased words of each text in a block."""

    def __init__(self, texts: pa.Array):
        words = split_words(
            pc.replace_substring_regex(pc.utf8_lower(texts), UNICODE_PUNCTUATION, " ")
        )
        self._texts, self._terms, _ = _count_pairs(words.owners, words.codes)
        self.sizes = np.bincount(self._texts, minlength=len(texts))
        lengths = flat(pc.utf8_length(words.terms))
        stems = [
            pc.if_else(
                lengths >= length, pc.utf8_slice_codeunits(words.terms, 0, length), None
            )
            for length in STEM_LENGTHS
        ]
        whole_words = pc.binary_join_element_wise(words.terms, WORD_END, "")
        self._features_of_terms = pa.concat_arrays([whole_words, *stems])

    def all_features(self) -> pa.Array:
        """Return the distinct features across all texts."""
        return self._features_of_terms.unique().drop_null()

    def find(self, features: pa.Array) -> FeatureMatches:
        """Return the matches of ``features`` in each text, ordered by text index."""
        term_feature_ids = flat(
            pc.index_in(self._features_of_terms, features).fill_null(-1)
        )
        term_feature_ids = np.stack(np.split(term_feature_ids, 1 + len(STEM_LENGTHS)))
        has_match = (term_feature_ids >= 0).any(axis=0)[self._terms]
        feature_ids = term_feature_ids[:, self._terms[has_match]]
        term_text_ids = np.broadcast_to(self._texts[has_match], feature_ids.shape)
        text_ids, feature_ids, word_counts = _count_pairs(
            term_text_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
        )
        damped = word_counts / np.sqrt(
            np.maximum(self.sizes[text_ids] / UNDAMPED_WORDS, 1)
        )
        is_word = flat(pc.ends_with(features, WORD_END))[feature_ids]
        return FeatureMatches(
            text_ids,
            feature_ids,
            word_counts,
            np.where(is_word, 1, damped.clip(max=MAX_FEATURE_VALUE)),
        )


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    packed = np.sort(first << 32 | second)
    starts, counts = find_runs(packed)
    return packed[starts] >> 32, packed[starts].astype(np.int32), counts
