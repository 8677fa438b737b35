"""Dictionary-encoded words for text batches, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelhouse.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_NOT_ALPHANUMERIC = r"[^\pL\pN]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED_WORDS = 1_000_000


class EncodedWords(NamedTuple):
    """A batch of tokenized, dictionary-encoded texts.

    Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on ASCII whitespace."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts into lowercase alphanumeric words."""
        words = cls.between_spaces(texts)
        lowercased = pc.utf8_lower(words.distinct)
        return words.respelled(
            pc.replace_substring_regex(lowercased, _NOT_ALPHANUMERIC, " ")
        )

    def respelled(self, replacements: pa.Array) -> EncodedWords:
        """Replace each distinct word with the zero or more words in its replacement string."""
        tokenized = self.between_spaces(replacements)
        code_lists = pa.LargeListArray.from_arrays(
            tokenized.offsets, tokenized.codes
        ).take(self.codes)
        offsets = code_lists.offsets.to_numpy()[self.offsets]
        return type(self)(tokenized.distinct, code_lists.flatten().to_numpy(), offsets)

    def gram_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``width``-word n-grams in order, and the per-text offsets.

        A text with at least one but fewer than ``width`` words yields one n-gram of all its words.
        """
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        lengths = np.diff(self.offsets)
        padded = np.insert(
            word_hashes[self.codes], np.repeat(self.offsets[1:], width - 1), 0
        )
        ngram_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for position in range(width):
            ngram_hashes ^= padded[position : position + len(ngram_hashes)]
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
        offsets = lengths_to_offsets(
            np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        )
        index_shifts = (lengths_to_offsets(lengths + width - 1) - offsets)[
            offsets_to_parent_indices(offsets)
        ]
        return (
            ngram_hashes[np.arange(offsets[-1]) + index_shifts].view(np.int64),
            offsets,
        )

    @classmethod
    def _of_lists(cls, word_lists: pa.Array) -> EncodedWords:
        words = word_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        if not is_non_empty.all():
            words = words.filter(is_non_empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordCache:
    """Memoize a vectorized function per word, resetting the cache when it exceeds its size limit."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        self._function = function
        self._words: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._words is None or len(self._words) > _REMEMBERED_WORDS:
            self._words, self._results = distinct_words, self._function(distinct_words)
            return self._results
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays(
            [self._results, self._function(uncached_words)]
        )
        return self._results.take(indices)
