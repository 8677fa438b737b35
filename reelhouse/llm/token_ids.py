"""Batch-encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelhouse.llm.batches import to_list_array
from reelhouse.llm.words import WordCache, EncodedWords

_ID_LISTS = pa.list_(pa.uint32())
_TEXTS_PER_CALL = 64
_WORDS_PER_CHUNK = 256

# Latin and Cyrillic letters that do not combine with what follows in any Unicode version or
# normalization form. Dotted capital I is excluded: its lowercase form ends in a combining mark.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏА-я]+$"
_TRAILING_PUNCTUATION = ".,;:!?"

# Synthetic text used to check that per-word and whole-text encoding produce the same ids.
_PROBE_TEXT = " Two WORDS,  then\tmore!?\r\n\nIt's 42.5% (Été); can't_go... A b\x0b\x0cStraße: end. "


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes a word the
    same way in any context. For these tokenizers, each distinct word is encoded only once, which
    is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = np.array(
            [token_id for token, token_id in vocabulary if token.endswith(suffix)]
        )
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(suffix) and self._encode_by_word(
            probe
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_arrays)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = EncodedWords.between_spaces(texts)
        words = words.respelled(_normalize_words(words.distinct))
        ids = self._memo(words.distinct).take(words.codes)
        return to_list_array(ids.offsets.to_numpy()[words.offsets], ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        id_arrays = [
            self._encode_whole(words.filter(~is_plain)),
            self._encode_plain(words.filter(is_plain)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined chunks, then split the ids on end-of-word tokens."""
        word_strings = words.to_numpy(zero_copy_only=False)
        chunk_starts = range(0, len(word_strings), _WORDS_PER_CHUNK)
        texts = [
            " ".join(word_strings[start : start + _WORDS_PER_CHUNK])
            for start in chunk_starts
        ]
        ids = self._encode_whole(pa.array(texts, pa.string())).flatten().to_numpy()
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(words):
            return self._encode_whole(words)
        return to_list_array(np.concatenate([[0], end_offsets]), ids)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and separate their trailing punctuation to reduce cardinality."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), f"[{_TRAILING_PUNCTUATION}]+$", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN), normalized, words
    )
