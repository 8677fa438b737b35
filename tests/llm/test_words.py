from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm import batches, words
from reelhouse.llm.batches import (
    to_batch_function,
    sanitize_text,
    with_computed_columns,
)
from reelhouse.llm.words import WordCache, EncodedWords
from tests.llm.support import create_df
from tests.support import assert_rows, get_physical_plan

TEXTS = st.lists(st.text("ab É_1,\t\n\x0b\xa0", max_size=20), min_size=1, max_size=6)


def to_word_lists(encoded: EncodedWords) -> list[list[str]]:
    tokens = encoded.distinct.take(encoded.codes).to_pylist()
    return [tokens[start:stop] for start, stop in pairwise(encoded.offsets)]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    column = pa.array(["ahead of the slice", *texts])[1:]
    assert to_word_lists(EncodedWords.between_spaces(column)) == [
        re.findall("[^ \t-\r]+", t) for t in texts
    ]
    assert to_word_lists(EncodedWords.alphanumeric(column)) == [
        re.findall(r"[^\W_]+", t.lower()) for t in texts
    ]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    encoded = EncodedWords.between_spaces(pa.array(texts))
    ngrams = [
        [
            tuple(tokens[i : i + ngram_size])
            for i in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
        ]
        for tokens in to_word_lists(encoded)
    ]
    hashes, offsets = encoded.gram_hashes(ngram_size)
    assert [stop - start for start, stop in pairwise(offsets)] == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_WORDS", 3)
    cache_misses = []
    cache = WordCache(
        lambda tokens: cache_misses.extend(tokens.to_pylist()) or pc.ascii_upper(tokens)
    )
    for batch in (["a", "b"], ["c", "a"], ["b"], ["d", "b"], ["a"]):
        assert cache(pa.array(batch)).to_pylist() == [word.upper() for word in batch]
    assert cache_misses == ["a", "b", "c", "d", "a"]


def test_slices_cover_all_values_without_splitting_any(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    values = pa.array(["x" * 4, None, "x" * 35, "", "x" * 4, "x" * 9])
    chunks = [
        values[row_slice].to_pylist() for row_slice in batches.iter_slices(values)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == values.to_pylist()


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    df = create_df(spark, "raw binary", [(b"a\xffb",), (None,)]).selectExpr(
        "string(raw) AS text"
    )
    result_df = with_computed_columns(
        df, sanitize_text("text"), "text string", lambda: lambda texts: [texts]
    )
    assert_rows(result_df, [("a�b",), ("",)])


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    df = create_df(spark, "text string, computed int", [("abc", 1), ("a", 2)])
    count_chars = to_batch_function(lambda text: (len(text),))
    filtered_df = with_computed_columns(
        df, F.col("text"), "chars long", lambda: count_chars
    ).filter("chars > 1")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(filtered_df, [("abc", 1, 3)])
