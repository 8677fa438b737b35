from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm.packing import (
    bucket_sequences,
    tokenize_into_chunks,
    compute_chunk_lengths,
    write_buckets,
)
from reelhouse.llm.queries import TOKENIZER_FILE, packed_sequences
from reelhouse.llm.token_ids import TextEncoder
from tests.llm.support import create_df, records, read_sample_rows, stored
from tests.support import assert_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
FRAGMENTS = [*"aJÉéßİΣя.,!?'s19 \t\n\xa0̌ \x1c\x00字🙂", "<|endoftext|>", "the", "'ll"]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def plain_ids(text, name=TOKENIZER_FILE):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_distinct_words_matches_reference_tokenizer(name, texts):
    encoded = encoders(name)[0].encode(pa.array(texts))
    assert encoded.to_pylist() == [plain_ids(text, name) for text in texts]


def test_splitting_trailing_punctuation_preserves_token_ids():
    texts = [f"{chr(code_point)}. X{chr(code_point)}?!" for code_point in range(0x500)]
    encoded = encoders(TOKENIZER_FILE)[0].encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(plain_ids, texts))


def test_chunk_lengths_follow_binary_decomposition():
    assert compute_chunk_lengths(1, 4096) == [1]
    assert compute_chunk_lengths(4096, 4096) == [4096]
    assert compute_chunk_lengths(2 * 4096 + 1033, 4096) == [4096, 4096, 1024, 8, 1]


def test_chunking_edge_case_rows_preserves_all_tokens(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "a"),
        (4, "word. " * 30_000),
    ]
    documents_df = create_df(
        spark, f"{DOCUMENT_SCHEMA}, ids int, length int", [(*row, 0, 0) for row in rows]
    )
    expected = []
    for doc_id, text in rows:
        token_ids, start = [*plain_ids(text), 2], 0
        for length in compute_chunk_lengths(len(token_ids), 512):
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(token_ids),
                    pack_token_ids(token_ids[start : start + length]),
                )
            )
            start += length
    chunks_df = tokenize_into_chunks(
        documents_df, get_tokenizer_path(), 2, max_length=512
    )
    sequences = bucket_sequences(chunks_df).toArrow()
    assert_rows(sequences.select(chunks_df.columns), expected)
    assert sorted(sequences["sequence_id"].to_pylist()) == list(range(len(expected)))


def test_sequence_ids_and_batches_are_independent_of_input_partitioning(
    strained_spark, tmp_path
):
    rows = [(n, 0, 4 if n % 10 else 16, "clash") for n in range(500)]
    schema = "doc_id long, start long, length long, batch string"
    single_file_df, multi_file_df = (
        bucket_sequences(
            stored(strained_spark, schema, rows, num_files), batch_tokens=400
        )
        for num_files in (1, 4)
    )
    assert collect_sorted_rows(single_file_df) == collect_sorted_rows(multi_file_df)
    ordered_rows = sorted(records(single_file_df), key=lambda row: row["sequence_id"])
    assert [row["length"] for row in ordered_rows] == [16] * 50 + [4] * 450
    assert [row["doc_id"] for row in ordered_rows[:50]] != list(range(0, 500, 10))
    batch_sizes = Counter((row["length"], row["batch"]) for row in ordered_rows)
    assert list(batch_sizes.values()) == [25, 25, 100, 100, 100, 100, 50]

    write_buckets(single_file_df, str(tmp_path / "buckets"))
    assert (
        strained_spark.read.parquet(str(tmp_path / "buckets/length=16")).count() == 50
    )


def test_sequences_for_null_doc_ids_are_independent_of_row_order(spark, tmp_path):
    rows = [(None, letter) for letter in "abcdefghij"]
    results = []
    for name, ordered_rows in (("forward", rows), ("backward", rows[::-1])):
        documents_df = create_df(spark, DOCUMENT_SCHEMA, ordered_rows).coalesce(1)
        documents_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(
            collect_sorted_rows(packed_sequences(spark, str(tmp_path / name)))
        )
    assert len(results[0]) == len(rows) and results[0] == results[1]


def test_empty_input_returns_no_sequences(spark):
    assert_rows(
        bucket_sequences(
            tokenize_into_chunks(
                create_df(spark, DOCUMENT_SCHEMA), get_tokenizer_path(), 2
            )
        ),
        [],
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_chunks(
            create_df(spark, DOCUMENT_SCHEMA), get_tokenizer_path(), 2, max_length=1000
        )


def test_query_assigns_every_token_to_one_chunk_without_padding(spark, sample_dir):
    chunks = records(packed_sequences(spark, sample_dir))
    chunks_by_doc_id = defaultdict(list)
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        chunks_by_doc_id[chunk["doc_id"]].append(chunk)
    for document in read_sample_rows(sample_dir, "documents"):
        token_ids = [*plain_ids(document["text"]), 2]
        end = 0
        for chunk in chunks_by_doc_id[document["doc_id"]]:
            assert (chunk["start"], chunk["offset"], chunk["doc_tokens"]) == (
                end,
                0,
                len(token_ids),
            )
            assert chunk["length"].bit_count() == 1 and chunk["length"] <= 4096
            end += chunk["length"]
            assert chunk["ids_crc32"] == zlib.crc32(
                pack_token_ids(token_ids[chunk["start"] : end])
            )
        assert end == len(token_ids)
