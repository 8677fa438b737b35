"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks by the binary representation of its token count, e.g.
4,096 + 1,024 + 8 + 1. Each chunk is one sequence, and sequences of equal length form a bucket from
which batches are sampled. As a result, no sequence spans two documents or needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    BatchFunction,
    flatten_lists,
    sanitize_text,
    with_computed_columns,
)
from reelhouse.llm.ordering import (
    assign_hash_slices,
    count_rows_per_slice,
    unpack_row_struct,
    with_positions,
)
from reelhouse.llm.token_ids import TextEncoder
from reelhouse.operators.skew import SHARDS, HotKeys
from reelhouse.scratch import materialize

_CHUNK_SCHEMA = "struct<start: long, length: long, doc_tokens: long, ids: binary>"
_TOKENS_PER_NARROW_ROW = 64


def tokenize_into_chunks(
    documents_df: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_length: int = 4096,
) -> DataFrame:
    """Return one row per chunk: the document id, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each document is tokenized in full and ends with ``eos_token_id``; null or empty text yields
    only that token. ``ids`` holds a chunk's token ids as little-endian 32-bit integers.
    ``tokenizer_file`` is read only on the driver. Every row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    sc = documents_df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))
    eos_bytes = eos_token_id.to_bytes(4, "little")

    def create_batch_function() -> BatchFunction:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_broadcast.value)

        def tokenize_batch(texts: pa.Array) -> list[list]:
            ids, offsets = flatten_lists(encoder.encode(texts))
            packed = ids.astype(np.dtype("<u4"), copy=False)
            encoded = (
                packed[start:end].tobytes() + eos_bytes
                for start, end in pairwise(offsets.tolist())
            )
            return [[_split_token_ids(document, max_length) for document in encoded]]

        return tokenize_batch

    texts_df = documents_df.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    chunked_df = with_computed_columns(
        texts_df, F.col("text"), f"pieces array<{_CHUNK_SCHEMA}>", create_batch_function
    )
    return chunked_df.select(F.col("id").alias(id_column), F.inline("pieces"))


def compute_chunk_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Split ``num_tokens`` into descending powers of two; only ``max_length`` may repeat."""
    num_full_chunks, remainder = divmod(num_tokens, max_length)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * num_full_chunks + tail_lengths


def bucket_sequences(
    chunks_df: DataFrame,
    *,
    key: Sequence[str] = ("doc_id", "start"),
    batch_tokens: int = 524_288,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the chunks in each length bucket and add ``sequence_id``, ``offset`` and ``batch``.

    Sequence ids are consecutive from 0, longest bucket first, in an order that depends only on
    ``key`` and ``seed``. Chunks with the same key get adjacent ids, except for hot keys too large
    for one task, which are salted by file row index. Each chunk fills its sequence, so ``offset``
    is 0. ``batch`` is numbered per bucket, and all but a bucket's last batch hold ``batch_tokens``
    tokens. Other columns are preserved unless their names match an added column.
    """
    materialized_df = materialize(chunks_df)
    # Safe to collect: one row per power of two.
    buckets = sorted(materialized_df.groupBy("length").count().collect(), reverse=True)
    narrow_row_count = sum(
        rows * (1 + length // _TOKENS_PER_NARROW_ROW) for length, rows in buckets
    )
    salted_df = _with_salt(materialized_df, key, sum(rows for _, rows in buckets))
    salted_keys = [*(F.col("row")[name] for name in key), F.col("scatter")]
    sliced_df = assign_hash_slices(salted_df, salted_keys, seed, narrow_row_count)
    ranked_df = with_positions(
        sliced_df, count_rows_per_slice(sliced_df, ["length"]), ["length"]
    )
    bucket_offsets = zip(buckets, accumulate((rows for _, rows in buckets), initial=0))
    offsets_sql = ", ".join(
        f"{length}L, {offset}L" for (length, _), offset in bucket_offsets
    )
    new_columns = {
        "sequence_id": F.expr(f"map({offsets_sql or '1L, 0L'})[length] + position"),
        "offset": F.lit(0).cast("long"),
        "batch": F.expr(f"position DIV greatest({batch_tokens:d} DIV length, 1)"),
    }
    return unpack_row_struct(ranked_df, new_columns)


def write_buckets(sequences_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``length``, with each file sorted by ``sequence_id``."""
    sorted_df = sequences_df.sortWithinPartitions("length", "sequence_id")
    sorted_df.write.partitionBy("length").parquet(path)


def _with_salt(
    materialized_df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Wrap each chunk as ``row`` with its ``length`` and a ``scatter`` salt (null unless hot)."""
    wrapped_df = materialized_df.select(
        "length",
        F.struct("*").alias("row"),
        F.xxhash64(*key).alias("key"),
        materialized_df.metadataColumn("_metadata")["row_index"].alias("place"),
    )
    hot_keys = HotKeys.find(wrapped_df, "key", at_most=row_count)
    if hot_keys.table is None:
        return wrapped_df.withColumn("scatter", F.lit(None))
    salt = F.when(F.col(SHARDS) > 1, F.col("place"))
    return hot_keys.with_shards(wrapped_df).withColumn("scatter", salt)


def _split_token_ids(ids: bytes, max_length: int) -> list[tuple[int, int, int, bytes]]:
    num_tokens, start, chunks = len(ids) // 4, 0, []
    for length in compute_chunk_lengths(num_tokens, max_length):
        chunks.append(
            (start, length, num_tokens, ids[4 * start : 4 * (start + length)])
        )
        start += length
    return chunks
