"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A document with ``n`` shingles must share ``T = ceil(threshold * n)`` of them with any match, so
this is a T-occurrence search over the posting lists of its shingles. It runs in two stages:

1. Posting list lengths are counted across the cluster. Prefix filtering skips each document's
   ``T - 1`` longest lists, since any match must appear in one of the remaining short ones. Most
   documents share none of these and are pruned, however much boilerplate they contain. The rest
   are routed to the *anchor* (smallest id) of each short list, so the many similar lists of near
   duplicates map to the same group.
2. Within an anchor group, DivideSkip finds the documents that reach the required overlap. Large
   groups are split into tiles, and a pair that shares several anchors is checked only at the first.

Exact duplicates are searched once. Texts are read three times to avoid storing their shingles.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    to_list_array,
    flatten_lists,
    map_batches,
    offsets_to_parent_indices,
    release_memory,
    run_offsets,
    iter_slices,
    sanitize_text,
)
from reelhouse.llm.divide_skip import InvertedIndex
from reelhouse.llm.links import find_all_links, find_connecting_links, summarize_links
from reelhouse.llm.words import EncodedWords
from reelhouse.operators.skew import broadcast_if_few_rows, lookup_join
from reelhouse.scratch import materialize, materialize_counted, releases_scratch

_POSTINGS_PER_BUCKET = 1_000_000
_SHINGLES_PER_BLOCK = 500_000

# A posting list is salted across all buckets if its shingle repeats within input slices and it is
# among the longest such lists. Every other list is counted in one bucket; the result is the same.
_SLICE_HOT_THRESHOLD = 4
_HOT_IN_ALL = 500
_HOT_LISTS = 200_000


@releases_scratch
def jaccard_join(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per document id, with ``n_shingles``, ``n_links`` and ``component_id``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if
    their shingle sets have a Jaccard similarity of at least ``threshold``. ``n_links`` counts a
    document's direct matches, including exact duplicates, and ``component_id`` is the smallest id
    in its connected component. ``block_size`` is the number of documents per block when a large
    anchor group is split.

    Counting links takes time per link, which is quadratic in the size of a near-duplicate cluster.
    With ``count_links=False``, ``n_links`` is omitted and the same components are found without
    searching pairs in a cluster that are already connected.

    A text with fewer than ``shingle_words`` words is one shingle. A null or blank text has no
    shingles and no links. Texts are never truncated. Ids are integers: rows with a null id are
    dropped, and duplicate ids are reduced to one deterministically chosen text. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).dropna(subset="id")

    profiles = materialize(_profile_shingle_sets(texts, shingle_words))
    digests = materialize(
        profiles.groupBy("id").agg(
            F.min("digest").alias("digest"),
            F.coalesce(F.min_by("size", "digest"), F.lit(0)).alias("size"),
        )
    )
    by_digest = digests.dropna(subset="digest").groupBy("digest", "size")
    distinct_docs = materialize(
        by_digest.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    shared_lists = _count_shared_posting_lists(texts, profiles, shingle_words)
    routes, n_routes = materialize_counted(
        _route_to_anchors(shared_lists, distinct_docs, similarity, block_size)
    )
    candidate_texts = texts.join(
        broadcast_if_few_rows(routes.select("id"), n_routes), "id", "left_semi"
    )
    shingle_sets = materialize(routes.join(_sets(candidate_texts, shingle_words), "id"))
    assignments = shingle_sets.select("*", F.posexplode("stops").alias("place", "stop"))
    earlier_anchors = F.slice("stops.anchor", 1, F.col("place")).alias("earlier")
    candidates = assignments.select(
        "id", "copies", "shingles", "stop.*", earlier_anchors
    )
    find_links = find_all_links if count_links else find_connecting_links
    links = find_links(
        candidates, ["anchor"], partial(_find_similar_pairs, similarity=similarity)
    )
    summary = summarize_links(digests, distinct_docs, links).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "n_links",
        "component_id",
    )
    return summary if count_links else summary.drop("n_links")


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    shingles, offsets = EncodedWords.between_spaces(pc.ascii_lower(texts)).gram_hashes(
        shingle_words
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = run_offsets(shingles, offsets_to_parent_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


class _ShingledSlice(NamedTuple):
    """A slice of documents with their shingle sets."""

    ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(
        cls, batches: Iterator[pa.RecordBatch], shingle_words: int
    ) -> Iterator[_ShingledSlice]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingle_sets = build_shingle_sets(
                    batch["text"][row_slice], shingle_words
                )
                yield cls(batch["id"][row_slice].to_numpy(), *shingle_sets)

    def holders(self) -> np.ndarray:
        return np.repeat(self.ids, np.diff(self.offsets))

    def digests(self) -> pa.Array:
        sets = (
            self.shingles[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()
        )


def _profile_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``size`` and ``digest`` of each shingle set.

    The first row of each slice also reports the slice's frequent shingles in ``repeated``.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _ShingledSlice.read(batches, shingle_words):
            order = np.argsort(chunk.shingles)
            runs = run_offsets(chunk.shingles[order])
            anchors = np.minimum.reduceat(chunk.holders()[order], runs[:-1])
            frequent_shingles = pa.StructArray.from_arrays(
                [chunk.shingles[order[runs[:-1]]], np.diff(runs), anchors],
                ["shingle", "length", "anchor"],
            ).filter(np.diff(runs) >= _SLICE_HOT_THRESHOLD)
            first_row_offsets = np.minimum(np.arange(len(chunk.offsets)), 1) * len(
                frequent_shingles
            )
            yield pa.record_batch(
                [
                    chunk.ids,
                    np.diff(chunk.offsets),
                    chunk.digests(),
                    to_list_array(first_row_offsets, frequent_shingles),
                ],
                ["id", "size", "digest", "repeated"],
            )

    repeated_type = "array<struct<shingle: long, length: long, anchor: long>>"
    return map_batches(
        texts,
        profile_batches,
        f"id long, size long, digest binary, repeated {repeated_type}",
    )


def _find_hot_posting_lists(profiles: DataFrame) -> pa.Table:
    """Collect the ``shingle``, ``length`` and ``anchor`` of up to ``_HOT_LISTS`` hot lists."""
    by_shingle = profiles.select(F.inline("repeated")).groupBy("shingle")
    list_stats = by_shingle.agg(
        F.sum("length").alias("length"), F.min("anchor").alias("anchor")
    )
    hot = list_stats.filter(F.col("length") >= _HOT_IN_ALL)
    return hot.orderBy(F.desc("length"), "shingle").limit(_HOT_LISTS).toArrow()


def _count_shared_posting_lists(
    texts: DataFrame, profiles: DataFrame, shingle_words: int
) -> DataFrame:
    """Count the posting ``lists`` each ``id`` shares with other rows, by ``length`` and ``anchor``.

    Postings are packed by bucket for the shuffle, with hashes truncated to 32-bit keys. Lists whose
    keys collide are counted as one, which at worst routes a document to an unnecessary anchor.
    """
    spark = texts.sparkSession
    n_postings = profiles.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET / n_partitions), 1
    )
    hot = spark.sparkContext.broadcast(_find_hot_posting_lists(profiles))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _ShingledSlice.read(batches, shingle_words):
            yield _pack_postings(chunk, hot.value, n_buckets)

    def count_bucket(bucket: pa.Table) -> pa.Table:
        counts = _count_posting_lists(bucket, hot.value)
        release_memory()
        return counts

    packed = map_batches(
        texts, emit_postings, "bucket int, keys array<int>, holders array<long>"
    )
    output_schema = "id long, length long, anchor long, lists long"
    repartitioned = packed.repartitionById(n_partitions, "bucket")
    return repartitioned.groupBy("bucket").applyInArrow(count_bucket, output_schema)


def _pack_postings(
    chunk: _ShingledSlice, hot: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket.

    A hot list is salted by document id and keyed by its negated 1-based index in ``hot``.
    """
    doc_ids = chunk.holders()
    hot_index = pc.index_in(chunk.shingles, hot["shingle"]).fill_null(-1).to_numpy() + 1
    keys = np.where(hot_index > 0, -hot_index, chunk.shingles & 0x7FFFFFFF).astype(
        np.int32
    )
    bucket_hashes = np.where(
        hot_index > 0, doc_ids * 0x2545F4914F6CDD1D, chunk.shingles
    )
    bucket_ids = ((bucket_hashes >> 31) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    runs = run_offsets(bucket_ids[order])
    distinct_buckets = bucket_ids[order[runs[:-1]]].astype(np.int32)
    columns = [
        distinct_buckets,
        to_list_array(runs, keys[order]),
        to_list_array(runs, doc_ids[order]),
    ]
    return pa.record_batch(columns, ["bucket", "keys", "holders"])


def _count_posting_lists(bucket: pa.Table, hot: pa.Table) -> pa.Table:
    keys, doc_ids = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "holders")
    )
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    runs = run_offsets(keys)
    lengths = np.diff(runs)
    anchors = np.minimum.reduceat(doc_ids, runs[:-1])
    hot_rows = -1 - keys[runs[: np.searchsorted(keys[runs[:-1]], 0)]]
    lengths[: len(hot_rows)] = hot["length"].to_numpy()[hot_rows]
    anchors[: len(hot_rows)] = hot["anchor"].to_numpy()[hot_rows]
    list_ids = offsets_to_parent_indices(runs)
    is_shared = lengths[list_ids] > 1
    postings = pa.table(
        {
            "id": doc_ids[is_shared],
            "length": lengths[list_ids[is_shared]],
            "anchor": anchors[list_ids[is_shared]],
        }
    )
    grouped = postings.group_by(postings.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "lists"})


def _route_to_anchors(
    shared_lists: DataFrame, distinct_docs: DataFrame, similarity: Fraction, block: int
) -> DataFrame:
    """Return ``stops`` (anchors and block counts) for each distinct document that may match."""
    counts = (
        shared_lists.repartition("id")
        .groupBy("id", "length", "anchor")
        .agg(F.sum("lists"))
    )
    longest_first = Window.partitionBy("id").orderBy(F.desc("length"), F.desc("anchor"))
    ranked = counts.select(
        "id", "anchor", F.sum("sum(lists)").over(longest_first).alias("so_far")
    )
    is_short = (
        F.col("so_far") * similarity.denominator >= F.col("size") * similarity.numerator
    )
    short_lists = ranked.join(distinct_docs, "id").filter(is_short)
    assignments = materialize(
        short_lists.select("id", "anchor", "size", "copies").distinct()
    )

    n_blocks = F.ceil(
        F.greatest(F.count("*") / block, F.sum("size") / _SHINGLES_PER_BLOCK)
    )
    anchor_stats = assignments.groupBy("anchor").agg(
        F.count("*").alias("visitors"), n_blocks.alias("blocks")
    )
    candidates = lookup_join(assignments, anchor_stats.filter("visitors > 1"), "anchor")
    sorted_anchors = F.sort_array(F.collect_list(F.struct("anchor", "blocks")))
    return candidates.groupBy("id", "copies").agg(sorted_anchors.alias("stops"))


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the set of ``shingles`` for each ``id``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _ShingledSlice.read(batches, shingle_words):
            columns = [
                chunk.ids,
                chunk.digests(),
                to_list_array(chunk.offsets, chunk.shingles),
            ]
            yield pa.record_batch(columns, ["id", "digest", "shingles"])

    shingle_sets = map_batches(
        texts, shingle_batches, "id long, digest binary, shingles array<long>"
    )
    return shingle_sets.groupBy("id").agg(
        F.min_by("shingles", "digest").alias("shingles")
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's similar pairs by sorting sets by size and matching each against later ones."""
    order = np.argsort(pc.list_value_length(tile["shingles"]).to_numpy())
    tile = tile.take(order)
    shingles, offsets = flatten_lists(tile["shingles"])
    index = InvertedIndex(shingles, offsets)
    sizes = np.diff(offsets)
    numerator, denominator = similarity.as_integer_ratio()
    candidate_ends = np.searchsorted(
        sizes, sizes * denominator // numerator, side="right"
    )
    is_cross_block = tile["across"][0].as_py()
    in_second_block = tile["second"].to_numpy()
    earlier_anchors, earlier_offsets = flatten_lists(tile["earlier"])
    parent_rows = offsets_to_parent_indices(earlier_offsets)

    for query, (start, stop) in enumerate(pairwise(earlier_offsets.tolist())):
        is_eligible = (
            in_second_block != in_second_block[query]
            if is_cross_block
            else np.ones(len(order), bool)
        )
        if stop > start:
            is_eligible[
                parent_rows[np.isin(earlier_anchors, earlier_anchors[start:stop])]
            ] = False
        candidates = (
            query + 1 + np.flatnonzero(is_eligible[query + 1 : candidate_ends[query]])
        )
        if len(candidates):
            min_overlaps = -(
                -numerator
                * (sizes[query] + sizes[candidates])
                // (numerator + denominator)
            )
            matches = index.search(query, candidates, min_overlaps)
            yield np.full(len(matches), order[query]), order[matches]
