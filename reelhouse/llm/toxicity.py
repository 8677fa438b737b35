"""Classify toxicity by compression distance, using toxic and non-toxic Zstandard dictionaries.

Abuse is usually a few words in otherwise non-toxic text, and compressed sizes are whole bytes.
Long windows dilute the signal, so each word is its own window, and the toxic dictionary is trained
only on the windows that distinguish toxic documents.

A window is a *hit* if its compressed size under the toxic dictionary is small enough and saves
enough bytes relative to the non-toxic (``ordinary``) dictionary. Both thresholds, and the logistic
regression that maps a document's hit count and length to a probability, are calibrated on all
labelled documents. Duplicates add no evidence, so throughout training the rows in a duplicate
cluster share the weight of one document.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.llm.batches import (
    BatchFunction,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from reelhouse.llm.jaccard_join import jaccard_join
from reelhouse.llm.words import WordCache, EncodedWords
from reelhouse.operators.ranking import top_n_per_group
from reelhouse.operators.skew import lookup_join, salted_join
from reelhouse.scratch import materialize, releases_scratch, scratch_scope
from reelhouse.session import create_literal_df

# Delimiters around each window. They let a known word match in full, and add padding because the
# compressor does not search the last bytes of its input.
_OPENING = b"\x01\x02\x03\x04"
_CLOSING = b"\x05\x06\x07\x08\x0e\x0f\x10\x11\x12\x13\x14\x15"

# Number of grid search values for each threshold, in steps of one byte.
_THRESHOLD_GRID_STEPS = 12
_MIN_FRAME_BYTES = 9

# Hit counts are capped at this value during calibration.
_HIT_COUNT_CAP = 8

# A window's odds are its toxic document frequency / (non-toxic document frequency + 1). To be
# selected for a document, it must reach both the minimum odds and the minimum fraction of that
# document's best odds. The latter excludes benign words in passages many toxic documents share.
_MIN_ODDS_RATIO = 3
_MIN_FRACTION_OF_BEST_ODDS = 0.25

_MAX_TRAINING_WINDOW_BYTES = 200
_TABLE_BYTES = 1_024
_MIN_TABLE_BITS = 17
_WEIGHT_DIGITS = 8

# L2 penalties for the intercept, hit count and length. Length is penalized most so that it does
# not act as a proxy for the intercept.
_RIDGE_PENALTIES = np.array([0.001, 0.1, 1.0])

_MODEL_SCHEMA_DDL = (
    "toxic_dictionary binary, ordinary_dictionary binary, max_toxic_bytes int,"
    " min_saved_bytes int, coefficients array<double>"
)


class ToxicityModel(NamedTuple):
    """Two compression dictionaries, the hit thresholds, and logistic regression coefficients."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_toxic_bytes: int
    min_saved_bytes: int
    coefficients: list[float]


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    create_literal_df(
        spark, [model], StructType.fromDDL(_MODEL_SCHEMA_DDL)
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    return ToxicityModel(**spark.read.parquet(path).toArrow().to_pylist()[0])


def train_toxicity_model(
    labelled_df: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "toxic",
    windows_per_document: int = 5,
    max_training_windows: int = 20_000,
    dictionary_bytes: int = 262_144,
) -> ToxicityModel:
    """Train the dictionaries and calibrate the model. ``labelled_df`` is scanned several times.

    Each toxic document votes for its ``windows_per_document`` most discriminative windows. Each
    dictionary is trained on at most ``max_training_windows`` distinct windows: the top-voted toxic
    windows or the most frequent non-toxic ones. Every window is stored in full:
    ``dictionary_bytes`` limits only the Zstandard trainer's output, and any missing windows are
    appended. Window counts and calibration use all labelled rows.

    Rows with the same label count as one document if their texts are exact duplicates, or
    near-duplicates clustered by :func:`jaccard_join`. They share its weight equally.

    Any label other than 0 or false is toxic. Unlabelled rows are ignored, and null texts are
    treated as empty. If there are no toxic rows, all texts score below 0.5.
    """
    examples = labelled_df.select(
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("boolean").alias("toxic"),
    ).dropna(subset="toxic")
    with scratch_scope():
        examples = _add_sample_weights(examples)
        training_windows = _select_training_windows(
            examples, windows_per_document, max_training_windows
        ).collect()
        windows_by_class = (
            [row.window for row in training_windows if row.toxic is label]
            for label in (True, False)
        )
        dictionaries = [
            _train_dictionary(windows, dictionary_bytes) for windows in windows_by_class
        ]
        return ToxicityModel(
            *dictionaries, *_calibrate(_hit_counts(examples, dictionaries))
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_windows``, ``n_hits`` and ``score``, the probability that the text is toxic.

    Texts are never truncated. Null and empty texts have no windows and are scored with zero hits.
    Rows are scored independently. Existing columns with the names above are replaced, and all
    others are preserved. An empty input produces an empty result.
    """

    def build_batch_scorer() -> BatchFunction:
        scorer = _CompressionScorer([model.toxic_dictionary, model.ordinary_dictionary])

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            words = EncodedWords.alphanumeric(texts)
            toxic_bytes, saved_bytes = scorer(words.distinct)
            is_hit = (toxic_bytes <= model.max_toxic_bytes) & (
                saved_bytes >= model.min_saved_bytes
            )
            n_windows = np.diff(words.offsets)
            n_hits = np.diff(lengths_to_offsets(is_hit[words.codes])[words.offsets])
            logits = _build_features(n_hits, _size_class(n_windows)) @ np.array(
                model.coefficients
            )
            return [n_windows, n_hits, _sigmoid(logits)]

        return score_batch

    output_schema = "n_windows long, n_hits long, score double"
    return with_computed_columns(
        documents, sanitize_text(text_column), output_schema, build_batch_scorer
    )


class _CompressionScorer:
    """Computes each window's size under the toxic dictionary and bytes saved over the non-toxic."""

    def __init__(self, dictionaries: Sequence[bytes]) -> None:
        self._compressors = [
            _build_compressor(dictionary) for dictionary in dictionaries
        ]
        self._memo = WordCache(self._compress)

    def __call__(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        toxic_bytes, non_toxic_bytes = (
            sizes.to_numpy() for sizes in self._memo(windows).flatten()
        )
        return toxic_bytes, non_toxic_bytes - toxic_bytes

    def _compress(self, windows: pa.Array) -> pa.Array:
        encoded_windows = [
            _encode_window(window) for window in windows.to_numpy(zero_copy_only=False)
        ]
        compressed_sizes = [
            np.fromiter(
                map(len, map(compressor.compress, encoded_windows)),
                np.int32,
                len(encoded_windows),
            )
            for compressor in self._compressors
        ]
        return pa.StructArray.from_arrays(compressed_sizes, ["toxic", "ordinary"])


def _encode_window(window: str) -> bytes:
    return _OPENING + window.encode() + _CLOSING


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose match tables and search depth cover the entire dictionary."""
    table_bits = max(len(dictionary).bit_length(), _MIN_TABLE_BITS)
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=6,
        search_log=table_bits,
        hash_log=table_bits,
        chain_log=table_bits,
        window_log=14,
        write_content_size=False,
        write_dict_id=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add ``document``, the row's duplicate cluster id, and a ``weight`` of 1 / cluster size."""
    keyed_examples = examples.withColumn("id", F.xxhash64("text", "toxic"))
    components = jaccard_join(keyed_examples, id_column="id", count_links=False)
    text_counts = keyed_examples.groupBy("id", "toxic").count().join(components, "id")
    cluster_id = F.xxhash64("component_id", "toxic").alias("document")
    members = materialize(text_counts.select("id", cluster_id, "count"))
    cluster_sizes = (
        members.groupBy("document").agg(F.sum("count").alias("rows")).filter("rows > 1")
    )
    duplicates = lookup_join(members.drop("count"), cluster_sizes, "document")
    return lookup_join(keyed_examples, duplicates, "id", "left").select(
        "text",
        "toxic",
        F.coalesce("document", "id").alias("document"),
        F.coalesce(1 / F.col("rows"), F.lit(1.0)).alias("weight"),
    )


def _total(weight_column: str) -> Column:
    """Sum weights, rounding so that a cluster's weights total one regardless of summation order."""
    return F.round(F.sum(weight_column), _WEIGHT_DIGITS).alias(weight_column)


@releases_scratch
def _select_training_windows(
    examples: DataFrame, per_document: int, limit: int
) -> DataFrame:
    """Select at most ``limit`` distinct windows per class, as columns ``window`` and ``toxic``."""
    output_schema = "window string, in_toxic double, in_ordinary double"
    partial_counts = map_batches(examples, _count_document_frequencies, output_schema)
    frequencies = materialize(
        partial_counts.groupBy("window").agg(_total("in_toxic"), _total("in_ordinary"))
    )
    odds = F.col("in_toxic") / (F.col("in_ordinary") + 1)
    discriminative_windows = frequencies.filter(odds >= _MIN_ODDS_RATIO).select(
        "window", odds.alias("odds")
    )

    toxic_examples = examples.filter("toxic").select("document", "text")
    document_windows = materialize(
        map_batches(toxic_examples, _explode_windows, "document long, window string")
    )
    scored_windows = salted_join(
        document_windows, discriminative_windows, "window"
    ).distinct()
    top_windows = top_n_per_group(
        scored_windows, ["document"], [F.desc("odds"), "window"], per_document, "place"
    )
    with_best_odds = top_windows.withColumn(
        "best", F.max("odds").over(Window.partitionBy("document"))
    )
    selected_windows = with_best_odds.filter(
        F.col("odds") >= _MIN_FRACTION_OF_BEST_ODDS * F.col("best")
    )
    toxic_votes = selected_windows.groupBy("window").count()
    non_toxic_counts = frequencies.filter(odds < _MIN_ODDS_RATIO).selectExpr(
        "window", "in_ordinary AS count"
    )
    toxic_windows, non_toxic_windows = (
        windows.filter("count > 0")
        .orderBy(F.desc("count"), "window")
        .limit(limit)
        .select("window")
        for windows in (toxic_votes, non_toxic_counts)
    )
    return toxic_windows.withColumn("toxic", F.lit(True)).unionByName(
        non_toxic_windows.withColumn("toxic", F.lit(False))
    )


def _extract_distinct_windows(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows and the deduplicated (text index, window code) pairs.

    Pairs whose window is too long for training are dropped.
    """
    words = EncodedWords.alphanumeric(texts)
    packed_pairs = np.sort(offsets_to_parent_indices(words.offsets) << 32 | words.codes)
    text_indices, codes = np.divmod(
        packed_pairs[run_offsets(packed_pairs)[:-1]], 1 << 32
    )
    within_limit = (
        pc.binary_length(words.distinct).to_numpy()[codes] <= _MAX_TRAINING_WINDOW_BYTES
    )
    return words.distinct, text_indices[within_limit], codes[within_limit]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            windows, text_indices, codes = _extract_distinct_windows(
                batch["text"][batch_slice]
            )
            is_toxic = batch["toxic"][batch_slice].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            weights = batch["weight"][batch_slice].to_numpy()[text_indices]
            counts = [
                np.bincount(codes[mask], weights[mask], len(windows)).astype(np.float64)
                for mask in (is_toxic, ~is_toxic)
            ]
            frequencies = pa.record_batch(
                [windows, *counts], ["window", "in_toxic", "in_ordinary"]
            )
            yield frequencies.filter(sum(counts) > 0)


def _explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            windows, text_indices, codes = _extract_distinct_windows(
                batch["text"][batch_slice]
            )
            columns = [
                batch["document"][batch_slice].take(text_indices),
                windows.take(codes),
            ]
            yield pa.record_batch(columns, ["document", "window"])


def _train_dictionary(windows: Sequence[str], max_trained_bytes: int) -> bytes:
    """Train a Zstandard dictionary that contains every window.

    The trainer keeps content that recurs across samples, so the windows are passed in several
    shuffled orders. It skips windows whose substrings are already covered, so those are appended.
    """
    encoded_windows = [_encode_window(window) for window in ("", *sorted(windows))]
    rng, samples = random.Random(0), []
    for _ in range(16):
        rng.shuffle(encoded_windows)
        samples += [
            b"".join(encoded_windows[start : start + 32])
            for start in range(0, len(encoded_windows), 32)
        ]
    dict_size = min(max_trained_bytes, _TABLE_BYTES + sum(map(len, encoded_windows)))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0
    ).as_bytes()
    included_windows = {_OPENING + segment for segment in dictionary.split(_OPENING)}
    return b"".join(
        [
            dictionary,
            *(window for window in encoded_windows if window not in included_windows),
        ]
    )


def _hit_counts(examples: DataFrame, dictionaries: Sequence[bytes]) -> pa.Table:
    """Compute weighted document counts by ``rule``, label, size class and hit count.

    A rule is a pair of thresholds. The result size is bounded by the threshold grid rather than
    the number of input rows.
    """
    group_columns = ["rule", "toxic", "size_class", "hits"]

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _CompressionScorer(dictionaries)
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                words = EncodedWords.alphanumeric(batch["text"][batch_slice])
                hits = _hits_by_rule(words, *scorer(words.distinct))
                text_indices, rules = np.indices(hits.shape).reshape(2, -1)
                size_classes = _size_class(np.diff(words.offsets))[text_indices]
                labels = batch["toxic"][batch_slice].take(text_indices)
                capped_hits = hits.ravel().clip(max=_HIT_COUNT_CAP)
                weights = batch["weight"][batch_slice].take(text_indices)
                hit_table = pa.table(
                    [rules, labels, size_classes, capped_hits, weights],
                    [*group_columns, "weight"],
                )
                partial_counts = hit_table.group_by(group_columns, False).aggregate(
                    [("weight", "sum")]
                )
                yield from partial_counts.rename_columns(
                    {"weight_sum": "documents"}
                ).to_batches()

    output_schema = (
        "rule long, toxic boolean, size_class long, hits long, documents double"
    )
    grouped_counts = map_batches(examples, count_hits, output_schema).groupBy(
        *group_columns
    )
    totals = grouped_counts.agg(_total("documents")).toArrow()
    return totals.sort_by([(name, "ascending") for name in group_columns])


def _hits_by_rule(
    words: EncodedWords, toxic_bytes: np.ndarray, saved_bytes: np.ndarray
) -> np.ndarray:
    """Return a text-by-rule matrix of hit counts. See :func:`_decode_thresholds` for rule ids."""
    size_step = np.maximum(toxic_bytes - _MIN_FRAME_BYTES, 0)
    saving_step = np.minimum(saved_bytes, _THRESHOLD_GRID_STEPS) - 1
    is_candidate = ((size_step < _THRESHOLD_GRID_STEPS) & (saving_step >= 0))[
        words.codes
    ]
    strictest_rules = (size_step * _THRESHOLD_GRID_STEPS + saving_step)[
        words.codes[is_candidate]
    ]
    n_texts = len(words.offsets) - 1
    flat_indices = (
        offsets_to_parent_indices(words.offsets)[is_candidate]
        * _THRESHOLD_GRID_STEPS**2
        + strictest_rules
    )
    grid = np.bincount(
        flat_indices, minlength=n_texts * _THRESHOLD_GRID_STEPS**2
    ).reshape(n_texts, _THRESHOLD_GRID_STEPS, _THRESHOLD_GRID_STEPS)
    return (
        grid.cumsum(axis=1)[:, :, ::-1].cumsum(axis=2)[:, :, ::-1].reshape(n_texts, -1)
    )


def _decode_thresholds(rule: int) -> tuple[int, int]:
    size_step, saving_step = divmod(rule, _THRESHOLD_GRID_STEPS)
    return _MIN_FRAME_BYTES + size_step, 1 + saving_step


def _calibrate(hit_counts: pa.Table) -> tuple[int, int, list[float]]:
    """Fit a logistic regression per rule and return the lowest-loss thresholds and coefficients."""
    rules, is_toxic, size_classes, n_hits, document_counts = (
        column.to_numpy() for column in hit_counts.columns
    )
    if not is_toxic.any():
        return *_decode_thresholds(0), [
            -float(np.log(document_counts.sum() + 2)),
            0.0,
            0.0,
        ]
    features = _build_features(n_hits, size_classes)
    fits = [
        _fit_logistic(
            features[rules == rule],
            is_toxic[rules == rule],
            document_counts[rules == rule],
        )
        for rule in range(_THRESHOLD_GRID_STEPS**2)
    ]
    best_rule = int(np.argmin([round(loss, 6) for loss, _ in fits]))
    return *_decode_thresholds(best_rule), fits[best_rule][1].tolist()


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression and return its loss and coefficients.

    Uses Newton's method with backtracking, so the loss never increases.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTIES @ coefficients**2 / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + _RIDGE_PENALTIES * coefficients
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.solve(hessian + np.diag(_RIDGE_PENALTIES), gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return compute_loss(coefficients), coefficients


def _size_class(n_windows: np.ndarray) -> np.ndarray:
    return np.log2(n_windows + 1).astype(np.int64)


def _build_features(n_hits: np.ndarray, size_classes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(n_hits)), np.log1p(n_hits), size_classes])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
