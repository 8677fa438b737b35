"""Mix sources to target weights by sampling whole documents to fill each token budget.

A source's budget consists of a number of full passes plus a remainder. The remainder is fitted to
the source's histogram of exact document lengths, and documents of each length are sampled by a
seeded hash. Only the histogram is gathered in a single task, never the source's documents. The
result is one cutoff per source and length, so the text is not shuffled as long as the cutoffs are
small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import sanitize_text
from reelhouse.llm.ordering import (
    assign_hash_slices,
    count_rows_per_slice,
    unpack_row_struct,
    with_cutoffs,
    with_sample_flag,
)
from reelhouse.llm.subset_sum import fit_budget
from reelhouse.operators.ranking import add_row_numbers
from reelhouse.scratch import materialize, releases_scratch

_SOURCE_SIZE_KEY = ("source", "size")


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def assign_cyclic_weights(
    documents_df: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, by name with nulls last."""
    sources_df = documents_df.select(F.col(source_column).alias("source")).distinct()
    numbered_df = add_row_numbers(sources_df, [], [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered_df.select(
        "source", weights[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    documents_df: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    source_column: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of ``copies`` to include in the mix.

    ``size`` is a document's token count and is evaluated twice. The total budget, ``volume`` times
    the sum of all sizes, is split by the ``weight`` of each ``source`` in ``weights``. Targets are
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    Each source's sampled documents sum to its rounded target, or as close as their sizes allow, and
    their copy counts differ by at most one. Sampling depends only on ``key``, ``seed`` and sizes.

    Null is treated as a regular source, and sources without a positive weight are not sampled. A
    null or negative size counts as 0, and such documents are included only in full passes. Rows are
    not deduplicated; rows with the same key, source and size are interchangeable. Other columns are
    preserved unless their names match an added column. Empty input produces empty output.
    """
    sized_df = documents_df.select(
        F.struct("*").alias("row"),
        _source_key(source_column),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    sliced_df = assign_hash_slices(
        sized_df, [F.col("row")[name] for name in key], seed, documents_df.count()
    )
    cutoffs_df = _compute_sampling_cutoffs(
        sliced_df.drop("row"), weights, volume, max_epochs, seed
    )
    new_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    copies = F.col("passes") + F.col("drawn").cast("long")
    return unpack_row_struct(
        with_sample_flag(sliced_df, cutoffs_df, _SOURCE_SIZE_KEY),
        {**new_columns, "copies": copies},
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a zero-based ``epoch`` to each copy."""
    selected_df = plan_df.filter(F.col("copies") > 0)
    return selected_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_key(column: str) -> Column:
    """Encode the source as a non-null string join key, so that null sources also match."""
    prefixed = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source")


@releases_scratch
def _compute_sampling_cutoffs(
    dealt: DataFrame, weights: DataFrame, volume: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the full ``passes`` and the partial pass's cutoff for each source and size."""
    sliced_df = materialize(dealt)
    counts_df = materialize(count_rows_per_slice(sliced_df, _SOURCE_SIZE_KEY))
    histogram_df = counts_df.groupBy(*_SOURCE_SIZE_KEY).agg(
        F.sum("rows").alias("documents")
    )

    def allocate_quotas(histogram: pa.Table) -> pa.Table:
        return _allocate_source_quotas(histogram, seed)

    with_targets_df = histogram_df.join(
        _compute_source_targets(counts_df, weights, volume, max_epochs), "source"
    )
    quotas_df = with_targets_df.groupBy("source").applyInArrow(
        allocate_quotas,
        "source string, size long, source_size long, target double, passes long, quota long",
    )
    return with_cutoffs(materialize(quotas_df), sliced_df, counts_df, _SOURCE_SIZE_KEY)


def _compute_source_targets(
    counts_df: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``.

    Uses water-filling: tokens per unit of weight increase until the uncapped sources absorb the
    remaining budget. Each iteration is one aggregation, so the sources need not fit on one node.
    """
    source_size = F.sum(F.col("size") * F.col("rows")).alias("source_size")
    source_weights_df = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_df = (
        counts_df.groupBy("source")
        .agg(source_size)
        .join(source_weights_df, "source", "left")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources_df = materialize(weighted_df)
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (volume * total_tokens - (capped_tokens or 0))
                / uncapped_weight
            )
            <= scale
        ):
            break
        scale = next_scale
    return sources_df.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target")
    )


def _allocate_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Add the source's full ``passes`` and each size's ``quota`` for the final partial pass."""
    histogram = histogram.sort_by("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    source_size, target = (
        histogram[name][0].as_py() for name in ("source_size", "target")
    )
    passes, remainder = divmod(round(target), max(source_size, 1))
    source_seed = xxhash.xxh3_64_intdigest(histogram["source"][0].as_buffer(), seed)
    quotas = np.zeros_like(counts)
    is_nonempty = sizes > 0
    rng = np.random.default_rng(source_seed)
    quotas[is_nonempty] = fit_budget(
        sizes[is_nonempty], counts[is_nonempty], remainder, rng
    )
    result = histogram.select(["source", "size", "source_size", "target"])
    result = result.append_column("passes", pa.array(np.full(len(sizes), passes)))
    return result.append_column("quota", pa.array(quotas))
