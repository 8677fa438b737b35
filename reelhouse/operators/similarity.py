"""An exact set similarity join that avoids comparing every pair with a shared element."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import add_row_numbers
from reelhouse.operators.skew import fan_out_join, salted_join
from reelhouse.scratch import materialize, releases_scratch


@releases_scratch
def similar_groups(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all group pairs ``a`` < ``b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``memberships`` holds distinct pairs of ``group`` and ``member`` and should be materialized.
    Groups with identical members are deduplicated for the search and expanded again at the end.
    """
    signatures = materialize(
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"), _fingerprint("member").alias("fingerprint"))
        .filter(F.col("size") >= min_size)
    )
    signature_cols = ["size", "fingerprint"]
    canonical_ids = signatures.groupBy(*signature_cols).agg(
        F.min("group").alias("set"), F.count("*").alias("copies")
    )
    group_to_set = materialize(
        salted_join(signatures, canonical_ids, signature_cols).drop("fingerprint")
    )
    distinct_sets = group_to_set.filter(F.col("group") == F.col("set")).drop("copies")
    elements = materialize(
        salted_join(memberships, distinct_sets, "group").drop("group")
    )

    pairs = _verify_candidates(
        materialize(_candidates(elements, threshold)), elements, threshold
    )
    for side in ("x", "y"):
        side_groups = group_to_set.select(
            F.col("set").alias(side), F.col("group").alias(f"{side}_group")
        )
        pairs = fan_out_join(side_groups, materialize(pairs), side)
    non_identical_pairs = pairs.select(
        F.least("x_group", "y_group").alias("a"),
        F.greatest("x_group", "y_group").alias("b"),
        "shared",
        "similarity",
    )
    return non_identical_pairs.unionByName(
        _identical_set_pairs(group_to_set.filter(F.col("copies") > 1))
    )


def _identical_set_pairs(duplicate_groups: DataFrame) -> DataFrame:
    """Generate each pair of groups with identical members exactly once.

    The groups are numbered and their range is bisected recursively. Two groups are joined only in
    the span that has one in its lower half and the other in its upper half.
    """
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("copies") - 1)) - 1)
    numbered = add_row_numbers(duplicate_groups, ["set"], ["group"], "place")
    halves = materialize(
        numbered.withColumn("level", F.explode(levels)).selectExpr(
            "group",
            "size",
            "struct(set, level, shiftright(place - 1, level + 1) AS number) AS span",
            "bit_get(place - 1, level) = 1 AS is_upper",
        )
    )
    lower = halves.filter("NOT is_upper").selectExpr(
        "span", "group AS a", "size AS shared"
    )
    upper = halves.filter("is_upper").selectExpr("span", "group AS b")
    return fan_out_join(lower, upper, "span").selectExpr(
        "a", "b", "shared", "1.0D AS similarity"
    )


def _fingerprint(member_col: str) -> Column:
    """Return an order-independent 128-bit set fingerprint that aggregates in constant space."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), member_col)).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    return F.struct(*hashes)


def _candidates(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of a smaller set ``x`` and a larger set ``y`` by prefix filtering.

    With elements sorted by ascending frequency, two similar sets must share an element in their
    prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Frequent elements sort last, so they rarely generate candidates.
    """
    frequencies = elements.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = salted_join(elements, frequencies, "member")
    ordered = add_row_numbers(
        with_frequency, ["set"], ["frequency", "member"], "position"
    )
    # ``rest`` counts this element and those after it: an upper bound on the remaining overlap.
    shared_elements = ordered.filter(F.col("frequency") > 1).select(
        "member", "set", "size", (F.col("size") - F.col("position") + 1).alias("rest")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    y_prefixes = materialize(
        shared_elements.filter(F.col("rest") * denominator >= F.col("size") * numerator)
    )
    x_prefixes = y_prefixes.filter(
        F.col("rest") * (numerator + denominator) >= F.col("size") * 2 * numerator
    )
    can_match = _meets_threshold(F.least("x_rest", "y_rest"), threshold)
    is_ordered = F.array("x_size", "x") < F.array("y_size", "y")
    pairs = fan_out_join(
        _rename_for_join_side(y_prefixes, "y"),
        _rename_for_join_side(x_prefixes, "x"),
        "member",
    )
    return (
        pairs.filter(can_match & is_ordered)
        .select("x", "y", "x_size", "y_size")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter candidates on exact overlap, counted by semi-joining the smaller set to the larger."""
    x_elements, y_elements = (
        elements.select(F.col("set").alias(side), "member") for side in ("x", "y")
    )
    overlaps = (
        fan_out_join(x_elements, candidates, "x")
        .join(y_elements, ["y", "member"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("x_size") + F.col("y_size") - F.col("shared")
    return overlaps.filter(_meets_threshold(F.col("shared"), threshold)).select(
        "x", "y", "shared", (F.col("shared") / union_size).alias("similarity")
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold, using integer arithmetic."""
    union_size = F.col("x_size") + F.col("y_size") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _rename_for_join_side(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"set": side, "size": f"{side}_size", "rest": f"{side}_rest"}
    )
