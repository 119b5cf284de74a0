"""Exact Jaccard similarity join on recipe ingredient sets, without an all-pairs comparison.

Recipes with identical sets are first deduplicated to one representative (the ``model`` column).
Candidate pairs come from prefix filtering: with ingredients ranked by ascending frequency, two sets
can only be similar if their prefixes overlap. Common ingredients rank last and so generate no
candidates (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008). Candidates are then verified against their full ingredient sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    xxhash64,
)

from plantledger.operators.joins import lookup, semi_join, tiled_join
from plantledger.operators.ordered import running
from plantledger.sources.scratch import materialize


def find_similar_pairs(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all recipe pairs whose ingredient sets have Jaccard similarity >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    recipes = materialize(_with_representative(lines))
    representatives = recipes.filter(col("recipe") == col("model"))
    set_members = lookup(lines, representatives, ["recipe"], "inner").select(
        "model", "size", "ingredient"
    )
    frequencies = set_members.groupBy("ingredient").agg(count("*").alias("uses"))
    set_members = materialize(lookup(set_members, frequencies, ["ingredient"]))

    identical_pairs = representatives.filter(col("copies") > 1).select(
        "model", "model", "size", "size"
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(set_members, threshold), set_members, threshold
    )
    matches = materialize(similar_pairs.union(identical_pairs))

    def alias_recipes(representative_alias: str, recipe_alias: str) -> DataFrame:
        return recipes.select(
            col("model").alias(representative_alias), col("recipe").alias(recipe_alias)
        )

    left_expanded = materialize(
        tiled_join(matches, alias_recipes("small", "a"), ["small"])
    )
    return (
        tiled_join(left_expanded, alias_recipes("large", "b"), ["large"])
        .filter((col("small") != col("large")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("recipe_a"),
            greatest("a", "b").alias("recipe_b"),
            "shared_count",
            "union_count",
        )
    )


def _with_representative(lines: DataFrame) -> DataFrame:
    """Return each recipe with its set's ``size``, number of ``copies`` and representative ``model``.

    The representative is the first recipe by name with that set. Sets are identified by a 128-bit
    fingerprint aggregated line by line, so no set is ever collected into an array.
    """
    fingerprint_columns = ["size", "low", "high"]
    fingerprints = lines.groupBy("recipe").agg(
        count("*").alias("size"),
        *[
            bit_xor(xxhash64(lit(name), "ingredient")).alias(name)
            for name in fingerprint_columns[1:]
        ],
    )
    representatives = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("recipe").alias("model"), count("*").alias("copies")
    )
    return lookup(fingerprints, representatives, fingerprint_columns).drop(
        "low", "high"
    )


def _generate_candidate_pairs(set_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of representatives that pass the prefix and positional filters.

    A pair passes if it would meet the threshold given full overlap from a shared ingredient onward.
    """
    ranked = running(
        set_members, ["model"], ["uses", "ingredient"], sums={"place": lit(1)}
    )
    size = col("size")
    suffix_size = col("size") - col("place") + 1

    def select_prefix(side: str, min_union_size: Column) -> DataFrame:
        return ranked.filter(
            _meets_threshold(suffix_size, min_union_size, threshold)
        ).select(
            "ingredient",
            col("model").alias(side),
            size.alias(f"{side}_size"),
            suffix_size.alias(f"{side}_rest"),
        )

    max_overlap = least("small_rest", "large_rest")
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered_pair = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    return (
        tiled_join(
            select_prefix("small", 2 * size - suffix_size),
            select_prefix("large", size),
            ["ingredient"],
        )
        .filter(
            is_ordered_pair
            & _meets_threshold(
                max_overlap, small_size + large_size - max_overlap, threshold
            )
        )
        .select("small", "large", (small_size + large_size).alias("sizes"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, set_members: DataFrame, threshold: Fraction
) -> DataFrame:
    small_sets = set_members.select(col("model").alias("small"), "ingredient")
    candidate_ingredients = tiled_join(materialize(candidates), small_sets, ["small"])
    shared_count = count("*")
    return (
        semi_join(
            candidate_ingredients,
            set_members.withColumnRenamed("model", "large"),
            ["large", "ingredient"],
        )
        .groupBy("small", "large")
        .agg(
            shared_count.alias("shared_count"),
            (first("sizes") - shared_count).alias("union_count"),
        )
        .filter(_meets_threshold(col("shared_count"), col("union_count"), threshold))
    )


def _meets_threshold(
    shared_count: Column, union_count: Column, threshold: Fraction
) -> Column:
    return shared_count * threshold.denominator >= union_count * threshold.numerator
