"""Bloom filter prefiltering, to avoid shuffling all of a large table for a selective join.

A key set too large to broadcast still fits in a Bloom filter at two bytes per key. The filter is a
table of eight-word blocks, and each key sets one bit in every word of one block. It has false
positives but no false negatives, so it is only used to select candidate rows for the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from plantledger.operators.joins import lookup, estimate_shuffle_partitions, union_all
from plantledger.sources.scratch import materialize

# Below this size, Spark broadcasts a materialized key set automatically.
MIN_KEYS = 10_000

# Below this size, shuffling full rows is faster than an extra pass over their keys.
MIN_ROWS = 10_000

KEYS_PER_BLOCK = 32

# Caps the filter's bit array at 32 MB. Beyond that capacity, the false positive rate rises.
MAX_BLOCKS = 2**19

_BLOOM_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(8)
}


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a superset of the rows matching the materialized ``keys``, without shuffling ``rows``."""
    probed = _try_bloom_probe(rows, keys, on)
    return rows if probed is None else probed.filter("_may_match").drop("_may_match")


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``prefilter_by_keys``, but apply the Bloom filter however few keys there are.

    Intended for rows that are about to be shuffled. Key types must match on both sides.
    """
    probed = _probe_bloom_filter(rows, on, _hashes(keys, on), keys.count())
    return probed.filter("_may_match").drop("_may_match")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an exact anti join of stored rows to materialized ``keys``, shuffling only candidate matches."""
    probed = _try_bloom_probe(rows, keys, on)
    if probed is None:
        return rows.join(keys, list(on), "left_anti")
    false_positives = probed.filter("_may_match").join(keys, list(on), "left_anti")
    return (
        probed.filter("_may_match IS NOT TRUE")
        .unionByName(false_positives)
        .drop("_may_match")
    )


def sparse_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` against a materialized table, shuffling only candidate matches.

    Intended for stored rows with a low match rate.
    """
    probed = _try_bloom_probe(rows, table, on)
    if probed is None:
        return lookup(rows, table, on)
    joined = lookup(probed.filter("_may_match"), table, on)
    return union_all([joined, probed.filter("_may_match IS NOT TRUE")]).drop(
        "_may_match"
    )


def deduplicate_new_rows(
    rows: DataFrame, on: Sequence[str], seen_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate stored rows by key, excluding keys that are already in ``seen_keys``.

    For a row with a unique key, usually only the key's hash is shuffled.
    """

    def deduplicate_exact(
        candidates: DataFrame, excluded_keys: DataFrame | None
    ) -> DataFrame:
        distinct = candidates.dropDuplicates(list(on))
        return (
            distinct
            if excluded_keys is None
            else distinct.join(excluded_keys, list(on), "left_anti")
        )

    if rows.count() < MIN_ROWS:
        return deduplicate_exact(rows, seen_keys)
    all_keys = (
        rows if seen_keys is None else rows.select(*on).union(seen_keys.select(*on))
    )
    duplicate_hashes = _find_duplicate_hashes(all_keys, on)
    count = duplicate_hashes.count()
    probed = _probe_bloom_filter(rows, on, duplicate_hashes, count)
    seen_candidates = (
        None
        if seen_keys is None
        else _probe_bloom_filter(seen_keys, on, duplicate_hashes, count).filter(
            "_may_match"
        )
    )
    deduplicated = deduplicate_exact(probed.filter("_may_match"), seen_candidates)
    return (
        probed.filter("_may_match IS NOT TRUE")
        .unionByName(deduplicated)
        .drop("_may_match")
    )


def find_duplicate_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the duplicate keys in stored rows. For most unique keys, only a hash is shuffled."""
    keys = rows.select(*on)
    if keys.count() >= MIN_ROWS:
        duplicate_hashes = _find_duplicate_hashes(keys, on)
        keys = _probe_bloom_filter(
            keys, on, duplicate_hashes, duplicate_hashes.count()
        ).filter("_may_match")
    return keys.groupBy(*on).count().filter("count > 1").drop("count")


def _find_duplicate_hashes(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Materialize and return each key ``_hash`` that occurs more than once in the stored rows."""
    hashes = _hashes(rows, on)
    num_partitions = estimate_shuffle_partitions(rows.sparkSession, rows.count())
    # Repartition first: keys are nearly all distinct, so map-side aggregation would only spill.
    partitioned = (
        hashes.repartition(num_partitions, "_hash")
        if num_partitions
        else hashes.repartition("_hash")
    )
    return materialize(
        partitioned.groupBy("_hash").count().filter("count > 1").select("_hash")
    )


def _hashes(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.select(xxhash64(*on).alias("_hash"))


def _try_bloom_probe(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Add ``_may_match`` to the rows, or return None if key types differ or there are too few keys."""
    # Equal values of different types have different hashes.
    if (
        rows.select(*on).dtypes != keys.select(*on).dtypes
        or (count := keys.count()) < MIN_KEYS
    ):
        return None
    return _probe_bloom_filter(rows, on, _hashes(keys, on), count)


def _probe_bloom_filter(
    rows: DataFrame, on: Sequence[str], hashes: DataFrame, count: int
) -> DataFrame:
    """Build a Bloom filter from ``count`` key hashes and probe it, adding ``_may_match`` to the rows."""
    block_id = pmod(
        xxhash64("_hash"), lit(min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    )
    bloom_filter = (
        hashes.withColumn("_filter_block", block_id)
        .repartition("_filter_block")
        .groupBy("_filter_block")
        .agg(
            *[
                expr(f"bit_or({mask})").alias(word)
                for word, mask in _BLOOM_MASK_EXPRS.items()
            ]
        )
    )
    may_match = expr(
        " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in _BLOOM_MASK_EXPRS.items()
        )
    )
    hashed = rows.withColumn("_hash", xxhash64(*on)).withColumn(
        "_filter_block", block_id
    )
    joined = hashed.join(broadcast(bloom_filter), "_filter_block", "left")
    return joined.select(*rows.columns, may_match.alias("_may_match"))
