"""Skew-tolerant joins.

None of these forces a broadcast without checking its size. Spark broadcasts a side that is below
its auto-broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

JOIN_METHODS = ("auto", "merge", "shuffle_hash")

# Rows per side in one tile of a many-to-many join, giving about a million output rows per tile.
TILE_ROWS = 1000

# Maximum fan-out (output rows per input row) for which Spark's default join partitioning suffices.
MAX_PLAIN_FAN_OUT = 64

# Limits for ``balanced_lookup``: broadcast rows, rows per task, and hot keys joined separately.
# A million narrow rows are roughly 10 MB of Parquet, Spark's default broadcast threshold.
MAX_BROADCAST_ROWS = 1_000_000
TASK_ROWS = 500_000
MAX_HOT_KEYS = 1000
_SAMPLE_ROWS = 100_000

# A task may process up to this multiple of ``TASK_ROWS`` on the streamed side of a join.
MAX_STREAMED_FACTOR = 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with unique keys in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A side that was just grouped or joined on the same key skips the shuffle, leaving a
    hot key in a single task. Adding a hash of the key to the join keys forces both sides to shuffle.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[name] != table_types[name] for name in on):
        raise TypeError(
            f"the columns {list(on)} must have the same types on both sides"
        )
    # The seed varies between joins, so two lookups on the same key do not share a shuffle either.
    seed = zlib.crc32(" ".join([*row_types, *table_types]).encode())
    # Hashes do not compress, so keep only two bytes per row.
    hash_expr = (
        f"xxhash64({seed}, {', '.join(map(_quote_identifier, on))}) & 65535 AS _route"
    )
    joined = rows.selectExpr("*", hash_expr).join(
        table.selectExpr("*", hash_expr), ["_route", *on], how
    )
    value_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [c for c in table_types if c not in on]
    )
    return joined.selectExpr(*map(_quote_identifier, [*row_types, *value_columns]))


def balanced_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a left or inner ``lookup`` against a narrow, materialized table with bounded task sizes.

    AQE splits a hot key only once it has millions of rows, and never adds partitions for the other
    keys. This function broadcasts a small table in full. For a larger one, it broadcasts only the
    hot keys found by sampling ``rows``. The remaining keys use a shuffle hash join with ``table`` as
    the build side, so ``rows`` is streamed rather than buffered.
    """
    if (key_count := table.count()) <= MAX_BROADCAST_ROWS:
        return lookup(rows, broadcast(table), on, how)
    if (row_count := rows.count()) <= TASK_ROWS:
        return lookup(rows, table, on, how)
    key_hash = xxhash64(*on)
    num_partitions = _estimate_lookup_partitions(
        rows.sparkSession, row_count, key_count
    )
    sample = rows.select(key_hash.alias("key")).sample(
        fraction=min(_SAMPLE_ROWS / row_count, 1.0), seed=1
    )
    hot_keys = (
        sample.groupBy("key").count().filter(col("count") > _SAMPLE_ROWS / MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys.collect()])
    hot_joined = lookup(rows.filter(is_hot), broadcast(table.filter(is_hot)), on, how)
    probe_side = rows.filter(~is_hot).repartition(num_partitions, *on)
    build_side = table.repartition(num_partitions, *on).hint("shuffle_hash")
    return hot_joined.unionByName(probe_side.join(build_side, list(on), how))


def broadcast_if_short(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table unless it exceeds ``MAX_BROADCAST_ROWS``."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def estimate_shuffle_partitions(spark: SparkSession, count: int) -> int | None:
    """Return the partitions needed to shuffle ``count`` rows, or None if the session setting suffices."""
    num_partitions = math.ceil(count / TASK_ROWS)
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``keys``."""
    return lookup(rows, keys, on, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys``. Null keys never match, so they are kept."""
    return lookup(rows, keys, on, "left_anti")


def with_match_flag(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the join key is in ``keys``, which must be distinct."""
    flagged = lookup(rows, keys.select(*on, lit(True).alias(flag_column)), on)
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())


def find_missing_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows`` that are not in ``keys``, ignoring keys with any null.

    The result is small for mostly valid data. Once materialized, it can flag rows without a shuffle.
    """
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every row.
    sides = rows.selectExpr(*on, "false AS _listed"), keys.selectExpr(
        *on, "true AS _listed"
    )
    all_keys = (
        union_all(sides).dropna().groupBy(*on).agg(bool_or("_listed").alias("_listed"))
    )
    return all_keys.filter("NOT _listed").select(*on)


def update_by_key(rows: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``updates``, including null values.

    ``updates`` must have one row per key. Unmatched updates are ignored.
    """
    value_columns = [name for name in updates.columns if name not in on]
    joined = lookup(rows, updates.select(*on, struct(*value_columns).alias("_new")), on)
    new = col("_new")
    updated = {
        name: when(new.isNotNull(), new[name]).otherwise(col(name))
        for name in value_columns
    }
    return joined.withColumns(updated).drop("_new")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting high fan-out keys to distribute the output evenly.

    AQE detects skew from a join's input, so it misses keys that are moderate on both sides but
    explode in the output. This function first counts rows per key on both sides. If such a key
    exists, its rows are salted into buckets on each side and every bucket pair (tile) is joined
    independently.
    """
    tagged_keys = union_all(
        [left.selectExpr(*on, "1 AS _left"), right.selectExpr(*on, "1 AS _right")]
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        *[F.count(side).alias(side) for side in ("_left", "_right")]
    )
    output_count, max_fan_out = key_counts.selectExpr(
        "sum(double(_left) * _right)", "max(double(_left) * _right / (_left + _right))"
    ).first()
    if not output_count or max_fan_out <= MAX_PLAIN_FAN_OUT:
        return left.join(right, list(on))

    bucket_counts = key_counts.withColumns(
        {s: ceil(col(s) / TILE_ROWS) for s in ("_left", "_right")}
    )
    bucket_counts = bucket_counts.filter("_left * _right > 1")

    def salt_and_replicate(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup(rows, bucket_counts, on)
            .fillna(1, [salt_column, replica_column])
            .withColumn(salt_column, pmod(xxhash64(*rows.columns), col(salt_column)))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
        )

    # Size partitions by output volume, targeting a few dozen full tiles each.
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(int(output_count / (32 * TILE_ROWS**2)), 2 * parallelism), 32 * parallelism
    )
    salted_keys = [*on, "_left", "_right"]
    return (
        salt_and_replicate(left, "_left", "_right")
        .repartition(num_partitions, *salted_keys)
        .join(
            salt_and_replicate(right, "_right", "_left").repartition(
                num_partitions, *salted_keys
            ),
            salted_keys,
        )
        .drop("_left", "_right")
    )


def join_by_method(
    left: DataFrame, right: DataFrame, on: Sequence[str], method: str
) -> DataFrame:
    """Run an inner join with the given join strategy. All strategies return the same rows.

    ``right`` is the build side of a hash join. With ``auto``, Spark broadcasts a side if it is small.
    """
    if method not in JOIN_METHODS:
        raise ValueError(
            f"unknown join method {method!r}; choose one of {JOIN_METHODS}"
        )
    return left.join(right if method == "auto" else right.hint(method), list(on))


def _estimate_lookup_partitions(spark: SparkSession, rows: int, keys: int) -> int:
    """Return the partition count for a lookup, given the number of input rows and lookup keys.

    Up to the bypass merge threshold, Spark writes shuffle output directly to disk. Above it, each
    map task first buffers its whole split in memory, so exceed it only to keep task sizes bounded.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_partitions = math.ceil(max(keys, rows / MAX_STREAMED_FACTOR) / TASK_ROWS)
    return max(min_partitions, min(math.ceil(rows / TASK_ROWS), bypass_threshold))


def _quote_identifier(name: str) -> str:
    return f"`{name}`"
