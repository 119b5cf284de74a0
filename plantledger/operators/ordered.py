"""Skew-tolerant window operations: running totals, previous and next values, and row numbering.

A window sends all rows of a partition key to one task. This module samples the input to find skewed
keys and range-partitions each into *blocks* of consecutive rows. Windows run within each block, and
one summary row per block carries results across block boundaries. Without skewed keys, it falls
back to a plain window.

All sort orders are ascending, with nulls first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from plantledger.operators.joins import estimate_shuffle_partitions

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.plantledger.blockRows"
MIN_BLOCK_ROWS = 30_000

# Caps the sample, the block boundary list and the broadcast summaries, regardless of input size.
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class BlockOrdering:
    """Partition keys and sort order for a window, plus the block boundaries that split skewed keys.

    ``large`` holds the hashes of skewed keys, and ``cuts`` their block boundaries as JSON, in
    ascending order. Both affect only how balanced the blocks are, never the result. An ordering
    sampled from one table can therefore be reused for another that has a similar key distribution
    and is expensive to compute. ``tasks`` is the shuffle partition count, set only when the input
    needs more partitions than the session is configured for.
    """

    keys: Sequence[str]
    order: Sequence[str]
    large: Sequence[int] = ()
    cuts: Sequence[str] = ()
    tasks: int | None = None

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BlockOrdering:
        """Build an ordering by counting and sampling the rows to detect any skewed keys."""
        unsplit = cls(keys, order)
        row_count = rows.count()
        block_rows = _target_block_rows(
            rows.sparkSession, row_count, is_one_group=not keys
        )
        if row_count <= block_rows:
            return unsplit
        stride = min(SAMPLES_PER_BLOCK, block_rows)
        # At most about MAX_BLOCKS * SAMPLES_PER_BLOCK rows, few enough to sort in one partition.
        sample = (
            rows.select(unsplit._position().alias("position"))
            .sample(fraction=stride / block_rows, seed=1)
            .repartition(1)
            .sortWithinPartitions("position")
            .select("position._key", to_json("position"))
            .collect()
        )
        candidates = sample[::stride]
        skewed_hashes = {
            prev[0] for prev, curr in pairwise(candidates) if prev[0] == curr[0]
        }
        boundaries = [
            position_json
            for key_hash, position_json in candidates
            if key_hash in skewed_hashes
        ]
        return cls(
            keys,
            order,
            sorted(skewed_hashes),
            boundaries,
            estimate_shuffle_partitions(rows.sparkSession, row_count),
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows if needed, so that the window sort does not spill.

        If any key is split, the rows must already have ``BLOCK_COLUMN``.
        """
        columns = [*self.keys, BLOCK_COLUMN] if self.cuts else self.keys
        return (
            rows.repartition(self.tasks, *columns) if self.tasks and columns else rows
        )

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``: 0 for unsplit keys, otherwise a positive ID increasing in sort order."""
        rows = rows.withColumn(BLOCK_COLUMN, lit(0))
        if not self.cuts:
            return rows
        rows = rows.withColumn("_position", when(self._is_large(), self._position()))
        position = col("_position")
        block_id = col(BLOCK_COLUMN)
        pivots_type = ArrayType(rows.schema["_position"].dataType)
        # Unroll the binary search into one column per step so that it stays in Spark codegen.
        for power in reversed(range(len(self.cuts).bit_length())):
            pivots_json = ",".join(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            pivot = get(from_json(lit(f"[{pivots_json}]"), pivots_type), block_id)
            rows = rows.withColumn(
                BLOCK_COLUMN, 2 * block_id + when(pivot <= position, 1).otherwise(0)
            )
        return rows.withColumn(
            BLOCK_COLUMN, block_id + position.isNotNull().cast("int")
        ).drop("_position")

    def running(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns computed over the ordered rows of each key.

        ``sums`` are running totals that include the current row and treat nulls as 0. ``previous``
        columns take the last non-null value before the current row. ``following`` columns take the
        next row's value, and their input may be null only on a key's first row.
        """
        keys = self.keys
        aggregates = _RunningAggregates(sums or {}, previous or {}, following or {})
        if not self.cuts:
            key_window = Window.partitionBy(*keys).orderBy(*self.order)
            return self.spread(rows).withColumns(aggregates.over(key_window))

        block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*self.order)
        partial_results = self.spread(self.with_block(rows)).withColumns(
            aggregates.over(block_window)
        )
        carryovers = (
            self.with_block(rows.filter(self._is_large()))
            .groupBy(*keys, BLOCK_COLUMN)
            .agg(*aggregates.summaries(self.order))
            .select(
                *keys, BLOCK_COLUMN, aggregates.from_other_blocks(keys).alias("_carry")
            )
        )
        carry = col("_carry")
        dtypes = dict(partial_results.dtypes)
        combined = {name: coalesce(name, carry[name]) for name in aggregates.neighbours}
        for name in aggregates.sums:
            combined[name] = (col(name) + zeroifnull(carry[name])).cast(dtypes[name])
        return (
            with_block_summary(partial_results, carryovers, keys)
            .withColumns(combined)
            .drop(BLOCK_COLUMN, "_carry")
        )

    def _key(self) -> Column:
        return xxhash64(lit(0), *self.keys)

    def _position(self) -> Column:
        return struct(self._key().alias("_key"), *self.order)

    def _is_large(self) -> Column:
        return self._key().isin(list(self.large))


def is_split_key() -> Column:
    """Return a predicate that is true for rows whose key is split into blocks."""
    return col(BLOCK_COLUMN) > 0


def block_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the block summaries of split keys (at most about ``MAX_BLOCKS`` rows)."""
    return Window.partitionBy(is_split_key(), *keys).orderBy(BLOCK_COLUMN)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: Mapping[str, Column],
) -> DataFrame:
    """Apply ``BlockOrdering.running`` to stored or materialized rows, which can be sampled directly."""
    return BlockOrdering.sampled(rows, keys, order).running(rows, **aggregates)


def with_block_summary(
    blocked_df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a summary with one row per block of a split key, so bounded by ``MAX_BLOCKS``."""
    # Joining on a struct is null-safe, which matches how a window groups null keys.
    block_key = struct(*keys, BLOCK_COLUMN)
    keyed_summary = summary.withColumn("_block_key", block_key).drop(
        *keys, BLOCK_COLUMN
    )
    keyed_rows = blocked_df.withColumn("_block_key", block_key)
    return keyed_rows.join(broadcast(keyed_summary), "_block_key", "left").drop(
        "_block_key"
    )


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    output_column: str = "ordinal",
    after: int = 0,
) -> DataFrame:
    """Add a consecutive global row number in the given sort order, starting at ``after + 1``."""
    numbered = running(rows, [], order, sums={output_column: lit(1)})
    return numbered.withColumn(output_column, col(output_column) + after)


def get_row_at(rows: DataFrame, order: Sequence[str], position: int) -> DataFrame:
    """Return the row at a 1-based position, if any. Only the block containing it is sorted."""
    blocked_df = BlockOrdering.sampled(rows, [], order).with_block(rows)
    target_block = (
        blocked_df.groupBy(BLOCK_COLUMN)
        .agg(count("*").alias("_size"))
        .withColumn(
            "_place",
            position - F.sum("_size").over(block_summary_window([])) + col("_size"),
        )
        .filter(col("_place").between(1, col("_size")))
    )
    return (
        blocked_df.join(broadcast(target_block), BLOCK_COLUMN)
        .withColumn(
            "_number",
            row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order)),
        )
        .filter(col("_number") == col("_place"))
        .select(*rows.columns)
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank.

    Spark applies the limit within each task before the shuffle, so skewed groups are safe. This
    holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= n)


def _target_block_rows(spark: SparkSession, row_count: int, is_one_group: bool) -> int:
    """Return the target block size: half the average rows per task, unless too small to justify a split."""
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        parallelism, estimate_shuffle_partitions(spark, row_count) or shuffle_partitions
    )
    default_size = max(row_count // (2 * num_tasks), MIN_BLOCK_ROWS)
    block_size = int(spark.conf.get(BLOCK_ROWS_SETTING, str(default_size)))
    if is_one_group:
        block_size = min(block_size, row_count // parallelism)
    return max(block_size, row_count // MAX_BLOCKS + 1)


@dataclass(frozen=True)
class _RunningAggregates:
    """Expressions for ``running``: window columns within a block and aggregates across blocks."""

    sums: Mapping[str, Column]
    previous: Mapping[str, Column]
    following: Mapping[str, Column]

    @property
    def neighbours(self) -> list[str]:
        return [*self.previous, *self.following]

    def over(self, window: WindowSpec) -> dict[str, Column]:
        cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            **{
                name: F.sum(zeroifnull(value)).over(cumulative)
                for name, value in self.sums.items()
            },
            **{
                name: _previous_non_null(value, window)
                for name, value in self.previous.items()
            },
            **{
                name: lead(value).over(window) for name, value in self.following.items()
            },
        }

    def summaries(self, order: Sequence[str]) -> list[Column]:
        def sort_key(value: Column) -> Column:
            return when(value.isNotNull(), struct(*order))

        return [
            *[F.sum(value).alias(name) for name, value in self.sums.items()],
            *[
                max_by(value, sort_key(value)).alias(name)
                for name, value in self.previous.items()
            ],
            *[
                min_by(value, sort_key(value)).alias(name)
                for name, value in self.following.items()
            ],
        ]

    def from_other_blocks(self, keys: Sequence[str]) -> Column:
        window = block_summary_window(keys)
        preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *[F.sum(name).over(preceding_blocks).alias(name) for name in self.sums],
            *[
                _previous_non_null(col(name), window).alias(name)
                for name in self.previous
            ],
            *[lead(name).over(window).alias(name) for name in self.following],
        )


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
