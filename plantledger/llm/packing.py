"""Bin-pack document pieces into training sequences and report the optimality gap.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Lower
bounds from dual feasible functions then prove its sequence count optimal or show a gap. Partitions
with a gap contribute their least-filled sequences to a pool, optimal ones contribute at most one
partial sequence, and the pool is repacked as a new partition. This repeats on progressively fewer
pieces until one pool remains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from plantledger.llm.arrays import lengths_to_offsets
from plantledger.llm.tables import join_lookup
from plantledger.operators.joins import union_all
from plantledger.sources.scratch import materialize, scratch_scope

_PLACEMENTS_SCHEMA = (
    "item long, length long, partition long, sequence_id long, offset long, "
    "partition_gap long, is_offered boolean"
)
_STAIRCASE_STEPS = 20


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 20_000,
    pool_size: int = 16,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` by bin-packing on ``length``.

    ``partition`` identifies the pieces that were last packed together, and ``partition_gap`` is
    their sequence count minus its lower bound: 0 proves that their packing is optimal. Up to
    ``pool_size`` partitions exchange pieces at a time.

    Every row is placed, including duplicates, and ties in length are broken by row order. Rows
    whose length is null or outside 1 to ``capacity`` get nulls. Other columns pass through, but
    any that share a name with an output column are overwritten.
    """
    if pool_size < 2:
        raise ValueError("a pool needs at least two partitions")
    with scratch_scope() as materialize_result:
        indexed_cols = struct("*").alias("row"), monotonically_increasing_id().alias(
            "item"
        )
        indexed_df = materialize_result(pieces.select(*indexed_cols))
        initial_sequence_id = col("item").alias("sequence_id")
        pending_df = indexed_df.select(
            "item", col("row.length").cast("long").alias("length"), initial_sequence_id
        )
        pending_df = pending_df.where(col("length").between(1, capacity))
        n_partitions = max(-(-pending_df.count() // partition_pieces), 1)
        pending_df = pending_df.withColumn("partition", xxhash64("item"))

        finalized_dfs, partition_offset = [], 0
        while n_partitions:
            packer = _PartitionPacker(
                capacity, partition_pieces // pool_size if n_partitions > 1 else 0
            )
            partition_id = pmod("partition", lit(n_partitions)) + partition_offset
            grouped = pending_df.withColumn("partition", partition_id).groupBy(
                "partition"
            )
            packed_df = materialize(
                grouped.applyInPandas(lambda pdf: packer.pack(pdf), _PLACEMENTS_SCHEMA)
            )
            finalized_dfs.append(packed_df.where("NOT is_offered"))
            pending_df = packed_df.where("is_offered")
            partition_offset += n_partitions
            n_partitions = -(-n_partitions // pool_size) if n_partitions > 1 else 0
        placements_df = materialize_result(
            union_all(finalized_dfs).drop("length", "is_offered")
        )

    row = col("row")
    for name in ("sequence_id", "offset", "partition", "partition_gap"):
        row = row.withField(name, col(name))
    return (
        join_lookup(indexed_df, placements_df, ["item"])
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, the ``doc_ids`` and the ``offsets`` per ``sequence_id``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    placed_df = packed_df.where("sequence_id IS NOT NULL")
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return placed_df.groupBy("sequence_id").agg(
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, identified by the index of the first item placed in that bin."""
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    for index in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[index])
        position = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(position) if position < len(open_bins) else (capacity, index)
        )
        bin_ids[index] = bin_id
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths that fit in one bin to values that also fit. The mapped
    total divided by the mapped capacity is therefore a lower bound, and the tightest bound across
    several such functions is returned.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    return max(
        int(np.max(-(-totals // mapped_capacity)))
        for totals, mapped_capacity in _dual_feasible_totals(counts)
    )


def _dual_feasible_totals(counts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield mapped totals and capacities for the two families of Fekete and Schepers (2001)."""
    capacity = len(counts) - 1
    sizes = np.arange(len(counts))
    # Lengths below a threshold map to 0, and lengths above capacity - threshold map to a full bin.
    pieces_below = lengths_to_offsets(counts)
    tokens_below = lengths_to_offsets(counts * sizes)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    n_large = pieces_below[-1] - pieces_below[high]
    yield tokens_below[high] - tokens_below[low] + capacity * n_large, capacity
    # Lengths are rounded down to steps of 1 / (k + 1) of a bin, and each step counts as 1 / k.
    for k in range(1, _STAIRCASE_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield counts @ np.where(remainder == 0, steps * k, steps * (k + 1)), k * (k + 1)


@dataclass(frozen=True)
class _PartitionPacker:
    """Packs one partition and flags up to ``allowance`` pieces for repacking in the next pool."""

    capacity: int
    allowance: int

    def pack(self, pieces: pd.DataFrame) -> pd.DataFrame:
        """Repack the pieces, keeping their current sequences unless repacking needs fewer."""
        pieces = pieces.sort_values(
            ["length", "item"], ascending=[False, True], ignore_index=True
        )
        if self._gap(pieces):
            bin_ids = best_fit_decreasing(pieces.length.values, self.capacity)
            new_sequence_ids = pieces["item"].values[bin_ids]
            if len(set(new_sequence_ids)) < pieces.sequence_id.nunique():
                pieces["sequence_id"] = new_sequence_ids
        lengths = pieces.groupby("sequence_id").length
        underfilled = (
            lengths.agg(["sum", "size"])
            .query(f"sum < {self.capacity}")
            .sort_values("sum")
        )
        underfilled = underfilled if self._gap(pieces) else underfilled.head(1)
        is_offered = pieces.sequence_id.isin(
            underfilled.index[underfilled["size"].cumsum() <= self.allowance]
        )
        return pieces.assign(
            offset=lengths.cumsum() - pieces.length,
            partition_gap=self._gap(pieces[~is_offered]),
            is_offered=is_offered,
        )

    def _gap(self, pieces: pd.DataFrame) -> int:
        return pieces.sequence_id.nunique() - bin_count_lower_bound(
            pieces.length.values, self.capacity
        )
