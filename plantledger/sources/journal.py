"""Track which feed changes have already been applied to a snapshot's costs and prices.

Changes can arrive late or more than once, so the highest seq alone does not identify what has been
processed. Every job that updates costs or prices from the feeds also publishes:

- ``handled_files/<feed>``: each fully processed input file, which will not be read again;
- ``handled/<feed>``: the seq of each change that was applied or quarantined;
- ``booked_entries``: each cost entry, with the net change to its shift's cost (``gain``) and
  whether that cost was previously null (``was_null``);
- ``price_log``: each accepted price update, with the old and new price.

The last two allow a snapshot to be *rolled back*. A late change is applied by rolling back the
affected shifts and reposting their later entries. A job that replays a feed first rolls back to the
start of that feed, so nothing is double-counted. Entries are partitioned by shift date and changes
by change date, so a run touches only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from plantledger.functions.money import to_money
from plantledger.operators.joins import lookup, union_all, anti_join
from plantledger.operators.key_filters import deduplicate_new_rows
from plantledger.operators.ledger import ENTRY_KEY, ENTRY_ORDER
from plantledger.operators.pricing import as_price_changes, before_moves
from plantledger.operators.rules import rename_from_roles, rename_to_roles, on_days_of
from plantledger.schema import SHIFT_KEY, SHIFTS
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Append, Change, Dataset, Upsert, create_empty_df
from plantledger.sources.scratch import materialize

FEEDS = ("production_changes", "roster_changes", "price_changes")
ENTRIES, PRICE_LOG = "booked_entries", "price_log"

# Flags a snapshot in which a feed was applied to the rows but not the costs, or vice versa.
COSTS_OUT_OF_SYNC_MARK = {"rows_and_costs_apart": 1}

_PARTITION_COLUMN = "changed_on"
_SCHEMAS = {
    ENTRIES: """seq bigint, feed string, leg int, sign int, shift_date date, department bigint,
        recipe string, amount decimal(6,2), delta decimal(20,4), gain decimal(18,2),
        was_null boolean""",
    PRICE_LOG: """seq bigint, ingredient string, old_price decimal(6,2), new_price decimal(6,2),
        changed_at timestamp_ntz""",
}


@dataclass(frozen=True)
class PendingChanges:
    """Each feed's unprocessed ``changes``, deduplicated and materialized.

    ``files`` lists the input files that are fully processed once these changes are applied.
    """

    changes: Mapping[str, DataFrame]
    files: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls, dataset: Dataset, state: Dataset, feeds: Sequence[str] = FEEDS
    ) -> PendingChanges:
        """Read the changes in the given feeds that ``state`` has not applied or quarantined."""
        results = run_concurrently(
            state.spark, lambda feed: _read_pending_changes(dataset, state, feed), feeds
        )
        changes, files = (dict(zip(feeds, dfs, strict=True)) for dfs in zip(*results))
        return cls(changes, files)

    def first_seq(self, *feeds: str) -> int | None:
        """Return the lowest seq in the given feeds (default: all), or None if they are empty."""
        seq_ranges = [
            seq_range
            for feed, seq_range in self._spans.items()
            if feed in (feeds or self.changes)
        ]
        return min((min_seq for min_seq, _ in seq_ranges), default=None)

    def part(self, after_seq: int | None, through_seq: int) -> PendingChanges:
        """Return the changes in ``(after_seq, through_seq]``; earlier ones must be processed."""
        seq = col("seq")
        in_range = (
            seq <= through_seq
            if after_seq is None
            else seq.between(after_seq + 1, through_seq)
        )
        is_last_batch = all(
            max_seq <= through_seq for _, max_seq in self._spans.values()
        )
        changes = {feed: df.filter(in_range) for feed, df in self.changes.items()}
        return PendingChanges(changes, self.files if is_last_batch else {})

    def record(self) -> dict[str, Change]:
        """Return the writes that record these changes and files as processed."""
        seqs = {
            feed: self.changes[feed].select("seq", "changed_at") for feed in self._spans
        }
        return {
            **{f"handled/{feed}": build_log_upsert(df) for feed, df in seqs.items()},
            **{f"handled_files/{feed}": Append(df) for feed, df in self.files.items()},
        }

    def marks(self) -> dict[str, int]:
        """Return the watermarks to publish with ``record``: each non-empty feed's highest seq."""
        return {
            _seq_watermark_key(feed): max_seq
            for feed, (_, max_seq) in self._spans.items()
        }

    @cached_property
    def _spans(self) -> dict[str, tuple[int, int]]:
        seqs = union_all(
            df.select(lit(feed).alias("feed"), "seq")
            for feed, df in self.changes.items()
        )
        seq_ranges = seqs.groupBy("feed").agg(F.min("seq"), F.max("seq")).collect()
        return {feed: (min_seq, max_seq) for feed, min_seq, max_seq in seq_ranges}


class RollbackResult(NamedTuple):
    """The ``shifts`` on the affected dates after a rollback, and the reversed ``entries``."""

    shifts: DataFrame
    entries: DataFrame


def build_log_upsert(df: DataFrame, key_columns: Sequence[str] = ("seq",)) -> Upsert:
    """Build an upsert into a log table that is partitioned by change date."""
    return Upsert(with_change_date(df), key_columns, partition=_PARTITION_COLUMN)


def with_change_date(df: DataFrame) -> DataFrame:
    """Add ``changed_on``, the date of each change and the partition column of the log tables."""
    return df.withColumn(_PARTITION_COLUMN, to_date("changed_at"))


def build_journal_upsert(posted_entries: DataFrame) -> Upsert:
    """Build the journal upsert for posted entries. Entries with a null ``gain`` are deleted."""
    empty_df = create_empty_df(posted_entries.sparkSession, _SCHEMAS[ENTRIES])
    entries = union_all([empty_df, posted_entries]).select(*empty_df.columns)
    return Upsert(entries, ENTRY_KEY, isnull("gain"), "shift_date")


def roll_back_entries(
    state: Dataset, affected_shifts: DataFrame, to_seq: int | None, feeds: Sequence[str]
) -> RollbackResult:
    """Reverse the given feeds' entries in each affected shift, from its lowest ``seq`` onward.

    ``to_seq`` must not exceed the lowest ``seq`` in ``affected_shifts``. If it is None, nothing is
    rolled back.
    """
    is_affected_day = on_days_of(affected_shifts)
    min_seqs = affected_shifts.groupBy(*SHIFT_KEY).agg(F.min("seq").alias("since"))
    later_entries = read_entries_since(state, to_seq).filter(
        is_affected_day & col("feed").isin(*feeds)
    )
    reversed_entries = (
        lookup(later_entries, min_seqs, SHIFT_KEY, "inner")
        .filter("seq >= since")
        .drop("since")
    )
    if has_reached_seq(state, to_seq):
        reversed_entries = materialize(reversed_entries)
    shifts = rename_to_roles(state["shifts"], SHIFTS).filter(is_affected_day)
    return RollbackResult(
        _reverse_cost_deltas(shifts, reversed_entries),
        reversed_entries.drop("gain", "was_null"),
    )


def read_entries_since(state: Dataset, seq: int | None) -> DataFrame:
    """Return the journal entries from ``seq`` onward, or no rows if ``seq`` is None."""
    return _read_log_since(state, ENTRIES, seq)


def roll_back_prices(state: Dataset, to_seq: int | None) -> tuple[DataFrame, DataFrame]:
    """Return the price list as of just before ``to_seq``, and the price changes rolled back."""
    price_updates = _read_log_since(state, PRICE_LOG, to_seq)
    return before_moves(state["ingredients"], price_updates), as_price_changes(
        price_updates
    )


def get_opening_shifts(dataset: Dataset) -> DataFrame:
    """Return the shifts with their costs rolled back to the start of the dataset's feeds."""
    if ENTRIES not in dataset:
        return dataset["shifts"]
    entries = read_entries_since(
        dataset, first_seq(dataset["production_changes"], dataset["roster_changes"])
    )
    return _reverse_cost_deltas(rename_to_roles(dataset["shifts"], SHIFTS), entries)


def get_opening_prices(dataset: Dataset) -> DataFrame:
    """Return the price list rolled back to the start of the dataset's price feed."""
    if PRICE_LOG not in dataset:
        return dataset["ingredients"]
    return roll_back_prices(dataset, first_seq(dataset["price_changes"]))[0]


def first_seq(*changes: DataFrame) -> int | None:
    """Return the lowest seq among the changes, or None if there are none."""
    return union_all(df.select("seq") for df in changes).agg(F.min("seq")).first()[0]


def has_reached_seq(state: Dataset, seq: int | None) -> bool:
    """Return whether any feed's watermark is at or past ``seq``."""
    return seq is not None and any(
        state.marks.get(_seq_watermark_key(feed), seq - 1) >= seq for feed in FEEDS
    )


def _read_pending_changes(
    dataset: Dataset, state: Dataset, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Read only a feed's unprocessed files, and return the new changes and the list of files."""
    spark, table = state.spark, dataset.tables[feed]
    files_df = spark.read.format("binaryFile").load(list(table.paths)).drop("content")
    if (processed_files_table := f"handled_files/{feed}") in state:
        files_df = anti_join(files_df, state[processed_files_table], files_df.columns)
    new_files = files_df.toArrow()
    changes = spark.read.schema(table.schema).parquet(*new_files["path"].to_pylist())
    processed_seqs = None
    if (processed_seqs_table := f"handled/{feed}") in state:
        processed_seqs = (
            state.tables[processed_seqs_table]
            .on_days_of(with_change_date(changes))
            .read(spark)
        )
    new_changes = materialize(deduplicate_new_rows(changes, ["seq"], processed_seqs))
    return new_changes, spark.createDataFrame(new_files, files_df.schema)


def _reverse_cost_deltas(shifts: DataFrame, entries: DataFrame) -> DataFrame:
    """Subtract the entries' cost deltas from the shifts, preserving costs posted by other jobs.

    ``shifts`` must use role names for its columns.
    """
    shift_deltas = entries.groupBy(*SHIFT_KEY).agg(
        F.sum("gain").alias("gain"),
        min_by("was_null", struct(*ENTRY_ORDER)).alias("was_null"),
    )
    remaining_cost = zeroifnull("cost") - col("gain")
    cost = when(col("was_null") & (remaining_cost == 0), None).otherwise(
        coalesce(remaining_cost, "cost")
    )
    joined_df = shifts.join(shift_deltas, list(SHIFT_KEY), "left")
    return rename_from_roles(
        joined_df.select(*SHIFT_KEY, to_money(cost).alias("cost")), SHIFTS
    )


def _read_log_since(state: Dataset, name: str, seq: int | None) -> DataFrame:
    if name in state and has_reached_seq(state, seq):
        return state[name].filter(col("seq") >= seq)
    return create_empty_df(state.spark, _SCHEMAS[name])


def _seq_watermark_key(feed: str) -> str:
    return f"last_seq/{feed}"
