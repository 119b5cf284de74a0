"""Streaming jobs that track production and roster activity rather than costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when, zeroifnull

from plantledger.functions.money import to_money, sum_kilos
from plantledger.operators import changes, ledger
from plantledger.operators.costing import join_ingredient_prices
from plantledger.operators.rules import select_keys
from plantledger.schema import (
    PRODUCTION_CHANGES,
    RECIPES,
    ROSTER,
    ROSTER_CHANGES,
    SHIFT_KEY,
    SHIFTS,
)
from plantledger.sources.dataset import Append, Dataset, Source, Upsert
from plantledger.sources.scratch import materialize, scratch_scope
from plantledger.streaming.runner import (
    DEFAULT_BATCHES,
    FeedStream,
    select_feed_changes,
)


def stream_daily_bookings(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``daily_bookings``: output booked and withdrawn per department and entry date."""
    dataset = Dataset.open(spark, source)
    key = ["entry_date", "department"]

    def aggregate_bookings(production_changes: DataFrame) -> DataFrame:
        is_booking = col("sign") > 0
        booked = zeroifnull(sum_kilos(when(is_booking, col("amount"))))
        withdrawn = zeroifnull(sum_kilos(when(~is_booking, col("amount"))))
        return (
            changes.legs(production_changes, PRODUCTION_CHANGES)
            .withColumn("entry_date", to_date("changed_at"))
            .groupBy(*key)
            .agg(
                count_if(is_booking).alias("bookings"),
                count_if(~is_booking).alias("withdrawals"),
                to_money(booked).alias("booked_amount"),
                to_money(withdrawn).alias("withdrawn_amount"),
                to_money(booked - withdrawn).alias("net_amount"),
            )
        )

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        batch_totals = materialize(aggregate_bookings(batch))
        combined = batch_totals.union(
            state.fetch("daily_bookings", batch_totals.select(*key))
        )
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in batch_totals.dtypes
            if name not in key
        ]
        upsert = Upsert(
            combined.groupBy(*key).agg(*sum_exprs), key, partition="entry_date"
        )
        return state.write(daily_bookings=upsert)

    stream = FeedStream("daily_bookings", dataset, target, batches)
    stream.start_with(
        daily_bookings=aggregate_bookings(dataset["production_changes"].limit(0))
    )
    state = stream.run_on_new_changes(
        ["production_changes"], process_batch, poll_seconds
    )
    return state["daily_bookings"]


@scratch_scope()
def stream_production_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate incoming production changes and return the rejected ones with their reasons.

    Each change is appended exactly once, to either ``clean_changes`` or ``quarantined_changes``.
    """
    dataset = Dataset.open(spark, source)
    priced_lines = join_ingredient_prices(
        dataset["ingredients_in_recipes"], dataset["ingredients"]
    )
    recipe_lookups = {
        "unknown_recipe": select_keys(dataset, RECIPES),
        "no_lines": materialize(priced_lines.select("recipe").distinct()),
    }

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        new_changes = select_feed_changes(batch, "production_changes")
        shift_tables = {
            SHIFTS.name: ledger.on_changed_days(dataset[SHIFTS.name], new_changes)
        }
        lookups = {"unknown_shift": select_keys(shift_tables, SHIFTS), **recipe_lookups}
        validated = changes.validate_changes(new_changes, PRODUCTION_CHANGES, lookups)
        return state.write(
            clean_changes=Append(changes.accepted(validated)),
            quarantined_changes=Append(changes.refused(validated)),
        )

    stream = FeedStream("production_quarantine", dataset, target, batches)
    empty_df = dataset["production_changes"].limit(0)
    stream.start_with(
        clean_changes=empty_df,
        quarantined_changes=changes.get_quarantined_changes(
            empty_df, PRODUCTION_CHANGES
        ),
    )
    state = stream.run_on_new_changes(
        ["production_changes"], process_batch, poll_seconds
    )
    return state["quarantined_changes"].select("seq", "op", "reason")


def stream_shift_headcount(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the roster and ``headcounts`` (workers per shift) from the roster feed.

    The streaming state tracks the highest seq of each booking, including deleted ones, so a late
    insert never restores a deleted booking. Both tables are partitioned by day.
    """
    dataset = Dataset.open(spark, source)

    def process_batch(state: Dataset, bookings: DataFrame) -> Dataset:
        is_deleted = col("department").isNull()
        old_rows = state.fetch(ROSTER.name, bookings.select(*ROSTER.key))
        new_rows = bookings.filter(~is_deleted)
        deltas = materialize(
            _compute_headcounts(old_rows, -1).union(_compute_headcounts(new_rows, 1))
        )
        counts = (
            deltas.union(state.fetch("headcounts", deltas.select(*SHIFT_KEY)))
            .groupBy(*SHIFT_KEY)
            .agg(F.sum("workers").alias("workers"))
        )
        return state.write(
            workers_on_shifts=Upsert(
                bookings, ROSTER.key, is_deleted, partition="shift_date"
            ),
            headcounts=Upsert(
                counts, SHIFT_KEY, col("workers") == 0, partition="shift_date"
            ),
        )

    stream = FeedStream("shift_headcount", dataset, target, batches)
    stream.start_with(headcounts=_compute_headcounts(stream.state[ROSTER.name], 1))
    bookings = changes.get_latest_values(stream.read("roster_changes"), ROSTER_CHANGES)
    return stream.run(bookings, process_batch, poll_seconds)["headcounts"]


def _compute_headcounts(roster: DataFrame, sign: int) -> DataFrame:
    return roster.groupBy(*SHIFT_KEY).agg((count("*") * sign).alias("workers"))
