"""Streaming jobs that incrementally update shift costs.

The jobs start from the opening costs and prices, even if some feed changes have already been applied
to the source. Each batch reads only the days of the affected shifts. Cost tables have just one row
per shift and are partitioned by ``month``; ledger entries are partitioned by day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, trunc, zeroifnull

from plantledger.functions.money import to_cents_half_up, from_cents, to_money
from plantledger.operators import ledger, pricing
from plantledger.operators.changes import accepted
from plantledger.operators.costing import (
    DEFAULT_WAGE,
    join_ingredient_prices,
    unit_costs,
)
from plantledger.operators.joins import union_all
from plantledger.operators.rules import rename_from_roles
from plantledger.schema import SHIFT_KEY, SHIFTS
from plantledger.sources.dataset import Dataset, Source, Upsert
from plantledger.sources.journal import (
    FEEDS,
    build_log_upsert,
    get_opening_prices,
    get_opening_shifts,
)
from plantledger.sources.scratch import materialize, materialize_all, scratch_scope
from plantledger.streaming.runner import (
    DEFAULT_BATCHES,
    FeedStream,
    select_feed_changes,
)

_COST_KEY = ["month", *SHIFTS.key_columns]
_SHIFT_SCHEMA = "month date, date_of_shift date, department bigint"
_PRICE_HISTORY_SCHEMA = """seq bigint, ingredient string, old_price decimal(6,2), new_price decimal(6,2),
    changed_at timestamp_ntz, changed_on date"""
_ENTRIES_SCHEMA = """feed string, seq bigint, leg int, sign int, shift_date date, department bigint,
    opening decimal(18,2), recipe string, amount decimal(6,2), delta decimal(20,4)"""


@scratch_scope()
def stream_shift_cost(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``running_costs`` from the production and roster feeds, using the stored prices.

    Each leg is rounded half up independently, so a cost is an order-independent sum of its legs.
    As long as the cost stays positive, this is equivalent to rounding it after every leg.
    """
    dataset = Dataset.open(spark, source)
    all_shifts = get_opening_shifts(dataset)
    key = _COST_KEY
    recipe_costs = materialize(
        unit_costs(
            dataset["ingredients_in_recipes"], get_opening_prices(dataset)
        ).dropna()
    )

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        shifts = ledger.on_changed_days(all_shifts, batch)
        output_legs = ledger.output_legs(
            select_feed_changes(batch, "production_changes"), shifts, recipe_costs
        )
        wage_entries = ledger.wage_entries(
            select_feed_changes(batch, "roster_changes"), shifts, wage
        )
        entries = accepted(union_all([ledger.at_unit_cost(output_legs), wage_entries]))
        shift_totals = entries.groupBy(*SHIFT_KEY).agg(
            count("*").alias("new_legs"),
            from_cents(F.sum(to_cents_half_up(col("delta")))).alias("added"),
        )
        opening_expr = zeroifnull(to_money(first("cost"))).alias("opening")
        opening_costs = shifts.groupBy(*SHIFTS.key_columns).agg(opening_expr)
        deltas = materialize(
            _with_month(
                rename_from_roles(shift_totals, SHIFTS).join(
                    opening_costs, SHIFTS.key_columns
                )
            )
        )
        costs = deltas.join(
            state.fetch("running_costs", deltas.select(*key)), key, "left"
        ).select(
            *key,
            (zeroifnull("legs") + col("new_legs")).alias("legs"),
            to_money(coalesce("cost", "opening") + col("added")).alias("cost"),
        )
        return state.write(running_costs=Upsert(costs, key, partition="month"))

    stream = FeedStream("shift_cost", dataset, target, batches)
    stream.start_empty(
        running_costs=f"{_SHIFT_SCHEMA}, legs bigint, cost decimal(18,2)"
    )
    feeds = ["production_changes", "roster_changes"]
    return stream.run_on_new_changes(feeds, process_batch, poll_seconds)[
        "running_costs"
    ].drop("month")


@scratch_scope()
def stream_priced_shift_cost(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain exact ``priced_costs`` from all three feeds, using point-in-time prices.

    The job stores every ledger entry, the latest prices and the price history. Each batch prices
    its own entries, reprices stored entries that follow its price changes, and recomputes costs
    only for the affected shifts.
    """
    dataset = Dataset.open(spark, source)
    all_shifts = get_opening_shifts(dataset)
    opening_prices = get_opening_prices(dataset)
    recipe_lines = dataset["ingredients_in_recipes"]
    priced_recipes = materialize(
        join_ingredient_prices(recipe_lines, opening_prices).select("recipe").distinct()
    )

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        # Rows before the batch's minimum seq cannot change, and this filter skips the older files.
        min_seq = batch.agg(F.min("seq")).first()[0]
        if min_seq is None:
            return state
        is_recent = col("seq") >= min_seq
        production_changes, roster_changes, price_changes = (
            select_feed_changes(batch, feed) for feed in FEEDS
        )
        recent_history = state["price_history"].filter(is_recent)
        baseline_prices = pricing.before_moves(state["latest_prices"], recent_history)
        changes_to_replay = price_changes.union(
            pricing.as_price_changes(recent_history)
        )

        shifts = ledger.on_changed_days(all_shifts, batch)
        new_legs = accepted(
            ledger.output_legs(production_changes, shifts, priced_recipes)
        )
        new_legs = ledger.with_opening(new_legs, shifts)
        stale_entries = pricing.overtaken(
            state["priced_entries"].filter(is_recent), recipe_lines, price_changes
        )
        output_legs, wage_entries, valid_prices = materialize_all(
            new_legs.union(stale_entries.select(*new_legs.columns)),
            ledger.with_opening(
                accepted(ledger.wage_entries(roster_changes, shifts, wage)), shifts
            ),
            accepted(pricing.screen_prices(changes_to_replay, baseline_prices)),
        )
        price_moves = pricing.price_moves(valid_prices, "changed_at")
        priced_legs = pricing.with_unit_cost_as_of(
            output_legs,
            join_ingredient_prices(recipe_lines, baseline_prices),
            price_moves,
        )
        entries = union_all([ledger.at_unit_cost(priced_legs), wage_entries])
        state = state.write(
            priced_entries=Upsert(entries, ledger.ENTRY_KEY, partition="shift_date"),
            price_history=build_log_upsert(price_moves),
            latest_prices=Upsert(pricing.after_moves(price_moves), ["name"]),
        )
        return _recompute_costs(
            state, union_all([output_legs, wage_entries]).select(*SHIFT_KEY).distinct()
        )

    stream = FeedStream("priced_shift_cost", dataset, target, batches)
    stream.start_with(latest_prices=opening_prices)
    stream.start_empty(
        priced_costs=f"{_SHIFT_SCHEMA}, cost decimal(18,2)",
        priced_entries=_ENTRIES_SCHEMA,
        price_history=_PRICE_HISTORY_SCHEMA,
    )
    state = stream.run_on_new_changes(list(FEEDS), process_batch, poll_seconds)
    return state["priced_costs"].drop("month")


def _recompute_costs(state: Dataset, shift_keys: DataFrame) -> Dataset:
    posted_entries = ledger.post(materialize(state.fetch("priced_entries", shift_keys)))
    costs = _with_month(ledger.per_shift(posted_entries, ledger.closing_cost()))
    return state.write(priced_costs=Upsert(costs, _COST_KEY, partition="month"))


def _with_month(shifts: DataFrame) -> DataFrame:
    return shifts.withColumn("month", trunc(SHIFTS.day, "month"))
