"""Incremental updates to stored shift costs from the change feeds.

These jobs resume from the state in ``target`` and publish the costs together with the journal of
processed changes. Each change is therefore applied or quarantined exactly once, and late-arriving
changes take effect in sequence order: however a feed is delivered, the final costs match those of a
single batch. Rejected changes are appended to ``refused_bookings/<feed>`` with their reason.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, count_if

from plantledger.operators import ledger, pricing
from plantledger.operators.changes import accepted, get_quarantined_changes, refused
from plantledger.operators.costing import (
    DEFAULT_WAGE,
    join_ingredient_prices,
    unit_costs,
)
from plantledger.operators.joins import union_all
from plantledger.operators.key_filters import deduplicate_new_rows
from plantledger.plans.costing.posting import post_entries, reprice
from plantledger.schema import (
    PRODUCTION_CHANGES,
    ROSTER_CHANGES,
    SHIFT_KEY,
    SHIFTS,
    ChangeFeed,
)
from plantledger.session import run_concurrently
from plantledger.sources import journal
from plantledger.sources.dataset import Append, Dataset, Source
from plantledger.sources.journal import FEEDS, PendingChanges
from plantledger.sources.scratch import materialize, materialize_all, scratch_scope


@scratch_scope()
def apply_production_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply production inserts, updates and deletes to the stored costs, at the stored prices.

    Writes the updated ``shifts`` table and returns it with this run's addition and subtraction
    counts.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    due = PendingChanges.of(data, state, [PRODUCTION_CHANGES.name])
    (changes,) = due.changes.values()
    recipe_costs = materialize(
        unit_costs(state["ingredients_in_recipes"], state["ingredients"])
    )
    shifts = ledger.on_changed_days(state["shifts"], changes)
    entries = ledger.at_unit_cost(ledger.output_legs(changes, shifts, recipe_costs))
    return _book_feed(
        state, PRODUCTION_CHANGES, due, entries, "additions", "subtractions"
    )


@scratch_scope()
def apply_roster_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Apply roster inserts, moves and deletes to the stored costs.

    The wage is a whole number of cents, so nothing is rounded and the order does not matter. Writes
    the updated ``shifts`` table and returns it with this run's counts of wages added and removed.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    due = PendingChanges.of(data, state, [ROSTER_CHANGES.name])
    (changes,) = due.changes.values()
    entries = ledger.wage_entries(
        changes, ledger.on_changed_days(state["shifts"], changes), wage
    )
    return _book_feed(
        state, ROSTER_CHANGES, due, entries, "wages_added", "wages_removed"
    )


@scratch_scope()
def cost_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Replay the change history into a running cost per shift, using point-in-time prices.

    Writes one row per entry to ``cost_ledger``, and rejected changes with their reason to
    ``refused_entries/<feed>``. The stored costs are not modified. The ledger starts before the
    first change in the feeds, even if the source has already applied some of them.
    """
    data = Dataset.open(spark, source)
    state = data.into(target)
    opening_prices = journal.get_opening_prices(data)
    production_changes, roster_changes, price_changes = (data[name] for name in FEEDS)
    shifts = journal.get_opening_shifts(data)

    def validate_price_changes() -> tuple[DataFrame, DataFrame]:
        validated = materialize(pricing.screen_prices(price_changes, opening_prices))
        return materialize(pricing.price_moves(accepted(validated))), refused(validated)

    def validate_shift_changes() -> tuple[DataFrame, list[DataFrame]]:
        deduplicated = materialize_all(
            deduplicate_new_rows(production_changes, ["seq"]),
            deduplicate_new_rows(roster_changes, ["seq"]),
        )
        return _validate_entries(data, shifts, *deduplicated, wage)

    (price_moves, rejected_prices), (entries, rejected_changes) = run_concurrently(
        spark,
        lambda validate: validate(),
        [validate_price_changes, validate_shift_changes],
    )
    entries = ledger.priced(
        entries,
        join_ingredient_prices(data["ingredients_in_recipes"], opening_prices),
        price_moves,
    )
    posted = ledger.post_onto(entries.drop("sign", "recipe", "amount"), shifts)
    written = state.write(
        cost_ledger=posted.select("feed", "seq", "leg", *SHIFT_KEY, "delta", "balance"),
        **{
            f"refused_entries/{name}": df
            for name, df in zip(FEEDS, [*rejected_changes, rejected_prices])
        },
    )
    return written.publish()["cost_ledger"]


@scratch_scope()
def refresh_shift_costs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    through_seq: int | None = None,
    runs: int = 2,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Incrementally refresh the shift costs in ``target``, applying only pending changes.

    The backlog, limited to ``through_seq`` if given, is processed in ``runs`` batches of roughly
    equal size. Each batch resumes from the saved state and publishes costs, prices and the journal
    together, so an interruption loses at most one batch and never applies a change twice. For
    shifts affected by a late-arriving change, the subsequent entries are reposted.
    """
    if runs < 1:
        raise ValueError("at least one run is needed")
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    due = PendingChanges.of(data, state)
    seqs = union_all(changes.select("seq") for changes in due.changes.values())
    if through_seq is not None:
        seqs = seqs.filter(col("seq") <= through_seq)
    quantiles = [run / runs for run in range(1, runs + 1)]
    boundaries, max_seq = seqs.agg(
        approx_percentile("seq", quantiles), F.max("seq")
    ).first()
    if max_seq is not None:
        for lower_seq, upper_seq in pairwise(
            [None, *sorted({*boundaries[:-1], max_seq})]
        ):
            state = _book_increment(state, due.part(lower_seq, upper_seq), wage)
    return ledger.with_wide_cost(state["shifts"])


@scratch_scope()
def _book_increment(state: Dataset, due: PendingChanges, wage: Decimal) -> Dataset:
    production_changes, roster_changes, _ = due.changes.values()
    shifts = ledger.on_changed_days(state["shifts"], production_changes, roster_changes)
    entries, rejected_changes = _validate_entries(
        state, shifts, production_changes, roster_changes, wage
    )
    repricing = reprice(state, due)
    entries = ledger.priced(
        union_all([entries, repricing.overtaken]), repricing.lines, repricing.moves
    )
    rejected_by_feed = zip(FEEDS, [*rejected_changes, repricing.refused], strict=True)
    return state.write(
        **post_entries(state, entries, due.first_seq()),
        **repricing.writes,
        **due.record(),
        **{f"refused_bookings/{name}": Append(df) for name, df in rejected_by_feed},
    ).publish(due.marks() | journal.COSTS_OUT_OF_SYNC_MARK)


def _validate_entries(
    state: Dataset,
    shifts: DataFrame,
    production_changes: DataFrame,
    roster_changes: DataFrame,
    wage: Decimal,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the accepted ledger entries and the rejected changes of two deduplicated feeds.

    The entries are materialized, and production entries are not yet priced.
    """
    lines = join_ingredient_prices(
        state["ingredients_in_recipes"], state["ingredients"]
    )
    costable_recipes, wage_entries = materialize_all(
        lines.select("recipe").distinct(),
        ledger.wage_entries(roster_changes, shifts, wage),
    )
    production_entries = materialize(
        ledger.output_legs(production_changes, shifts, costable_recipes)
    )
    rejected_changes = [
        get_quarantined_changes(
            production_changes, PRODUCTION_CHANGES, production_entries
        ),
        get_quarantined_changes(roster_changes, ROSTER_CHANGES, wage_entries),
    ]
    return (
        union_all([accepted(production_entries), accepted(wage_entries)]),
        rejected_changes,
    )


def _book_feed(
    state: Dataset,
    feed: ChangeFeed,
    due: PendingChanges,
    validated: DataFrame,
    added_col: str,
    removed_col: str,
) -> DataFrame:
    """Post one feed's entries, and return all shifts with counts of the new entries by sign."""
    validated = materialize(validated)
    report_table = f"bookings/{feed.name}"
    entries = accepted(validated)
    is_addition = col("sign") > 0
    counts = count_if(is_addition).alias(added_col), count_if(~is_addition).alias(
        removed_col
    )
    # Only production entries are rounded, so only they have to be kept in sequence order.
    first_production_seq = due.first_seq(PRODUCTION_CHANGES.name)
    rejected_changes = get_quarantined_changes(due.changes[feed.name], feed, validated)
    state = state.write(
        **post_entries(state, entries, first_production_seq, feeds=["production"]),
        **due.record(),
        **{report_table: ledger.per_shift(entries, *counts)},
        **{f"refused_bookings/{feed.name}": Append(rejected_changes)},
    ).publish(due.marks() | journal.COSTS_OUT_OF_SYNC_MARK)
    key_cols = SHIFTS.key_columns
    shifts = ledger.with_wide_cost(state["shifts"]).join(
        state[report_table], key_cols, "left"
    )
    return shifts.fillna(0, [added_col, removed_col]).select(
        *key_cols, added_col, removed_col, "cost"
    )
