"""Tests for the costing jobs against hand-calculated values for the small plant dataset."""

from decimal import Decimal

import pytest

from plantledger.plans.costing import booking
from plantledger.plans.costing.shifts import shift_cost
from plantledger.sources.dataset import Dataset
from tests.datasets import make_small_plant
from tests.support import (
    make_change_row,
    day,
    price,
    collect_sorted_rows,
    stop_at_publication,
)

FIRST, SECOND, THIRD = make_small_plant()["production"]


def costs(df, column="cost"):
    return [
        None if row[-1] is None else str(row[-1])
        for row in collect_sorted_rows(df, "*", column)
    ]


def test_shift_cost_writes_costs_recomputed_with_given_wage(spark, plant, target):
    source = plant()
    assert costs(shift_cost(spark, source)) == ["773.08", "511.74", "250.65"]
    shift_cost(spark, source, target, wage=Decimal("12.50"))
    assert costs(Dataset.open(spark, target)["shifts"]) == [
        "778.08",
        "514.24",
        "250.65",
    ]


def test_applying_changes_is_idempotent(spark, plant):
    source = plant(
        production_changes=[
            make_change_row(1, "U", FIRST, (*FIRST[:3], "100")),
            make_change_row(2, "U", SECOND, (day(2), 1, "smoked ham", SECOND[3])),
            make_change_row(3, "D", THIRD),
            make_change_row(4, "U", FIRST, (day(9), *FIRST[1:])),
        ],
        roster_changes=[make_change_row(5, "U", (2, day(1), 1), (2, day(3), 1))],
    )
    for _ in range(2):
        updated_df = booking.apply_production_changes(spark, source, source)
        assert costs(updated_df) == ["646.00", "1221.87", "0.00"]
    booking.apply_roster_changes(spark, source, source)
    refreshed_df = booking.refresh_shift_costs(spark, source, source)
    assert costs(refreshed_df) == ["636.00", "1221.87", "10.00"]
    rejected_df = Dataset.open(spark, source)["refused_bookings/production_changes"]
    assert collect_sorted_rows(rejected_df, "seq", "reason") == [(4, "unknown_shift")]


def test_ledger_handles_price_changes_ties_and_recipes_without_weight(
    spark, plant, target
):
    small_batch = (day(4), 1, "pudding", "0.25")
    tables = make_small_plant()
    source = plant(
        shifts=[*tables["shifts"], (day(4), 1, None)],
        ingredients_in_recipes=[
            *tables["ingredients_in_recipes"],
            ("broth", "onion", None),
        ],
        production_changes=[
            make_change_row(1, "I", new=small_batch),
            make_change_row(2, "D", small_batch),
            make_change_row(4, "D", THIRD),
            make_change_row(5, "I", new=(day(2), 1, "broth", "3")),
            make_change_row(7, "I", new=(day(2), 1, "air", "3")),
        ],
        price_changes=[price(2, "stock", "14"), price(3, "stock", "0")],
        roster_changes=[make_change_row(5, "I", new=(2, day(2), 1))],
    )
    ledger_df = booking.cost_ledger(spark, source, target)
    assert costs(ledger_df, "balance") == ["1.57", "0.01", "-63.66", None, "10.00"]
    dataset = Dataset.open(spark, target)
    rejected = [
        collect_sorted_rows(dataset[f"refused_entries/{feed}"], "seq", "reason")
        for feed in booking.FEEDS
    ]
    assert rejected == [[(7, "no_lines")], [], [(3, "not_positive")]]


def test_interrupted_refresh_resumes_from_committed_prices(spark, plant, target):
    source = plant(
        price_changes=[price(1, "stock", "14")],
        production_changes=[make_change_row(2, "D", THIRD)],
        roster_changes=[make_change_row(3, "D", (1, day(1), 1))],
    )
    with stop_at_publication(2), pytest.raises(InterruptedError):
        booking.refresh_shift_costs(spark, source, target, through_seq=2)
    assert ("stock", 14) in collect_sorted_rows(
        Dataset.open(spark, target)["ingredients"]
    )
    for _ in range(2):
        refreshed_df = booking.refresh_shift_costs(spark, source, target, runs=1)
        assert costs(refreshed_df) == ["763.08", "511.74", "-63.66"]
