"""Test that parallel replay of a write log matches serial execution of its batches."""

import random
from decimal import Decimal

import pytest

from plantledger.plans.writes.deletes import delete_with_rules
from plantledger.plans.writes.replay import replay_write_log
from plantledger.schema import TABLES
from plantledger.sources.dataset import Dataset
from tests.datasets import make_small_plant
from tests.serial_database import SerialDatabase
from tests.support import (
    assert_same_rows,
    day,
    make_write_requests,
    collect_sorted_rows,
)


def assert_matches_serial_replay(spark, source, target):
    summary_df = replay_write_log(spark, source, target)
    result = Dataset.open(spark, target)
    serial_db = SerialDatabase(source)
    assert {
        row.batch_id for row in result["accepted_requests"].collect()
    } == serial_db.replay()
    for table in TABLES:
        assert_same_rows(result[table.name].collect(), serial_db.rows(table.name))
    expected_counts = [
        (table.name, len(serial_db.rows(table.name))) for table in TABLES
    ]
    assert collect_sorted_rows(summary_df, "table_name", "rows_after") == sorted(
        expected_counts
    )
    return result


def generate_conflicting_batches(seed):
    """Generate short, well-formed batches that repeatedly insert and delete the same few rows."""
    rng = random.Random(seed)
    statements = [
        *[("I", table.name) for table in TABLES],
        *[("I", "ingredients_in_recipes"), ("I", "production")] * 3,
        *[("I", "shifts"), ("I", "ingredients"), ("U", "ingredients_in_recipes")] * 2,
        *[
            ("D", name)
            for name in ("employees", "departments", "ingredients", "recipes")
        ],
        *[("D", "shifts")] * 3,
        ("U", "departments"),
    ]

    def generate_batch(batch_index):
        key_offset = batch_index // 150
        shared_fields = {
            "recipe": rng.choice(
                ["smoked ham", f"pie {key_offset}", f"pie {key_offset + 1}"]
            ),
            "department": rng.choice([1, 2, 3 + rng.randrange(1 + batch_index // 15)]),
            "date_text": str(day(4 + 3 * key_offset + rng.randrange(3))),
        }
        return [
            (
                *rng.choice(statements),
                {
                    **shared_fields,
                    "employee": rng.choice([None, *range(1, 8)]),
                    "name": rng.choice("ABC"),
                    "surname": "Finch",
                    "ingredient": rng.choice(["leg", "pepper", "sage"]),
                    "number_text": rng.choice(["0.25", "1.5", "7", "12.34"]),
                },
            )
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]

    return make_write_requests(*map(generate_batch, range(1200)))


def test_batches_see_only_writes_from_earlier_accepted_batches(spark, plant, target):
    pie = {"recipe": "pie"}
    shift = {"date_text": "04.08.2017", "department": 1}
    leg = {**pie, "ingredient": "leg"}
    onion = {**pie, "ingredient": "onion"}
    write_log = make_write_requests(
        [("I", "recipes", pie), ("D", "employees", {"employee": 1})],
        [
            ("I", "recipes", pie),
            ("I", "ingredients_in_recipes", {**leg, "number_text": "1"}),
        ],
        [("I", "recipes", pie)],
        [
            ("I", "ingredients_in_recipes", {**onion, "number_text": "1"}),
            ("I", "shifts", shift),
        ],
        [("I", "production", {**pie, **shift, "number_text": "2"})],
        [("D", "ingredients", onion)],
        [
            (
                "I",
                "production",
                {**pie, **shift, "date_text": "2017-08-03", "number_text": "2"},
            )
        ],
        [("D", "shifts", shift)],
    )
    result = assert_matches_serial_replay(
        spark, plant(write_requests=write_log), target
    )
    assert collect_sorted_rows(
        result["rejected_requests"].dropna(subset="rules"), "batch_id", "rules"
    ) == [
        (1, ["still_referred_to"]),
        (3, ["key_taken"]),
        (8, ["still_referred_to"]),
    ]
    assert collect_sorted_rows(result["shifts"])[2:] == [
        (day(3), 1, Decimal("278.65")),
        (day(4), 1, 17),
    ]


def test_statements_matching_no_rows_are_no_ops(spark, plant, target):
    tables = make_small_plant()
    nonexistent_fields = {
        "ingredient": "ghost",
        "recipe": "ghost pie",
        "number_text": "1",
    }
    tables_with_orphans = {
        "departments": [(1, "A", 8)],
        "ingredients_in_recipes": [
            *tables["ingredients_in_recipes"],
            ("ghost pie", "ghost", "1"),
        ],
        "workers_on_shifts": [*tables["workers_on_shifts"], (9, day(9), 1)],
    }
    write_log = make_write_requests(
        [
            ("D", "ingredients", nonexistent_fields),
            ("D", "recipes", nonexistent_fields),
        ],
        [("D", "employees", {"employee": 8})],
        [("D", "employees", {"employee": 9})],
        [("D", "shifts", {"date_text": "2017-08-09", "department": 1})],
        [("U", "departments", {"department": 7, "employee": 99})],
        [("U", "departments", {"employee": 99})],
        [("U", "ingredients_in_recipes", {"recipe": "pudding", "number_text": "1"})],
        [
            ("I", table, nonexistent_fields)
            for table in ("ingredients", "recipes", "ingredients_in_recipes")
        ],
    )
    source = plant(**tables_with_orphans, write_requests=write_log)
    before = Dataset.open(spark, source)
    after = assert_matches_serial_replay(spark, source, target)
    reasons = collect_sorted_rows(
        after["rejected_requests"].dropna(subset="rules"), "batch_id", "rules"
    )
    assert reasons == [(8, ["key_taken"])]
    assert all(
        collect_sorted_rows(after[table.name])
        == collect_sorted_rows(before[table.name])
        for table in TABLES
    )
    assert set(
        collect_sorted_rows(
            delete_with_rules(spark, source), "rows_deleted", "rows_changed"
        )
    ) == {(0, 0)}


@pytest.mark.parametrize("seed", [1, pytest.param(2, marks=pytest.mark.thorough)])
def test_interdependent_batches_match_serial_replay(spark, plant, target, seed):
    source = plant(
        departments=[(1, "A", 1), (2, "B", 2)],
        ingredients_in_recipes=[
            *make_small_plant()["ingredients_in_recipes"],
            ("smoked ham", "sage", "3"),
        ],
        write_requests=generate_conflicting_batches(seed),
    )
    assert_matches_serial_replay(spark, source, target)


@pytest.mark.thorough
@pytest.mark.parametrize("dataset", ["messy", "sample", "empty"])
def test_full_datasets_match_serial_replay(spark, request, target, dataset):
    assert_matches_serial_replay(spark, request.getfixturevalue(dataset), target)
