"""Tests that generated data has the expected distributions and is deterministic for a seed."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

from plantledger.plans import generation
from plantledger.plans.costing.shifts import shift_cost_drift
from plantledger.plans.rebuild import rebuild_and_report
from plantledger.plans.reports.positions import random_pick
from plantledger.schema import TABLES
from plantledger.sources.dataset import Dataset
from tests.support import (
    make_write_requests,
    collect_sorted_rows,
    run_duckdb_query,
    write_dataset,
)

PLANT_ROW_COUNTS = {
    "employees": 50,
    "departments": 5,
    "ingredients": 128,
    "recipes": 128,
    "ingredients_in_recipes": 1280,
    "shifts": 100,
    "production": 5000,
    "workers_on_shifts": 50,
}


def assert_distribution_not_skewed(values, expected_cardinality, max_share):
    counts = Counter(values)
    assert len(counts) == expected_cardinality
    assert max(counts.values()) <= max_share * counts.total()


def assert_uniform_amounts(amounts):
    assert (min(amounts), max(amounts)) == (Decimal("0.01"), Decimal("9.99"))
    assert abs(mean(amounts) - 5) <= 15 / math.sqrt(len(amounts))
    assert len(set(amounts)) >= 900


def test_generate_employees(spark, sample):
    ids, names, surnames, phones = zip(
        *collect_sorted_rows(generation.generate_employees(spark, sample))
    )
    assert [(len(ids),)] == run_duckdb_query(sample, "SELECT count(*) FROM employees")
    assert ids == tuple(range(1, len(ids) + 1))
    assert_distribution_not_skewed(names, 20, 0.12)
    assert_distribution_not_skewed(surnames, 17, 0.12)
    assert all(re.fullmatch("[5-8][0-9]{8}", phone) for phone in phones)
    assert abs(mean(map(int, phones)) / 700_000_000 - 1) < 0.04


def test_generate_ingredients(spark, empty):
    _, names, prices = zip(
        *collect_sorted_rows(
            generation.generate_ingredients(spark, empty, count=20_000)
        )
    )
    assert len(set(names)) == 20_000
    assert all(re.fullmatch("[A-Z]{16}", name) for name in names)
    for position in range(16):
        assert_distribution_not_skewed([name[position] for name in names], 26, 0.05)
    assert Decimal("0.01") <= min(prices) <= max(prices) <= Decimal("99.99")
    assert abs(mean(prices) - 50) < 1


def test_generate_recipes(spark, sample):
    rows = collect_sorted_rows(generation.generate_recipes(spark, sample))
    meats, styles, numbers = zip(*[name.split(" ") for _, name in rows])
    assert list(numbers) == [str(ordinal) for ordinal, _ in rows]
    assert_distribution_not_skewed(meats, 6, 0.3)
    assert_distribution_not_skewed(styles, 8, 0.3)


def test_manager_sampling_is_uniform_despite_id_gaps(spark, tmp_path, empty):
    employees = [(id_, "Ivy", "Moss", None) for id_ in (1, 2, 3, 10**12)]
    source = write_dataset(tmp_path, employees=employees)
    _, names, managers = zip(
        *collect_sorted_rows(generation.generate_departments(spark, source, count=4000))
    )
    assert "".join(names) == "ABCDE" * 800
    assert_distribution_not_skewed(managers, 4, 0.28)
    assert collect_sorted_rows(
        generation.generate_departments(spark, empty, count=1)
    ) == [(1, "A", None)]


def test_generate_shifts(spark, sample, empty):
    dates, departments, costs = zip(
        *collect_sorted_rows(generation.generate_shifts(spark, sample))
    )
    assert list(dates) == [
        date(2017, 1, 2) + timedelta(offset) for offset in range(100)
    ]
    assert {(id_,) for id_ in departments} <= set(
        run_duckdb_query(sample, "SELECT id FROM departments")
    )
    assert len(set(departments)) > 30
    assert set(costs) == {None}
    assert generation.generate_shifts(spark, empty).isEmpty()


def test_generate_roster_assigns_earliest_shifts_to_every_employee(spark, sample):
    calendar = run_duckdb_query(
        sample,
        "SELECT date_of_shift, min(department) FROM shifts GROUP BY 1 ORDER BY 1",
    )
    rows = collect_sorted_rows(generation.generate_roster(spark, sample))
    shift_counts = Counter(row[0] for row in rows)
    assert [(id_,) for id_ in shift_counts] == run_duckdb_query(
        sample, "SELECT id FROM employees ORDER BY id"
    )
    assert rows == [
        (id_, i + 1, *calendar[i])
        for id_ in shift_counts
        for i in range(shift_counts[id_])
    ]
    assert abs(mean(shift_counts.values()) - 50.5) <= 150 / math.sqrt(len(shift_counts))


def test_generate_production_assigns_first_n_recipes_to_every_shift(spark, sample):
    rows = collect_sorted_rows(generation.generate_production(spark, sample, recipes=3))
    assert [row[:3] for row in rows] == run_duckdb_query(
        sample,
        """SELECT date_of_shift, department, unnest((SELECT min(name, 3) FROM recipes))
           FROM shifts ORDER BY ALL""",
    )
    assert_uniform_amounts([row[3] for row in rows])


def test_generate_bom_uses_first_n_ingredients_within_name_length_limit(spark, sample):
    rows = collect_sorted_rows(generation.generate_bom(spark, sample, lines=40))
    assert [row[:2] for row in rows] == run_duckdb_query(
        sample,
        """SELECT name, unnest((SELECT min(name, 40) FROM ingredients WHERE length(name) <= 32))
           FROM recipes ORDER BY ALL""",
    )
    assert_uniform_amounts([row[2] for row in rows])


def test_generated_dataset_is_valid_costed_and_independent_of_partitioning(
    spark, empty, setting, target
):
    summary_df = generation.generate_dataset(spark, empty, target, plants=3, seed=7)
    expected = sorted(
        (name, 3 * row_count, 0) for name, row_count in PLANT_ROW_COUNTS.items()
    )
    assert (
        collect_sorted_rows(summary_df, "table_name", "covered", "broken_rows")
        == expected
    )
    assert shift_cost_drift(spark, target, tolerance=Decimal(0)).isEmpty()

    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.leafNodeDefaultParallelism", 5)
    original = Dataset.open(spark, target)
    same_seed, other_seed = (
        generation.write_generated_tables(original, None, 3, seed, Decimal(10))
        for seed in (7, 8)
    )
    for table in TABLES:
        rows = [
            collect_sorted_rows(dataset[table.name])
            for dataset in (original, same_seed, other_seed)
        ]
        assert rows[0] == rows[1] != rows[2]


def test_rebuild_overwrites_tables_and_reports_on_manually_entered_rows(spark, plant):
    fields = {"recipe": "pie", "ingredient": "leg", "number_text": "2.5"}
    requests = make_write_requests(
        [
            ("I", table, fields)
            for table in ("recipes", "ingredients", "ingredients_in_recipes")
        ],
        [("I", "ingredients_in_recipes", {**fields, "recipe": "pudding"})],
    )
    source = plant(write_requests=requests)
    counts = {
        (step, item): n
        for step, item, n in rebuild_and_report(spark, source, source).collect()
    }
    assert (counts["batches", "accepted"], counts["batches", "rejected"]) == (2, 1)
    recipe_counts = [
        counts[step, "recipes"] for step in ("generated", "completed", "reported")
    ]
    assert recipe_counts == [128, 130, 130]
    batch_costs = collect_sorted_rows(
        Dataset.open(spark, source)["reports/recipe_batch_cost"]
    )
    assert ("pie", Decimal("2.5"), Decimal("6.25")) in batch_costs
    assert counts["completed", "production"] == counts["generated", "production"] + 1
    assert collect_sorted_rows(Dataset.open(spark, source)["shifts"])[0][1:] == (
        1,
        Decimal("366.00"),
    )


def test_random_pick_is_independent_of_row_order(spark, tmp_path):
    employees = [(id_, "Ivy", f"Moss {id_}", None) for id_ in range(60)]
    forward, backward = (
        collect_sorted_rows(
            random_pick(spark, write_dataset(tmp_path / name, employees=rows))
        )
        for name, rows in (("forward", employees), ("backward", employees[::-1]))
    )
    assert forward == backward
    assert [row[0] for row in forward] == list(range(1, 21))
    assert {(*row[1:], None) for row in forward} <= set(employees)
    assert len({row[1] for row in forward}) >= 10


def test_larger_random_pick_is_superset_of_smaller_pick(spark, messy):
    picks = [
        set(collect_sorted_rows(random_pick(spark, messy, count=count)))
        for count in (1, 3, 1000)
    ]
    employee_count = Dataset.open(spark, messy)["employees"].count()
    assert picks[0] < picks[1] < picks[2]
    assert [len(pick) for pick in picks] == [20, 60, 20 * employee_count]
