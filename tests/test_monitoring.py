"""Test incremental refresh of table profiles and orphan rows from diffs between table versions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit

from plantledger.plans.quality.monitoring import refresh_orphans, refresh_table_profile
from plantledger.plans.quality.stored import check_foreign_key, table_profile
from plantledger.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    PRODUCTION,
    RECIPES,
    ROSTER,
    SHIFTS,
)
from plantledger.sources.dataset import Append, Dataset, Upsert
from tests.support import (
    make_arrow_table,
    day,
    get_partition_dirs,
    collect_sorted_rows,
    spoilt,
)

FACT_TABLES = {table.name: table for table in (SHIFTS, PRODUCTION, ROSTER)}


def partition_source_by_day(spark, source):
    """Partition the source's fact tables by day, keeping orphan rows, and return the dataset."""
    dataset = Dataset.open(spark, source)
    empty_upserts = {
        n: Upsert(dataset[n].limit(0), t.key_columns, False, t.day)
        for n, t in FACT_TABLES.items()
    }
    return dataset.write(**empty_upserts).publish()


def rows(spark, table, *values):
    return spark.createDataFrame(make_arrow_table(table.name, values))


def make_production_df(spark, day_number, first_recipe_id, num_rows):
    return spark.range(first_recipe_id, first_recipe_id + num_rows).select(
        lit(day(day_number)).alias("shift_date"),
        (col("id") % 7).alias("department"),
        concat(lit("pie "), "id").alias("recipe"),
        (col("id") % 3000).cast("decimal(6,2)").alias("amount"),
    )


def assert_close_to_exact(spark, source, profile):
    exact_profile = {row[:2]: row for row in table_profile(spark, source).collect()}
    assert len(profile) == 11
    for table, column, row_count, null_count, approx_distinct_count in profile:
        expected = exact_profile[table, column]
        assert (row_count, null_count) == (expected.row_count, expected.null_count)
        assert approx_distinct_count == pytest.approx(expected.distinct_count, rel=0.03)


def test_profile_refresh_reads_only_new_and_rewritten_partitions(spark, plant, target):
    dataset = partition_source_by_day(spark, plant())
    dataset = dataset.write(
        production=Append(make_production_df(spark, 3, 0, 60_000))
    ).publish()
    refresh_table_profile(spark, dataset.folder, target)

    dataset = dataset.write(
        production=Append(make_production_df(spark, 4, 30_000, 60_000))
    ).publish()
    with spoilt(get_partition_dirs(dataset, FACT_TABLES, day(1), day(2), day(3))):
        profile = collect_sorted_rows(
            refresh_table_profile(spark, dataset.folder, target)
        )
    assert_close_to_exact(spark, dataset.folder, profile)

    production_delete = Upsert(
        make_production_df(spark, 3, 0, 25_000), PRODUCTION.key, removed=True
    )
    dataset = dataset.write(
        production=production_delete, employees=dataset["employees"].limit(0)
    ).publish()
    with spoilt(get_partition_dirs(dataset, FACT_TABLES, day(1), day(2), day(4))):
        profile = collect_sorted_rows(
            refresh_table_profile(spark, dataset.folder, target)
        )
    assert_close_to_exact(spark, dataset.folder, profile)


def test_replaced_source_file_is_reprofiled(spark, plant, target):
    refresh_table_profile(spark, plant(), target)
    source = plant(employees=[(number, "Orla", "", "555 0100") for number in range(5)])
    assert_close_to_exact(
        spark, source, collect_sorted_rows(refresh_table_profile(spark, source, target))
    )


def test_orphan_refresh_matches_full_check_after_child_inserts_and_parent_deletes(
    spark, plant, target
):
    orphan_row = (day(1), 1, "ghost pie", Decimal(1))
    dataset = partition_source_by_day(
        spark, plant(production=[orphan_row, (day(2), 1, "pudding", "1")])
    )

    def write_and_check_orphans(unreadable_days, **changes):
        updated_dataset = Dataset.open(spark, dataset.folder).write(**changes).publish()
        with spoilt(
            get_partition_dirs(updated_dataset, FACT_TABLES, *map(day, unreadable_days))
        ):
            orphans_df = refresh_orphans(spark, updated_dataset.folder, target)
        assert collect_sorted_rows(orphans_df) == collect_sorted_rows(
            check_foreign_key(spark, updated_dataset.folder)
        )
        return collect_sorted_rows(
            orphans_df, "child_table", "parent_table", "shift_date"
        )

    missing_recipe = ("production", "recipes", day(1))
    assert write_and_check_orphans([]) == [missing_recipe]

    orphan_roster_df = rows(spark, ROSTER, (2, day(3), 9))
    missing_shift = ("workers_on_shifts", "shifts", day(3))
    assert write_and_check_orphans(
        [1, 2], workers_on_shifts=Append(orphan_roster_df)
    ) == [missing_recipe, missing_shift]

    shift_delete = Upsert(
        rows(spark, SHIFTS, (day(2), 1, None)), SHIFTS.key_columns, removed=True
    )
    recipe_insert = Append(rows(spark, RECIPES, ("ghost pie",)))
    expected = [
        ("production", "shifts", day(2)),
        ("workers_on_shifts", "shifts", day(2)),
        missing_shift,
    ]
    assert (
        write_and_check_orphans([1, 3], shifts=shift_delete, recipes=recipe_insert)
        == expected
    )

    orphans = write_and_check_orphans(
        [], employees=dataset["employees"].filter("id = 1")
    )
    assert [orphan[2] for orphan in orphans if orphan[1] == "employees"] == [
        day(1),
        day(3),
    ]


def test_parent_rewrite_reads_child_tables_only_for_deleted_keys(spark, plant, target):
    dataset = partition_source_by_day(spark, plant())
    assert refresh_orphans(spark, dataset.folder, target).isEmpty()

    employee_update = Upsert(rows(spark, EMPLOYEES, (2, "Tam", "Finch", None)), ["id"])
    manager_update = Upsert(rows(spark, DEPARTMENTS, (1, "A", 2)), ["id"])
    dataset = dataset.write(
        employees=employee_update, departments=manager_update
    ).publish()
    with spoilt(get_partition_dirs(dataset, FACT_TABLES, day(1), day(2), day(3))):
        assert refresh_orphans(spark, dataset.folder, target).isEmpty()

    roster_insert = Append(rows(spark, ROSTER, (2, day(2), 1)))
    dataset = dataset.write(
        employees=dataset["employees"].filter("id = 1"), workers_on_shifts=roster_insert
    )
    orphans_df = refresh_orphans(spark, dataset.publish().folder, target)
    assert collect_sorted_rows(
        orphans_df, "child_table", "parent_table", "employee", "shift_date"
    ) == [
        ("departments", "employees", 2, None),
        ("workers_on_shifts", "employees", 2, day(1)),
        ("workers_on_shifts", "employees", 2, day(2)),
    ]
    assert collect_sorted_rows(orphans_df) == collect_sorted_rows(
        check_foreign_key(spark, dataset.folder)
    )
