"""Tests for the tables, files and metadata that write jobs persist."""

from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from plantledger.plans.costing.shifts import shift_cost
from plantledger.plans.reports.publishing import publish_reports
from plantledger.plans.writes import deletes, inserts, loading
from plantledger.schema import TABLES
from plantledger.sources.dataset import Dataset, TargetAheadError
from tests.support import (
    day,
    make_write_requests,
    collect_sorted_rows,
    stop_at_publication,
)

# Synthetic employee record.
INSERT_EMPLOYEE_REQUEST = (
    "I",
    "employees",
    {"employee": 99, "name": "Ivy", "surname": "Moss", "phone": ""},
)


def read_rows_by_file(df, *columns):
    paths = sorted(urlparse(uri).path for uri in df.inputFiles())
    rows_by_file = [
        pq.read_table(path, columns=list(columns)).to_pylist() for path in paths
    ]
    return [[tuple(row.values()) for row in rows] for rows in rows_by_file if rows]


def test_reloading_loaded_dataset_quarantines_no_rows(spark, messy, tmp_path, target):
    loaded_counts = collect_sorted_rows(
        loading.load_dataset(spark, messy, target), "table_name", "rows_loaded"
    )
    reload_summary_df = loading.load_dataset(spark, target, str(tmp_path / "again"))
    assert collect_sorted_rows(reload_summary_df) == [
        (name, count, count, 0) for name, count in loaded_counts
    ]


def test_quarantine_cascades_to_child_rows_and_records_violated_rules(
    spark, plant, target
):
    source = plant(recipes=[("pudding",), ("pudding",), ("smoked ham",), ("",)])
    loading.load_dataset(spark, source, target, check_keys=True)
    dataset = Dataset.open(spark, target)
    assert collect_sorted_rows(dataset["set_aside/recipes"]) == [
        (None, ["missing_name"]),
        *[("pudding", ["repeated_key"])] * 2,
    ]
    violations = collect_sorted_rows(dataset["set_aside/production"], "broken_rules")
    assert violations == [(["unknown_recipe", "no_lines"],)] * 3


def test_load_fails_on_missing_column(spark, plant, target):
    source = plant()
    path = Path(source, "employees.parquet")
    pq.write_table(pq.read_table(path).drop_columns("phone"), path)
    with pytest.raises(ValueError, match="employees lacks the columns .'phone'."):
        loading.load_dataset(spark, source, target)


def test_accepted_batches_are_applied_exactly_once(spark, plant, target):
    shift = {"date_text": "04.08.2017 14:30:00", "department": 1}
    production = {"recipe": "pudding", "number_text": "9.995"}
    requests = make_write_requests(
        [INSERT_EMPLOYEE_REQUEST, ("I", "departments", {"name": "B", "employee": 2})],
        [("I", "shifts", shift), ("I", "production", {**shift, **production})],
        [
            (
                "I",
                "workers_on_shifts",
                {"employee": 2, "date_text": "2017-08-03", "department": 1},
            )
        ],
        [INSERT_EMPLOYEE_REQUEST, ("I", "recipes", {"recipe": "pudding"})],
    )
    source = plant(write_requests=requests)
    with stop_at_publication(1), pytest.raises(InterruptedError):
        inserts.validated_insert(spark, source, target)
    for _ in range(2):
        summary_df = inserts.validated_insert(spark, source, target)
    dataset = Dataset.open(spark, target)
    assert collect_sorted_rows(summary_df) == [
        (1, 2, 0, True),
        (2, 2, 0, True),
        (3, 1, 0, True),
        (4, 2, 1, False),
    ]
    assert collect_sorted_rows(dataset["employees"])[2:] == [(3, "Ivy", "Moss", None)]
    assert collect_sorted_rows(dataset["departments"])[1:] == [(2, "B", 2)]
    assert collect_sorted_rows(dataset["production"])[3:] == [
        (day(4), 1, "pudding", 10)
    ]
    assert [row[2] for row in collect_sorted_rows(dataset["shifts"])[2:]] == [
        Decimal("260.65"),
        Decimal("62.60"),
    ]
    rejected_rows = collect_sorted_rows(
        dataset["rejected_inserts"], "request_id", "broken_rules"
    )
    assert rejected_rows == [(6, []), (7, ["key_stored"])]


def test_full_batch_is_validated_after_partial_processing_by_another_job(
    spark, plant, target
):
    def make_batch(date_text, recipe):
        shift_request = ("I", "shifts", {"date_text": date_text, "department": 1})
        return [shift_request, ("I", "recipes", {"recipe": recipe})]

    batches = [
        make_batch("today", "pie"),
        make_batch("2017-08-05", "roll"),
        make_batch("2017-08-06", "pie"),
    ]
    source = plant(write_requests=make_write_requests(*batches[:2]))
    inserts.insert_shifts(spark, source, target)
    first_run_rows = collect_sorted_rows(
        inserts.validated_insert(spark, source, target)
    )
    assert first_run_rows == [(1, 2, 1, False), (2, 2, 0, True)]

    summary_df = inserts.validated_insert(
        spark, plant(write_requests=make_write_requests(*batches)), target
    )
    assert collect_sorted_rows(summary_df) == [*first_run_rows, (3, 2, 1, False)]
    dataset = Dataset.open(spark, target)
    assert collect_sorted_rows(dataset["recipes"]) == [
        ("pudding",),
        ("roll",),
        ("smoked ham",),
    ]
    assert collect_sorted_rows(dataset["shifts"])[3:] == [(day(5), 1, None)]
    rejected_rows = collect_sorted_rows(
        dataset["rejected_inserts"], "request_id", "broken_rules"
    )
    assert rejected_rows == [(2, []), (5, []), (6, ["key_repeated"])]


def test_jobs_preserve_target_data_missing_from_source(spark, plant, target):
    source = plant(write_requests=make_write_requests([INSERT_EMPLOYEE_REQUEST]))
    loading.clustered_write(spark, source, target)
    for _ in range(2):
        shift_cost(spark, source, target)
    assert "employees_by_name" in Dataset.open(spark, target)
    with pytest.raises(TargetAheadError, match="shifts"):
        loading.clustered_write(spark, source, target)

    inserts.insert_employees(spark, source, target)
    with pytest.raises(TargetAheadError, match="last_id/employees"):
        shift_cost(spark, source, target)
    shift_cost(spark, target, target)
    dataset = Dataset.open(spark, target)
    assert (dataset["employees"].count(), dataset.marks["last_id/employees"]) == (3, 3)


def test_deleted_employee_id_is_not_reused(spark, plant):
    batches = [
        [INSERT_EMPLOYEE_REQUEST],
        [("D", "employees", {"employee": 3})],
        [INSERT_EMPLOYEE_REQUEST],
    ]
    source = plant(write_requests=make_write_requests(*batches[:2]))
    inserts.insert_employees(spark, source, source)
    deletes.delete_set_null(spark, source, source)
    plant(write_requests=make_write_requests(*batches))
    employees_df = inserts.insert_employees(spark, source, source)
    assert collect_sorted_rows(employees_df, "id", "request_id") == [
        (1, None),
        (2, None),
        (4, 3),
    ]
    with pytest.raises(ValueError, match="ids up to 4"):
        inserts.insert_employees(spark, source, source, last_id=3)


def test_rejected_shifts_are_quarantined_with_reason(spark, plant, target):
    shift_keys = [
        ("2017-08-01 14:30:00", 1),
        ("05.08.2017", 1),
        ("2017-08-05", 1),
        ("today", 1),
    ]
    batch = [
        ("I", "shifts", {"date_text": date_text, "department": dept_id})
        for date_text, dept_id in shift_keys
    ]
    batch.append(("I", "shifts", {"date_text": "2017-08-05", "department": 7}))
    inserts.insert_shifts(
        spark, plant(write_requests=make_write_requests(batch)), target
    )
    dataset = Dataset.open(spark, target)
    assert collect_sorted_rows(dataset["shifts"])[3:] == [(day(5), 1, None)]
    assert dict(
        collect_sorted_rows(dataset["refused_shifts"], "request_id", "reason")
    ) == {
        1: "key_stored",
        3: "key_repeated",
        4: "date_text_unreadable",
        5: "unknown_department",
    }


def test_deletes_are_atomic(spark, plant):
    batch = [
        ("D", "ingredients", {"ingredient": "stock"}),
        ("D", "recipes", {"recipe": "smoked ham"}),
        ("D", "recipes", {"recipe": "pudding"}),
    ]
    source = plant(write_requests=make_write_requests(batch))

    def get_row_counts():
        dataset = Dataset.open(spark, source)
        return {table.name: dataset[table.name].count() for table in TABLES}

    initial_counts = get_row_counts()
    with stop_at_publication(1), pytest.raises(InterruptedError):
        deletes.delete_with_rules(spark, source, source)
    assert get_row_counts() == initial_counts
    deletes.delete_with_rules(spark, source, source)
    assert get_row_counts() == initial_counts | {
        "ingredients": 5,
        "recipes": 1,
        "ingredients_in_recipes": 2,
    }
    assert collect_sorted_rows(Dataset.open(spark, source)["refused_deletes"]) == [
        (3, "recipes", 3)
    ]


def test_clustered_write_produces_sorted_ranges_and_splits_hot_key(
    spark, sample, setting, target
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 32)
    loading.clustered_write(spark, sample, target)
    dataset = Dataset.open(spark, target)
    for table_name, (_, cluster_columns) in loading.LAYOUTS.items():
        keys_by_file = read_rows_by_file(dataset[table_name], *cluster_columns)
        assert all(keys == sorted(keys) for keys in keys_by_file)
        assert all(
            prev_keys[-1] <= next_keys[0]
            for prev_keys, next_keys in pairwise(keys_by_file)
        )
    assert sum(("hearth sausage",) in keys for keys in keys_by_file) > 2


def test_published_reports_preserve_sort_order(spark, sample, setting, target):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    publish_reports(spark, sample, target)
    dataset = Dataset.open(spark, target)
    bom_rows = sum(
        read_rows_by_file(dataset["reports/recipe_bom"], "recipe", "amount"), []
    )
    assert bom_rows == sorted(
        bom_rows, key=lambda row: (row[0], row[1] is not None, -(row[1] or 0))
    )
    department_rows = sum(
        read_rows_by_file(dataset["reports/shifts_per_department"], "department_name"),
        [],
    )
    assert department_rows == sorted(
        department_rows, key=lambda row: (row[0] is None, row[0])
    )
    assert len(list(Path(target, "reports").iterdir())) == 12
