"""Test that loaded tables are partitioned by day and jobs read only the partitions they need.

Partition pruning is verified by corrupting the files of all other days, so reading one would fail.
"""

from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from plantledger import specs
from plantledger.jobs import discover_jobs
from plantledger.plans.writes.loading import load_dataset
from plantledger.sources.dataset import Dataset, Upsert
from plantledger.sources.table_files import FILE_ROWS_SETTING, TableFiles
from tests.datasets import make_small_plant
from tests.support import (
    assert_matches_sql,
    make_change_row,
    day,
    get_partition_dirs,
    make_write_requests,
    collect_sorted_rows,
    spoilt,
    write_dataset,
)

FACT_TABLES = ("shifts", "production", "workers_on_shifts")
HAM_PRODUCTION_FIELDS = {
    "date_text": str(day(2)),
    "department": 1,
    "recipe": "smoked ham",
    "number_text": "10",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load the small plant with a 10 kg ham insert on day 2 in its change and request tables."""
    requests = make_write_requests([("I", "production", HAM_PRODUCTION_FIELDS)])
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("loaded"),
        **make_small_plant(),
        production_changes=[
            make_change_row(1, "I", new=(day(2), 1, "smoked ham", "10"))
        ],
        write_requests=requests,
        correction_requests=requests,
    )
    load_dataset(spark, dataset_dir, dataset_dir)
    return Dataset.open(spark, dataset_dir)


@pytest.mark.parametrize(
    ("name", "costs"),
    [
        ("validated_insert", "shifts"),
        ("apply_production_changes", "shifts"),
        ("stream_shift_cost", "running_costs"),
        pytest.param("refresh_shift_costs", "shifts", marks=pytest.mark.thorough),
        pytest.param(
            "stream_priced_shift_cost", "priced_costs", marks=pytest.mark.thorough
        ),
    ],
)
def test_single_day_batch_reads_and_rewrites_only_its_partition(
    spark, loaded, target, name, costs
):
    other_partitions = get_partition_dirs(loaded, FACT_TABLES, day(1), day(3))
    with spoilt(other_partitions):
        discover_jobs()[name](spark, loaded.folder, target)
    dataset = Dataset.open(spark, target)
    assert (
        get_partition_dirs(dataset, FACT_TABLES, day(1), day(3)) == other_partitions
        and len(other_partitions) == 5
    )
    assert (day(2), Decimal("662.94")) in collect_sorted_rows(
        dataset[costs], "date_of_shift", "cost"
    )


def test_load_counts_rows_during_write_and_matches_written_files(
    spark, messy, target, monkeypatch
):
    original_read, read_paths = TableFiles.read, []

    def read_spy(table, session):
        read_paths.extend(table.paths)
        return original_read(table, session)

    monkeypatch.setattr(TableFiles, "read", read_spy)
    counts_df = load_dataset(spark, messy, target)
    assert not counts_df.inputFiles()
    assert not [
        path for path in read_paths if "/production/" in path or "set_aside" in path
    ]
    assert_matches_sql(counts_df, messy, specs.load("load_dataset"))
    dataset = Dataset.open(spark, target)
    combined_df = dataset["production"].union(
        dataset["set_aside/production"].drop("broken_rules")
    )
    columns = "shift_date", "department", "amount"
    assert collect_sorted_rows(combined_df, *columns) == collect_sorted_rows(
        Dataset.open(spark, messy)["production"], *columns
    )
    reload_counts_df = load_dataset(spark, target, target, read_back=True)
    assert collect_sorted_rows(reload_counts_df) == collect_sorted_rows(
        counts_df.selectExpr("table_name", *["rows_loaded"] * 2, "0")
    )


def bookings(spark, num_rows, day_expr):
    shift_date_expr = f"make_date(2017, 8, int({day_expr})) AS shift_date"
    df = spark.range(num_rows).selectExpr("id AS employee", shift_date_expr)
    return Upsert(df, ["shift_date", "employee"], partition="shift_date")


def read_employee_ids_by_file(partition_dir):
    files = Path(urlparse(partition_dir).path).glob("*.parquet")
    return sorted(pq.ParquetFile(file).read()["employee"].to_pylist() for file in files)


def test_small_partition_is_one_file_regardless_of_parallelism(spark, target):
    dataset = Dataset.empty(spark, target).write(
        roster=bookings(spark, 900, "nullif(id % 3, 0)")
    )
    dataset = dataset.write(roster=bookings(spark, 600, "1"))
    file_row_counts = [
        list(map(len, read_employee_ids_by_file(path)))
        for path in dataset.tables["roster"].paths
    ]
    assert sorted(file_row_counts) == [[300], [300], [700]]


def test_skewed_partition_is_split_into_key_ranges_by_size(spark, setting, target):
    setting(FILE_ROWS_SETTING, 500)
    upsert = bookings(spark, 30_000, "if(id % 3 = 0, 2 + id % 20, 1)")
    dataset = Dataset.empty(spark, target).write(roster=upsert)
    (skewed_partition,) = get_partition_dirs(dataset, ["roster"], day(1))
    ids_by_file = read_employee_ids_by_file(skewed_partition)
    assert 30 <= len(ids_by_file) <= 50 and max(map(len, ids_by_file)) <= 1000
    assert all(
        prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_by_file)
    )
    assert collect_sorted_rows(dataset["roster"]) == collect_sorted_rows(upsert.rows)
