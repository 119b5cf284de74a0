"""Test that streaming jobs match batch results across crashes, restarts and late-arriving data."""

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from plantledger.jobs import discover_jobs
from plantledger.sources.dataset import Dataset
from tests.support import (
    make_arrow_table,
    make_change_row,
    day,
    price,
    collect_sorted_rows,
    spoilt,
    stop_at_publication,
)

CHANGE_FEEDS = ("production_changes", "roster_changes", "price_changes")
STREAMING_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]


def test_archived_feed_is_streamed_in_multiple_micro_batches(
    spark, plant, setting, target
):
    prices = [price(1, "oats", "1"), price(2, "oats", "2")]
    setting("spark.sql.shuffle.partitions", 400)
    discover_jobs()["stream_unit_cost"](
        spark, plant(price_changes=prices), target, batches=2
    )
    (checkpoint,) = Path(target).glob("_streams/*/*")
    assert sorted(path.name for path in checkpoint.glob("commits/[0-9]*")) == ["0", "1"]
    assert (
        len(list(checkpoint.glob("state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "400"


@pytest.mark.parametrize("is_one_file", [False, True])
def test_polling_stream_picks_up_late_arriving_file(
    spark, tmp_path, target, is_one_file
):
    feed_path = tmp_path / "price_changes.parquet"
    prices = [price(9, "oats", "3"), price(5, "oats", "2")]
    first_path, late_path = (
        (feed_path, feed_path)
        if is_one_file
        else (feed_path / "first", feed_path / "late")
    )
    first_path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("ingredients", [("oats", "1")]),
        tmp_path / "ingredients.parquet",
    )
    pq.write_table(make_arrow_table("price_changes", prices[:1]), first_path)
    pq.write_table(make_arrow_table("price_changes", prices), tmp_path / "late")

    with stop_at_publication(3, after=True), ThreadPoolExecutor(1) as pool:
        job = discover_jobs()["stream_price_audit"]
        future = pool.submit(job, spark, str(tmp_path), target, poll_seconds=1)
        while Dataset.open(spark, target).edition < 2 and not future.done():
            time.sleep(0.2)
        (tmp_path / "late").rename(late_path)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            future.result()
    assert collect_sorted_rows(
        Dataset.open(spark, target)["price_audit"], "message"
    ) == [
        ("Price of oats has changed from 1 to 2",),
        ("Price of oats has changed from 2 to 3",),
    ]


def test_single_day_batch_reads_and_rewrites_only_its_partition(spark, plant, target):
    job = discover_jobs()["stream_shift_headcount"]
    feed = [make_change_row(1, "I", new=(1, day(3), 1))]
    job(spark, plant(roster_changes=feed), target)

    def get_partition_paths():
        tables = Dataset.open(spark, target).tables
        return {
            path
            for name in ("workers_on_shifts", "headcounts")
            for path in tables[name].paths
        }

    initial_partitions = get_partition_paths()
    other_partitions = {
        path for path in initial_partitions if not path.endswith(str(day(2)))
    }
    with spoilt(other_partitions):
        job(
            spark,
            plant(roster_changes=[*feed, make_change_row(2, "I", new=(2, day(2), 1))]),
            target,
        )

    assert (
        len(initial_partitions) == 6
        and initial_partitions & get_partition_paths() == other_partitions
    )
    headcounts = collect_sorted_rows(Dataset.open(spark, target)["headcounts"])
    assert headcounts == [(day(1), 1, 2), (day(2), 1, 2), (day(3), 1, 1)]


def test_daily_bookings_match_expected_values(spark, plant):
    ham_row = (day(1), 1, "smoked ham", "10")
    updated_ham_row = (day(1), 2, "smoked ham", "12.50")
    feed = [
        make_change_row(1, "I", new=ham_row),
        make_change_row(2, "U", ham_row, updated_ham_row),
        make_change_row(3, "X", ham_row, ham_row),
    ]
    bookings_df = discover_jobs()["stream_daily_bookings"](
        spark, plant(production_changes=feed * 2), batches=2
    )
    assert collect_sorted_rows(bookings_df) == [
        (day(10), 1, 1, 1, 10, 10, 0),
        (day(10), 2, 1, 0, Decimal("12.50"), 0, Decimal("12.50")),
    ]


def test_late_price_change_recomputes_cost_only_for_subsequent_production(
    spark, plant, target
):
    job = discover_jobs()["stream_priced_shift_cost"]
    production_changes = [
        make_change_row(seq, "I", new=(day(seq), 1, "smoked ham", "10"))
        for seq in (1, 3)
    ]
    costs_df = job(
        spark, plant(production_changes=production_changes), target, batches=1
    )
    assert collect_sorted_rows(costs_df, "cost") == [
        (Decimal("401.85"),),
        (Decimal("924.28"),),
    ]
    # With "leg" priced at 20, ham costs 43 / 2.05 = 20.98 per kg instead of 15.12.
    updated_source = plant(
        production_changes=production_changes, price_changes=[price(2, "leg", "20")]
    )
    costs_df = job(spark, updated_source, target, batches=1)
    assert collect_sorted_rows(costs_df) == [
        (day(1), 1, Decimal("924.28")),
        (day(3), 1, Decimal("460.45")),
    ]
