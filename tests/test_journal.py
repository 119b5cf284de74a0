"""Tests that changes apply exactly once, regardless of feed delivery or which jobs consume them."""

import os

import pyarrow.parquet as pq
import pytest

from plantledger import specs
from plantledger.jobs import discover_jobs
from plantledger.sources.dataset import Dataset
from plantledger.sources.journal import ENTRIES, FEEDS, PRICE_LOG, PendingChanges
from tests.datasets import make_dirty_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_change_row,
    day,
    price,
    collect_sorted_rows,
    run_duckdb_query,
    write_dataset,
)

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("refresh_shift_costs", FEEDS),
        ("apply_production_changes", FEEDS[:1]),
        ("apply_roster_changes", FEEDS[1:2]),
    ],
)
def test_incremental_load_gives_same_costs_as_full_load(
    spark, tmp_path, target, name, feeds
):
    tables = make_dirty_tables(seed=3)
    options = {"runs": 1} if feeds == FEEDS else {}
    partial_feeds = {feed: tables[feed][::2] for feed in FEEDS}
    JOBS[name](
        spark,
        write_dataset(tmp_path / "source", **tables | partial_feeds),
        target,
        **options,
    )
    source = write_dataset(tmp_path / "source", **tables)
    costs_df = JOBS[name](spark, source, target, **options)

    expected = run_duckdb_query(
        source, f"SELECT date_of_shift, department, cost FROM ({specs.load(name)})"
    )
    assert_same_rows(
        collect_sorted_rows(costs_df, "date_of_shift", "department", "cost"), expected
    )
    dataset = Dataset.open(spark, target)
    for feed in feeds:
        entries_df = dataset[ENTRIES].filter(
            f"leg = 1 AND feed || '_changes' = '{feed}'"
        )
        applied_df = dataset[PRICE_LOG] if feed == "price_changes" else entries_df
        processed_seqs = collect_sorted_rows(applied_df, "seq") + collect_sorted_rows(
            dataset[f"refused_bookings/{feed}"], "seq"
        )
        assert sorted(processed_seqs) == sorted({row[:1] for row in tables[feed]})


def test_processed_feed_file_is_not_reread(spark, tmp_path):
    feed_dir = tmp_path / "price_changes.parquet"
    prices = [price(5, "leg", "1"), price(2, "leg", "2")]
    feed_dir.mkdir()
    pq.write_table(make_arrow_table("price_changes", prices[:1]), feed_dir / "first")
    dataset = Dataset.open(spark, str(tmp_path))
    pending = PendingChanges.of(dataset, dataset, ["price_changes"])
    published = dataset.write(**pending.record()).publish(pending.marks())

    # Corrupt the first file so a reread would fail, preserving its size and modification time.
    original_stat = (feed_dir / "first").stat()
    (feed_dir / "first").write_bytes(b"x" * original_stat.st_size)
    os.utime(
        feed_dir / "first", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    pq.write_table(make_arrow_table("price_changes", prices), feed_dir / "second")
    pending = PendingChanges.of(published, published, ["price_changes"])
    assert collect_sorted_rows(pending.changes["price_changes"], "seq") == [(2,)]
