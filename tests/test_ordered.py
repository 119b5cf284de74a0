"""Test that ordered operators return the same results whether or not a key is split into blocks."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from plantledger.operators import ordered
from tests.support import assert_same_rows, collect_sorted_rows

BLOCK_SIZES = [7, 100_000]


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", "warm", f"cold {rng.randrange(60)}"])
        for _ in range(count)
    ]


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_running_sums_and_previous_values(spark, setting, block_rows):
    setting(ordered.BLOCK_ROWS_SETTING, block_rows)
    rng = random.Random(1)
    keys = [None if key == "warm" else key for key in generate_skewed_keys(rng, 600)]
    values = [rng.choice([None] * 8 + [-4, 7]) for _ in keys]
    expected, totals, last_values = [], Counter(), {}
    for seq, (key, value) in enumerate(zip(keys, values, strict=True)):
        totals[key] += value or 0
        expected.append((key, seq, value, totals[key], last_values.get(key)))
        last_values[key] = value or last_values.get(key)

    df = spark.createDataFrame(
        pa.table({"key": keys, "seq": range(600), "value": values})
    )
    value = col("value")
    result_df = ordered.running(
        df, ["key"], ["seq"], sums={"total": value}, previous={"last": value}
    )
    assert_same_rows(result_df.collect(), expected)


def test_only_hot_key_is_split_into_balanced_blocks(spark, setting):
    setting(ordered.BLOCK_ROWS_SETTING, 1000)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id * id AS seq"
    )
    blocked_df = ordered.BlockOrdering.sampled(df, ["key"], ["seq"]).with_block(df)
    block_counts = (
        blocked_df.groupBy("key", col(ordered.BLOCK_COLUMN).alias("block"))
        .count()
        .collect()
    )
    assert all((row.block > 0) == (row.key == -1) for row in block_counts)
    assert max(row["count"] for row in block_counts) < 2000


def test_block_count_is_bounded(spark, setting):
    setting(ordered.BLOCK_ROWS_SETTING, 1)
    df = spark.range(300_000)
    assert len(ordered.BlockOrdering.sampled(df, [], ["id"]).cuts) <= ordered.MAX_BLOCKS
    assert ordered.with_row_number(df, ["id"]).filter("ordinal <> id + 1").isEmpty()


def test_row_numbering_and_lookup_by_position(spark):
    df = spark.range(500).selectExpr("(id * 7) % 500 AS value")
    numbered_df = ordered.with_row_number(df, ["value"], after=10)
    assert collect_sorted_rows(numbered_df) == [
        (value, value + 11) for value in range(500)
    ]
    rows_by_position = {
        pos: collect_sorted_rows(ordered.get_row_at(df, ["value"], pos))
        for pos in (0, 1, 250, 500, 501)
    }
    assert rows_by_position == {0: [], 1: [(0,)], 250: [(249,)], 500: [(499,)], 501: []}
