"""Test the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from plantledger.operators import joins
from plantledger.plans.costing.shifts import shift_material_cost
from tests.support import collect_sorted_rows


def test_lookup_against_aggregate_uses_skew_join(spark, setting, final_plan):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.shuffle.partitions", 64)
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, id % 4000) AS key", "hash(id) AS value"
    )
    totals_df = df.groupBy("key").agg(F.sum("value").alias("total"))
    assert "skew=true" not in final_plan(df.join(totals_df, "key", "left"))
    joined_df = joins.lookup(
        joins.lookup(df, totals_df, ["key"]), totals_df.toDF("key", "again"), ["key"]
    )
    assert final_plan(joined_df).count("skew=true") == 2


def test_tiled_join_spreads_single_key_across_partitions(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "TILE_ROWS", 50)
    left_df, right_df = (
        spark.range(600).selectExpr("id div 1000 AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert joined_df.distinct().count() == sum(partition_sizes) == 600 * 600
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_update_by_key_can_set_null_and_ignores_unmatched_keys(spark):
    df = spark.range(3).selectExpr("id", "id + 10 AS manager")
    updates_df = spark.sql("VALUES (0L, NULL), (1L, 5L), (9L, 6L)").toDF(
        "id", "manager"
    )
    assert collect_sorted_rows(joins.update_by_key(df, updates_df, ["id"])) == [
        (0, None),
        (1, 5),
        (2, 12),
    ]


def test_costing_shuffles_only_partial_aggregates_for_small_recipe_table(
    spark, sample, final_plan
):
    plan = final_plan(shift_material_cost(spark, sample))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["shift_date"]
