"""Test that large tables avoid needless shuffles and task sizes stay bounded. Data is synthetic."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, expr, lit, nullif, spark_partition_id

from plantledger.operators import (
    changes,
    costing,
    joins,
    key_filters,
    requests,
    rules,
)
from plantledger.plans.costing.booking import cost_ledger
from plantledger.plans.costing.shifts import shift_cost_drift
from plantledger.plans.quality.corrections import check_corrections
from plantledger.plans.quality.incoming import check_unique
from plantledger.plans.quality.stored import check_costable
from plantledger.plans.writes.inserts import validated_insert
from plantledger.plans.writes.replay import replay_write_log
from plantledger.schema import PRODUCTION, PRODUCTION_CHANGES
from plantledger.sources import table_files
from plantledger.sources.dataset import Dataset
from plantledger.sources.journal import PendingChanges
from plantledger.streaming import activity
from plantledger.streaming.costs import stream_shift_cost
from tests.support import make_change_row, day, make_write_requests, collect_sorted_rows


def output(spark, num_rows, recipe_expr="id % 1000"):
    return spark.range(num_rows).selectExpr(
        "date_add(DATE'2017-01-01', int(id % 300)) AS shift_date",
        "id AS department",
        f"concat('pie ', {recipe_expr}) AS recipe",
        "CAST(1 AS decimal(6,2)) AS amount",
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def record_join_input_sizes(monkeypatch, module, func_name):
    """Patch a join function and return a list that records each call's left-side row count."""
    input_sizes = []
    original = getattr(module, func_name)

    def join_spy(left_df, *args):
        input_sizes.append(left_df.count())
        return original(left_df, *args)

    monkeypatch.setattr(module, func_name, join_spy)
    monkeypatch.setattr(key_filters, "MIN_KEYS", 0)
    return input_sizes


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = output(spark, 200_000)
    key_columns = ["department", "recipe"]
    filtered_df = key_filters.prefilter_by_keys(
        df, df.filter("department % 10 = 0"), key_columns
    )
    match_count, total_count = filtered_df.selectExpr(
        "count_if(department % 10 = 0)", "count(*)"
    ).first()
    assert match_count == 20_000 and total_count < 21_000


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", 64)
    df = spark.range(12_100).select(nullif("id", lit(7)).alias("id"))
    unmatched_df = key_filters.bloom_anti_join(
        df, df.filter("id IS NULL OR id >= 100"), ["id"]
    )
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        df.filter("id IS NULL OR id < 100")
    )


def test_rule_validation_avoids_shuffle(spark, setting, final_plan):
    setting("spark.sql.autoBroadcastJoinThreshold", "8k")
    df = output(spark, 5000, "nullif(id, 2)")
    parent_tables = {
        "shifts": df.filter("department > 0").selectExpr(
            "shift_date date_of_shift", "department"
        ),
        "recipes": df.filter("department <> 1").selectExpr("recipe AS name"),
        "ingredients_in_recipes": df.filter("department <> 3"),
    }
    with_duplicate_df = df.union(df.filter("department = 4"))
    validated_df = rules.with_rule_violations(
        with_duplicate_df, PRODUCTION, parent_tables, check_keys=True
    )
    assert "Exchange hashpartitioning" not in final_plan(validated_df)
    assert collect_sorted_rows(
        validated_df.select("department", explode("broken_rules"))
    ) == [
        (0, "unknown_shift"),
        (1, "unknown_recipe"),
        (2, "missing_recipe"),
        (2, "no_lines"),
        (3, "no_lines"),
        (4, "repeated_key"),
        (4, "repeated_key"),
    ]


def test_change_validation_avoids_shuffle(spark, setting, final_plan):
    setting("spark.sql.autoBroadcastJoinThreshold", "8k")
    df = output(spark, 5000, "nullif(id, 2)")
    image_exprs = [
        f"{name} AS {image}_{name}" for image in ("old", "new") for name in df.columns
    ]
    feed_df = df.selectExpr(
        "department AS seq", "'U' AS op", "string(NULL) AS reason", *image_exprs
    )
    reference_keys = {
        "unknown_shift": df.filter("department > 0").select("shift_date", "department"),
        "no_lines": df.filter("department > 1").select("recipe"),
    }
    validated_df = changes.validate_image_references(
        feed_df, PRODUCTION_CHANGES, reference_keys, ["old", "new"]
    )
    assert "Exchange hashpartitioning" not in final_plan(validated_df)
    reasons = collect_sorted_rows(changes.refused(validated_df), "seq", "reason")
    assert reasons == [(0, "unknown_shift"), (1, "no_lines"), (2, "no_lines")]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_recipe_join_spreads_skewed_key_across_partitions(
    spark, setting, monkeypatch, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    df = output(spark, 6000, "if(id % 2 = 0, 0, nullif(id % 1000, 1))").repartition(12)
    facts_df = spark.range(900).selectExpr(
        "concat('pie ', id) AS recipe", "id AS weight"
    )
    joined_df = costing.join_recipe_facts(df, facts_df, how)
    assert max(count_rows_per_partition(joined_df)) < 1000
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(facts_df, "recipe", how), *joined_df.columns
    )


@pytest.fixture
def busy_plant(plant):
    """Small plant with 2,000 production rows, plus an insert and a correction for one of them."""
    fields = {
        "date_text": str(day(1)),
        "department": 1,
        "recipe": "pie 1",
        "number_text": "2",
    }
    return plant(
        production=[(day(1), 1, f"pie {number}", "1") for number in range(2000)],
        write_requests=make_write_requests([("I", "production", fields)]),
        correction_requests=make_write_requests([("U", "production", fields)]),
    )


def test_log_replay_joins_only_referenced_stored_keys(spark, busy_plant, monkeypatch):
    input_sizes = record_join_input_sizes(monkeypatch, requests, "lookup")
    summary_df = replay_write_log(spark, busy_plant).filter("rejected_requests > 0")
    assert collect_sorted_rows(summary_df, "rejected_requests", "rows_after") == [
        (1, 2000)
    ]
    assert max(input_sizes) < 50


def test_inserts_join_only_referenced_stored_keys(spark, busy_plant, monkeypatch):
    input_sizes = record_join_input_sizes(monkeypatch, requests, "lookup")
    assert collect_sorted_rows(check_unique(spark, busy_plant), "rule_name") == [
        ("stored",)
    ]
    assert collect_sorted_rows(validated_insert(spark, busy_plant), "accepted") == [
        (False,)
    ]
    assert max(input_sizes) < 50


def test_repartition_by_day_bounds_partition_size_for_small_days(spark, monkeypatch):
    monkeypatch.setattr(table_files, "TASK_ROWS", 300)
    partition_sizes = count_rows_per_partition(
        table_files.repartition_by_day(output(spark, 30_000), "shift_date")
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 1200


def test_corrections_join_only_referenced_stored_keys(spark, busy_plant, monkeypatch):
    input_sizes = record_join_input_sizes(monkeypatch, requests, "lookup")
    assert check_corrections(spark, busy_plant).isEmpty()
    assert max(input_sizes) < 50


@pytest.mark.parametrize("broadcast_rows", [100, 1000])
def test_price_join_spreads_skewed_key_across_partitions(
    spark, setting, monkeypatch, broadcast_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    ingredient_expr = "string(if(id % 2 = 0, 0, nullif(id % 1000, 1))) AS ingredient"
    lines_df = spark.range(6000, numPartitions=12).selectExpr(
        "string(id) AS recipe", ingredient_expr
    )
    prices_df = spark.range(900).selectExpr(
        "string(id) AS name", "id AS price_per_unit"
    )
    priced_df = costing.join_ingredient_prices(lines_df, prices_df)
    assert max(count_rows_per_partition(priced_df)) < 1000
    assert collect_sorted_rows(priced_df) == collect_sorted_rows(
        lines_df.join(prices_df, expr("ingredient = name")).drop("name")
    )


@pytest.fixture
def compared(spark, monkeypatch):
    """Record the input row count of each dropDuplicates call, which shuffles full rows."""
    monkeypatch.setattr(key_filters, "MIN_ROWS", 0)
    return record_join_input_sizes(monkeypatch, type(spark.range(0)), "dropDuplicates")


@pytest.fixture
def busy_feed(plant):
    """Small plant with 600 valid changes, a duplicate of one of them, and one invalid change."""
    valid_changes = [
        make_change_row(seq, "I", new=(day(1), 1, "pudding", "1")) for seq in range(600)
    ]
    invalid_change = make_change_row(600, "I", new=(day(9), 1, "pudding", "1"))
    return plant(production_changes=[*valid_changes, invalid_change, valid_changes[0]])


def test_pending_changes_shuffle_full_rows_only_for_duplicates(
    spark, busy_feed, compared
):
    dataset = Dataset.open(spark, busy_feed)
    (pending_df,) = PendingChanges.of(
        dataset, dataset, ["production_changes"]
    ).changes.values()
    assert collect_sorted_rows(pending_df, "seq") == [(seq,) for seq in range(601)]
    assert max(compared) < 10


def test_deduplication_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", 8)
    df = spark.range(12_000).selectExpr("nullif(id % 11000, 7) AS seq")
    deduplicated_df = key_filters.deduplicate_new_rows(
        df, ["seq"], spark.range(900, 1100).toDF("seq")
    )
    expected_seqs = [seq for seq in range(11_000) if seq != 7 and not 900 <= seq < 1100]
    assert collect_sorted_rows(deduplicated_df) == [
        (seq,) for seq in [None, *expected_seqs]
    ]


def test_costing_partition_count_scales_with_shift_count(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    df = output(spark, 6000)
    shifts_df = df.selectExpr(
        "shift_date AS date_of_shift", "department", "amount AS cost"
    )
    activity_df = df.selectExpr("*", "amount AS material_cost", "amount AS labour_cost")
    costed_df = costing.with_recomputed_cost(
        shifts_df, activity_df.filter("department > 0")
    )
    assert max(count_rows_per_partition(costed_df)) < 450
    assert collect_sorted_rows(costed_df.groupBy("recomputed_cost").count()) == [
        (None, 1),
        (2, 5999),
    ]


@pytest.fixture
def recipe_plans(setting, monkeypatch, final_plan):
    """Capture the physical plans that compute recipe facts, with auto-broadcast disabled."""
    plans = []
    original_materialize = costing.materialize

    def materialize_spy(facts_df):
        plans.append(final_plan(facts_df))
        return original_materialize(facts_df)

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(costing, "materialize", materialize_spy)
    return plans


def test_cost_drift_avoids_shuffle_by_ingredient(spark, plant, recipe_plans):
    source = plant(
        shifts=[(day(1), 1, "1000")],
        production=[(day(1), 1, "pudding", "100")],
        workers_on_shifts=[],
    )
    assert collect_sorted_rows(
        shift_cost_drift(spark, source), "recomputed_cost", "drift"
    ) == [(626, 374)]
    assert [plan.count("Exchange hashpartitioning") for plan in recipe_plans] == [1]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Nulls do not affect the hash, so the first two rows collide.
    extra_df = spark.sql("VALUES (1L, NULL), (NULL, 1L), (5L, 5L)")
    df = spark.range(12_000).selectExpr("id AS a", "id AS b").union(extra_df)
    assert collect_sorted_rows(key_filters.find_duplicate_keys(df, ["a", "b"])) == [
        (5, 5)
    ]


def test_violations_above_broadcast_threshold_avoid_shuffle(
    spark, busy_plant, setting, final_plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    dataset = Dataset.open(spark, busy_plant)
    validated_df = rules.with_rule_violations(
        dataset["production"], PRODUCTION, dataset, check_keys=True
    )
    assert "Exchange hashpartitioning" not in final_plan(validated_df)
    assert (
        collect_sorted_rows(validated_df, "broken_rules")
        == [(["unknown_recipe", "no_lines"],)] * 2000
    )


def test_stream_shuffles_full_rows_only_for_duplicates(spark, busy_feed, compared):
    costs_df = stream_shift_cost(spark, busy_feed, batches=2)
    assert collect_sorted_rows(costs_df) == [
        (day(1), 1, 600, Decimal("773.08") + 600 * Decimal("6.26"))
    ]
    assert max(compared) < 10


def test_ledger_shuffles_full_rows_only_for_duplicates(spark, busy_feed, compared):
    expected_balances = [
        (seq, Decimal("773.08") + (seq + 1) * Decimal("6.26")) for seq in range(600)
    ]
    assert (
        collect_sorted_rows(cost_ledger(spark, busy_feed), "seq", "balance")
        == expected_balances
    )
    assert max(compared) < 10


@pytest.fixture
def busy_inbox(plant):
    """Small plant with 600 insert batches: one existing key, one duplicate, one unknown shift."""
    fields = {"date_text": str(day(1)), "recipe": "pudding", "number_text": "2"}
    departments = [*range(1, 599), 2, 999]
    batches = [
        [("I", "production", {**fields, "department": number})]
        for number in departments
    ]
    shifts = [(day(1), number, None) for number in range(1, 599)]
    return plant(shifts=shifts, write_requests=make_write_requests(*batches))


def test_unique_check_joins_only_inserts_with_conflicting_keys(
    spark, busy_inbox, monkeypatch
):
    input_sizes = record_join_input_sizes(monkeypatch, requests, "lookup")
    violations = collect_sorted_rows(
        check_unique(spark, busy_inbox), "request_id", "rule_name", "first_request_id"
    )
    assert violations == [(1, "stored", None), (599, "repeated", 2)]
    assert max(input_sizes) < 50


def test_valid_inserts_are_accepted_without_join(
    spark, busy_inbox, monkeypatch, target
):
    input_sizes = record_join_input_sizes(monkeypatch, key_filters, "lookup")
    rejected_df = validated_insert(spark, busy_inbox, target).filter("NOT accepted")
    assert collect_sorted_rows(rejected_df, "batch_id") == [(1,), (599,), (600,)]
    inserted_df = Dataset.open(spark, target)["production"].filter("amount = 2")
    assert collect_sorted_rows(inserted_df, "department") == [
        (number,) for number in range(2, 599)
    ]
    assert max(input_sizes) < 50


def test_quarantine_stream_routes_changes_without_shuffle(
    spark, busy_feed, target, setting, monkeypatch, final_plan
):
    def append_spy(df):
        plans.append(final_plan(df))
        return original_append(df)

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plans, original_append = [], activity.Append
    monkeypatch.setattr(activity, "Append", append_spy)
    rejected_df = activity.stream_production_quarantine(
        spark, busy_feed, target, batches=1
    )
    assert collect_sorted_rows(rejected_df) == [(600, "I", "unknown_shift")]
    assert Dataset.open(spark, target)["clean_changes"].count() == 600
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_recipe_weights_avoid_shuffle_by_ingredient(spark, plant, recipe_plans):
    source = plant(
        production=[(day(1), 1, recipe, "1") for recipe in ("pie", "pudding")]
    )
    assert collect_sorted_rows(
        check_costable(spark, source), "recipe", "rule_name"
    ) == [("pie", "no_lines")]
    assert [plan.count("Exchange hashpartitioning") for plan in recipe_plans] == [1]


def get_recipe_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle by recipe in a physical plan."""
    return [
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(recipe#\d+, (\d+)\)", plan)
    ]


def test_cost_drift_does_not_buffer_production_in_memory(
    spark, plant, setting, monkeypatch, final_plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    production_rows = [
        (day(1), department, f"pie {n}", "1")
        for department in (1, 2, 3)
        for n in range(1000)
    ]
    source = plant(
        ingredients=[("flour", "2")],
        ingredients_in_recipes=[(f"pie {n}", "flour", "1") for n in range(150)],
        shifts=[(day(1), 1, "1000"), (day(1), 2, "300"), (day(1), 3, None)],
        production=[*production_rows, (day(1), 1, None, "1")],
        workers_on_shifts=[],
    )
    drift_df = shift_cost_drift(spark, source)
    plan = final_plan(drift_df)
    assert collect_sorted_rows(drift_df) == [
        (day(1), 1, 1000, 300, 700),
        (day(1), 3, None, 300, -300),
    ]
    assert "Sort [recipe" not in plan
    assert get_recipe_shuffle_partition_counts(plan) == [200, 200]


@pytest.mark.parametrize(("count", "recipes"), [(3000, 2500), (25_000, 150)])
def test_lookup_partition_count_scales_with_input_size(
    spark, monkeypatch, capsys, count, recipes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    facts_df = spark.range(recipes).selectExpr(
        "concat('pie ', id) AS recipe", "id AS weight"
    )
    costing.join_recipe_facts(output(spark, count), facts_df).explain()
    assert get_recipe_shuffle_partition_counts(capsys.readouterr().out) == [250, 250]


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_production_is_shuffled_only_if_uncostable_recipes_exceed_broadcast_limit(
    spark, plant, setting, monkeypatch, final_plan, broadcast_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    amounts_by_recipe = {f"pie {number}": ("1", None) for number in range(300)}
    amounts_by_recipe |= {
        "blank": (None, None),
        "even": ("1", "-1"),
        "short": ("1", "-2"),
        None: ("1", "1"),
    }
    recipe_lines = [
        (recipe, ingredient, amount)
        for recipe, amounts in amounts_by_recipe.items()
        for ingredient, amount in zip(("flour", "lard"), amounts, strict=True)
    ]
    source = plant(
        ingredients=[("flour", "2"), ("lard", "3")],
        ingredients_in_recipes=[
            *recipe_lines,
            ("rare", "saffron", "1"),
            ("never made", "lard", "0"),
        ],
        production=[
            (day(1), 1, recipe, "5") for recipe in [*amounts_by_recipe, "rare", "Pie 1"]
        ],
    )
    violations_df = check_costable(spark, source)
    assert ("Exchange hashpartitioning" in final_plan(violations_df)) == (
        broadcast_rows == 1
    )
    assert collect_sorted_rows(violations_df, "recipe", "amount", "rule_name") == [
        (None, 5, "no_lines"),
        ("Pie 1", 5, "no_lines"),
        ("blank", 5, "no_weight"),
        ("even", 5, "no_weight"),
        ("rare", 5, "no_lines"),
    ]
