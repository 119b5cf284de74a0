"""Tests for approximation error bounds, model accuracy and deep graph traversals."""

import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from plantledger import specs
from plantledger.plans.analysis import batches, families, models, tracing
from plantledger.plans.quality.stored import approx_table_profile, rule_scorecard
from tests.support import (
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_duckdb_query,
    write_dataset,
)

DATASETS = ["sample", "messy", "empty"]


@pytest.fixture(params=DATASETS)
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, source):
    amounts_by_recipe = dict(
        run_duckdb_query(
            source, "SELECT recipe, list_sort(list(amount)) FROM production GROUP BY 1"
        )
    )
    estimates = batches.approx_amount_quantiles(spark, source).collect()
    assert {row[:2] for row in estimates} == {
        (name, len(amounts)) for name, amounts in amounts_by_recipe.items()
    }
    for recipe, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                estimate in amounts_by_recipe[recipe][max(min_rank, 1) - 1 : max_rank]
            )


def test_approx_heavy_recipes_finds_all_heavy_hitters(spark, source):
    counts = dict(
        run_duckdb_query(source, "SELECT recipe, count(*) FROM production GROUP BY 1")
    )
    total = sum(counts.values())
    estimates = batches.approx_heavy_recipes(spark, source).collect()
    heavy_hitters = {
        name for name, row_count in counts.items() if row_count >= 0.002 * total
    }
    assert heavy_hitters <= {row.recipe for row in estimates}
    for recipe, estimate, total_rows in estimates:
        assert counts[recipe] >= 0.001 * total >= abs(estimate - counts[recipe])
        assert total_rows == total


def test_approx_heavy_recipes_handles_cardinality_above_sketch_capacity(
    spark, tmp_path
):
    production_df = spark.range(400_000).selectExpr(
        "CASE id % 500 WHEN 0 THEN 'steady' ELSE if(id < 900, 'early', string(id)) END AS recipe"
    )
    production_df.write.parquet(str(tmp_path / "production.parquet"))
    estimates = dict(
        collect_sorted_rows(
            batches.approx_heavy_recipes(spark, str(tmp_path)),
            "recipe",
            "rows_estimate",
        )
    )
    assert estimates == pytest.approx({"steady": 800, "early": 898}, abs=400)


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    exact_profile = {
        row[:2]: row[2:5]
        for row in run_duckdb_query(source, specs.load("table_profile"))
    }
    estimates = approx_table_profile(spark, source).collect()
    assert len(estimates) == 11
    for table, column, *counts, estimate in estimates:
        assert counts == list(exact_profile[table, column][:2])
        assert estimate == pytest.approx(exact_profile[table, column][2], rel=0.03)


def test_scorecard_counts_violating_rows_per_rule(spark, plant):
    source = plant(
        departments=[(1, "A", 7), (1, "B" * 33, None)],
        production=[(day(1), 1, "pudding", "0"), (day(9), 1, "pudding", "-1")],
    )
    assert collect_sorted_rows(rule_scorecard(spark, source)) == [
        ("departments", "name_too_long", 1),
        ("departments", "repeated_key", 2),
        ("departments", "unknown_employee", 1),
        ("production", "amount_not_positive", 2),
        ("production", "unknown_shift", 1),
    ]


def test_forecast_beats_department_mean_baseline_on_holdout(spark, sample):
    forecast_pdf = models.shift_output_forecast(spark, sample).toPandas()
    actual = forecast_pdf.actual_amount.astype(float)
    assert (forecast_pdf.shift_date.max() - forecast_pdf.shift_date.min()).days == 27
    baseline_error = abs(forecast_pdf.baseline_amount - actual).sum()
    assert abs(forecast_pdf.forecast_amount - actual).sum() <= 0.9 * baseline_error


def test_holdout_amounts_do_not_leak_into_forecast(spark, tmp_path, plant, empty):
    train_date = day(1)
    holdout_date = day(1) + timedelta(35)
    production = [(train_date, 1, "pie", "10"), (train_date, 2, "pie", "30")]
    production += [(holdout_date, 1, "pie", "500"), (holdout_date, 3, "pie", "900")]
    forecast_df = models.shift_output_forecast(
        spark, write_dataset(tmp_path, production=production)
    )
    assert_same_rows(
        forecast_df.collect(),
        [(holdout_date, 1, 500, 10.0, 10.0), (holdout_date, 3, 900, 20.0, 20.0)],
    )
    assert (
        collect_sorted_rows(
            models.shift_output_forecast(spark, plant()), "forecast_amount"
        )
        == [(0,)] * 3
    )
    assert models.shift_output_forecast(spark, empty).isEmpty()


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample, empty):
    bom_query = "(FROM ingredients_in_recipes WHERE amount > 0)"
    ranking_query = f"SELECT ingredient FROM {bom_query} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10"
    top_ingredients = [name for (name,) in run_duckdb_query(sample, ranking_query)]
    amounts_by_recipe = defaultdict(dict)
    for recipe, ingredient, amount in run_duckdb_query(sample, bom_query):
        amounts_by_recipe[recipe][ingredient] = float(amount)

    clusters_pdf = families.recipe_clusters(spark, sample).toPandas()
    assert sorted(clusters_pdf.recipe) == sorted(amounts_by_recipe)
    weights = np.array(
        [
            [amounts_by_recipe[recipe].get(name, 0) for name in top_ingredients]
            for recipe in clusters_pdf.recipe
        ]
    )
    vectors = weights / [
        [sum(amounts_by_recipe[recipe].values())] for recipe in clusters_pdf.recipe
    ]
    centroids = np.array(
        [
            vectors[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(8)
        ]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(clusters_pdf.feature_share, vectors.sum(axis=1))
    assert np.allclose(
        clusters_pdf.squared_distance,
        distances[clusters_pdf.index, clusters_pdf.cluster_id],
    )
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.35 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.9
    assert families.recipe_clusters(spark, empty).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_recipes_matches_brute_force_jaccard(spark, tmp_path, threshold):
    rng = Random(3)
    recipes = {
        f"r{n:03}": set(rng.sample("abcdefghijkl", rng.randint(1, 12)))
        for n in range(300)
    }
    bom_rows = [
        (recipe, ingredient, None)
        for recipe in recipes
        for ingredient in recipes[recipe]
    ]
    pair_overlaps = [
        (a, b, len(recipes[a] & recipes[b]), len(recipes[a] | recipes[b]))
        for a, b in combinations(recipes, 2)
    ]
    source = write_dataset(tmp_path, ingredients_in_recipes=bom_rows)
    actual = collect_sorted_rows(families.similar_recipes(spark, source, threshold))
    assert actual == [
        pair for pair in pair_overlaps if Fraction(*pair[2:]) >= threshold
    ]


def test_long_crew_chain_forms_one_connected_component(spark, tmp_path):
    chain = [
        (id_, day(1 + offset), (id_ + offset) // 2)
        for id_ in range(500)
        for offset in (0, 1)
    ]
    source = write_dataset(tmp_path, workers_on_shifts=[*chain, (-1, day(3), 1)])
    components = collect_sorted_rows(tracing.crew_groups(spark, source))
    assert components == [(-1, -1, 1), *[(id_, 0, 500) for id_ in range(500)]]


def test_ingredient_trace_terminates_on_long_cycle(spark, tmp_path):
    cycle = [(str(n), str((n + 1) % 21), None) for n in range(21)]
    trace_df = tracing.nested_ingredient_trace(
        spark, write_dataset(tmp_path, ingredients_in_recipes=cycle)
    )
    expected = [
        (str(n), str((n + depth) % 21), depth, True)
        for n in range(21)
        for depth in range(1, 22)
    ]
    assert_same_rows(trace_df.collect(), expected)


def test_contact_trace_propagates_forward_in_time_from_earliest_exposure(
    spark, tmp_path
):
    crews = [
        (1, 1, [1]),
        (2, 2, [1, 2]),
        (1, 2, [2, 9]),
        (3, 2, [2, 3]),
        (4, 2, [3, 4]),
    ]
    roster = [
        (id_, day(day_number), department)
        for day_number, department, crew in crews
        for id_ in crew
    ]
    source = write_dataset(
        tmp_path,
        production=[
            (day(day_number), 1, "hearth sausage", "1.1") for day_number in (1, 5)
        ],
        workers_on_shifts=[*roster, (3, day(5), 1)],
    )
    assert collect_sorted_rows(tracing.contact_trace(spark, source)) == [
        (1, day(1), 1, True),
        *[(id_, day(id_), 2, False) for id_ in (2, 3, 4)],
    ]
