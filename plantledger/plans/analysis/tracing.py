"""Ingredient and contact tracing for labelling, recalls and hygiene."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit

from plantledger.functions.money import to_money, sum_kilos
from plantledger.operators import graphs
from plantledger.operators.joins import with_match_flag, lookup, semi_join, tiled_join
from plantledger.schema import SHIFT_KEY
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize


def ingredient_recall_exposure(
    spark: SparkSession, source: Source, ingredient: str = "white pepper"
) -> DataFrame:
    """List the workers on any shift that used a recalled ingredient, with their phone numbers."""
    data = Dataset.open(spark, source)
    affected_recipes = data["ingredients_in_recipes"].filter(
        col("ingredient") == ingredient
    )
    affected_shifts = (
        semi_join(data["production"], affected_recipes, ["recipe"])
        .groupBy(*SHIFT_KEY)
        .agg(sum_kilos().alias("amount"))
    )
    exposure = (
        lookup(data["workers_on_shifts"], affected_shifts, SHIFT_KEY, "inner")
        .groupBy("employee")
        .agg(
            count("*").alias("shift_count"),
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            to_money(F.sum("amount")).alias("affected_amount"),
        )
    )
    return (
        data["employees"]
        .withColumnRenamed("id", "employee")
        .join(exposure, "employee", "right")
    )


def nested_ingredient_trace(spark: SparkSession, source: Source) -> DataFrame:
    """List each recipe's ingredients, recursively expanding house-made ingredients.

    ``depth`` is the shortest path length. A recipe that is part of a cycle contains itself.
    """
    lines = Dataset.open(spark, source)["ingredients_in_recipes"].select(
        "recipe", "ingredient"
    )
    house_made = lines.select(col("recipe").alias("ingredient")).distinct()
    lines = materialize(
        with_match_flag(lines, house_made, ["ingredient"], "house_made")
    )
    paths = graphs.compute_shortest_paths(
        lines.filter("house_made").toDF("origin", "end", "house_made")
    )
    nested_lines = tiled_join(paths, lines.withColumnRenamed("recipe", "end"), ["end"])
    return (
        lines.withColumn("depth", lit(1))
        .union(
            nested_lines.select("origin", "ingredient", "house_made", col("depth") + 1)
        )
        .groupBy("recipe", "ingredient")
        .agg(F.min("depth").alias("depth"), first("house_made").alias("house_made"))
    )


def crew_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group workers into connected components by shared shifts, labelled by lowest employee id."""
    roster = Dataset.open(spark, source)["workers_on_shifts"]
    # Linking each crew to one of its members gives the same components as linking every pair.
    representatives = roster.groupBy(*SHIFT_KEY).agg(F.min("employee").alias("b"))
    edges = materialize(
        lookup(roster, representatives, SHIFT_KEY)
        .selectExpr("employee AS a", "b")
        .distinct()
    )
    nodes = edges.select(col("a").alias("node")).distinct()
    labelled = materialize(
        nodes.join(graphs.label_connected_components(edges), "node", "left").select(
            col("node").alias("employee"), coalesce("label", "node").alias("label")
        )
    )
    groups = labelled.groupBy("label").agg(
        F.min("employee").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(labelled, groups, ["label"]).drop("label")


def contact_trace(
    spark: SparkSession,
    source: Source,
    recipe: str = "hearth sausage",
    amount: Decimal = Decimal("1.10"),
) -> DataFrame:
    """Trace possible contamination forward in time from suspect batches through shared shifts.

    A shift is exposed if it produced a suspect batch, or if one of its workers was on an exposed
    shift on an earlier day. Returns each exposed worker's first exposed shift.
    """
    data = Dataset.open(spark, source)
    roster = data["workers_on_shifts"]
    is_suspect = (col("recipe") == recipe) & (col("amount") == amount)
    source_shifts = materialize(
        data["production"].filter(is_suspect).select(*SHIFT_KEY)
    )
    first_exposures = graphs.find_first_exposures(roster, source_shifts).toDF(
        "employee", "shift_date"
    )
    first_shifts = roster.join(first_exposures, ["employee", "shift_date"], "left_semi")
    flagged = with_match_flag(first_shifts, source_shifts, SHIFT_KEY, "at_source")
    return flagged.withColumnRenamed("shift_date", "exposed_on")
