"""Recipe costs and the impact of price changes on them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from plantledger.functions.money import to_money, sum_kilos, sum_money
from plantledger.operators import costing, pricing
from plantledger.operators.changes import accepted, refused
from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import lookup, union_all
from plantledger.schema import SHIFT_KEY
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.journal import get_opening_prices
from plantledger.sources.scratch import materialize, materialize_all, scratch_scope


def recipe_batch_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total weight and exact ingredient cost of one batch of each recipe."""
    data = Dataset.open(spark, source)
    return (
        costing.join_ingredient_prices(
            data["ingredients_in_recipes"], data["ingredients"]
        )
        .groupBy("recipe")
        .agg(
            sum_kilos().alias("total_amount"),
            costing.batch_cost().cast("decimal(24,4)").alias("total_cost"),
        )
    )


def recipe_unit_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each recipe's cost per kilo: the amount-weighted mean price of listed ingredients."""
    data = Dataset.open(spark, source)
    return costing.unit_costs(data["ingredients_in_recipes"], data["ingredients"])


def house_made_price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each house-made ingredient's listed price with its recipe's unit cost.

    Recipes are costed at the listed price, so a gap misstates the cost of every recipe that uses
    the ingredient.
    """
    data = Dataset.open(spark, source)
    usage_counts = data["ingredients_in_recipes"].groupBy("ingredient").count()
    return (
        data["ingredients"]
        .withColumnRenamed("name", "ingredient")
        .join(
            recipe_unit_cost(spark, data).withColumnRenamed("recipe", "ingredient"),
            "ingredient",
        )
        .join(usage_counts, "ingredient", "left")
        .select(
            "ingredient",
            "price_per_unit",
            "unit_cost",
            to_money(col("price_per_unit") - col("unit_cost")).alias("price_gap"),
            zeroifnull("count").alias("recipes_using"),
        )
    )


def recipe_full_cost(
    spark: SparkSession, source: Source, wage: Decimal = DEFAULT_WAGE
) -> DataFrame:
    """Compute each product's cost per kilo, including allocated labour cost.

    A shift's wages are allocated to its positive production rows in proportion to amount.
    """
    data = Dataset.open(spark, source)
    production = data["production"].filter(col("amount") > 0)
    workers = data["workers_on_shifts"].select(*SHIFT_KEY, lit(1).alias("workers"))
    wage_rates = (
        union_all([production.select(*SHIFT_KEY, "amount"), workers])
        .groupBy(*SHIFT_KEY)
        .agg((F.sum("workers") * float(wage) / sum_kilos()).alias("wages_per_kilo"))
    )
    recipe_totals = (
        lookup(production, wage_rates, SHIFT_KEY)
        .groupBy("recipe")
        .agg(
            sum_kilos().alias("total_amount"),
            zeroifnull(F.sum(col("amount") * col("wages_per_kilo"))).alias(
                "labour_cost"
            ),
        )
    )
    full_cost = col("unit_cost") + col("labour_cost") / col("total_amount")
    return recipe_totals.join(recipe_unit_cost(spark, data), "recipe", "left").select(
        "recipe",
        "total_amount",
        "unit_cost",
        "labour_cost",
        full_cost.alias("full_unit_cost"),
    )


@scratch_scope()
def price_change_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Log every accepted price update with its old price, new price and a message.

    Updates that leave the price unchanged are also logged. Writes the log to ``price_audit`` and
    rejected updates to ``unaudited_price_changes``.
    """
    data = Dataset.open(spark, source)
    validated = materialize(
        pricing.screen_prices(data["price_changes"], get_opening_prices(data))
    )
    written = data.into(target).write(
        price_audit=pricing.with_audit_message(
            pricing.price_moves(accepted(validated))
        ),
        unaudited_price_changes=refused(validated),
    )
    return written.publish()["price_audit"]


def recipe_unit_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of each recipe's cost per kilo across all price changes.

    Version 0 uses the opening prices, and a new version starts whenever the rounded cost changes.
    """
    data = Dataset.open(spark, source)
    opening_prices = get_opening_prices(data)
    validated = materialize(
        pricing.screen_prices(data["price_changes"], opening_prices)
    )
    lines, price_moves = materialize_all(
        costing.join_ingredient_prices(data["ingredients_in_recipes"], opening_prices),
        pricing.price_moves(accepted(validated)),
    )
    return pricing.unit_cost_versions(lines, price_moves)


def price_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the cost of each department's recorded production at opening and latest prices."""
    data = Dataset.open(spark, source)
    prices = (
        get_opening_prices(data)
        .join(pricing.latest_prices(data["price_changes"]), "name", "left")
        .withColumn("latest_price", coalesce("latest_price", "price_per_unit"))
    )
    recipe_costs = (
        costing.join_ingredient_prices(data["ingredients_in_recipes"], prices)
        .groupBy("recipe")
        .agg(
            costing.unit_cost().alias("stored"),
            costing.unit_cost("latest_price").alias("latest"),
        )
        .dropna()
    )
    cost_before = col("before")
    cost_after = col("after")
    return (
        costing.join_recipe_facts(data["production"], recipe_costs, "inner")
        .withColumns(
            {
                "before": costing.production_row_cost("stored"),
                "after": costing.production_row_cost("latest"),
            }
        )
        .groupBy("department")
        .agg(
            sum_money(cost_before).alias("cost_before"),
            sum_money(cost_after).alias("cost_after"),
            to_money(sum_money(cost_after) - sum_money(cost_before)).alias(
                "cost_change"
            ),
            count_if(cost_before != cost_after).alias("affected_rows"),
        )
    )
