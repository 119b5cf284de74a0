"""Ingredient consumption and spend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, inline, lit, struct, trunc

from plantledger.functions.money import divide_money, sum_kilos
from plantledger.operators.costing import join_ingredient_prices
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import running
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize

_SPEND_TYPE = "decimal(24,2)"


def ingredient_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly consumption in kilos and spend for each ingredient, for purchasing.

    Output is allocated to a recipe's listed ingredients by weight; only positive amounts count.
    """
    data = Dataset.open(spark, source)
    lines_df = _get_positive_priced_lines(data, data["ingredients"])
    # Collapse to one row per recipe so the join stays a lookup. The array size is bounded by the
    # number of months.
    output_df = (
        _filter_positive_amounts(data["production"])
        .groupBy("recipe", trunc("shift_date", "month").alias("month_start"))
        .agg(sum_kilos().cast("double").alias("made"))
        .groupBy("recipe")
        .agg(collect_list(struct("month_start", "made")).alias("months"))
    )
    quantity = F.sum(col("made") * col("amount") / col("batch_weight"))
    return (
        lookup(
            lines_df,
            output_df.join(_compute_batch_weights(lines_df), "recipe"),
            ["recipe"],
            "inner",
        )
        .select("*", inline("months"))
        .groupBy("month_start", "ingredient")
        .agg(
            quantity.alias("quantity"),
            (quantity * first("price_per_unit")).alias("spend"),
        )
    )


def ingredient_spend_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all ingredients by total production spend, with cumulative shares.

    Only positive amounts and prices count, and each recipe line's spend is rounded to cents.
    """
    data = Dataset.open(spark, source)
    lines_df = _get_positive_priced_lines(
        data, data["ingredients"].filter(col("price_per_unit") > 0)
    )
    output_df = (
        _filter_positive_amounts(data["production"])
        .groupBy("recipe")
        .agg(sum_kilos().alias("made"))
    )
    line_spend = divide_money(
        col("made") * col("amount") * col("price_per_unit"), col("batch_weight")
    )
    spend_df = materialize(
        lookup(
            lines_df,
            output_df.join(_compute_batch_weights(lines_df), "recipe"),
            ["recipe"],
            "inner",
        )
        .groupBy("ingredient")
        .agg(F.sum(line_spend).cast(_SPEND_TYPE).alias("spend"))
        .filter(col("spend") > 0)
    )
    ranked_df = running(
        spend_df.withColumn("descending", -col("spend")),
        [],
        ["descending", "ingredient"],
        sums={"spend_rank": lit(1), "cumulative_spend": col("spend")},
    )
    cumulative_spend = col("cumulative_spend")
    total_spend = spend_df.agg(F.sum("spend")).scalar()
    return ranked_df.drop("descending").withColumns(
        {
            "cumulative_spend": cumulative_spend.cast(_SPEND_TYPE),
            "cumulative_share": cumulative_spend.cast("double") / total_spend,
        }
    )


def _filter_positive_amounts(df: DataFrame) -> DataFrame:
    return df.filter(col("amount") > 0)


def _get_positive_priced_lines(data: Dataset, ingredients_df: DataFrame) -> DataFrame:
    return join_ingredient_prices(
        _filter_positive_amounts(data["ingredients_in_recipes"]), ingredients_df
    )


def _compute_batch_weights(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("recipe").agg(sum_kilos().alias("batch_weight"))
