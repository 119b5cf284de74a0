"""Statistics on production batch sizes and counts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    first,
    inline,
    lit,
    percentile,
    percentile_approx,
)

from plantledger.operators.costing import join_recipe_facts
from plantledger.sources.dataset import Dataset, Source

_MEDIAN_TYPE = "decimal(12,4)"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def production_outliers(
    spark: SparkSession, source: Source, factor: Decimal = Decimal(6)
) -> DataFrame:
    """Find production rows with outlier amounts for their recipe, such as data entry errors.

    An outlier is more than ``factor`` times the median absolute deviation (MAD) from the recipe's
    median. The median and MAD are exact and computed from counts per amount. Amounts have only six
    digits, so the number of rows per task is bounded even for the most frequent recipe.
    """
    production = Dataset.open(spark, source)["production"]
    # In cents, both medians are multiples of 0.25, which floating point represents exactly.
    cents = (col("amount") * 100).cast("int").alias("cents")
    amount_counts = production.groupBy("recipe", cents).count()
    median = percentile("cents", 0.5, col("count")).over(Window.partitionBy("recipe"))
    mad = percentile(F.abs(col("cents") - col("median")), 0.5, col("count"))
    recipe_stats = (
        amount_counts.withColumn("median", median)
        .groupBy("recipe")
        .agg(
            (first("median") / 100).cast(_MEDIAN_TYPE).alias("median_amount"),
            (mad / 100).cast(_MEDIAN_TYPE).alias("median_deviation"),
        )
        .filter(col("median_deviation") > 0)
    )
    abs_deviation = F.abs(col("amount") - col("median_amount"))
    production_with_stats = join_recipe_facts(production, recipe_stats, "inner")
    return production_with_stats.filter(
        abs_deviation > col("median_deviation") * lit(factor)
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 batch sizes per recipe, to within ``rank_error`` in rank."""
    production = Dataset.open(spark, source)["production"]
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return production.groupBy("recipe").agg(
        count("*").alias("row_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def approx_heavy_recipes(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find the most frequent recipes with a frequent-items sketch, without shuffling production.

    The result includes every recipe with at least ``share`` of the rows, and none with less than
    half of that share.
    """
    production = Dataset.open(spark, source)["production"]
    # The sketch's relative error is at most 3.5 / max_items_tracked, under a fifth of the share.
    max_items_tracked = math.ceil(20 / share)
    top_recipes = call_function(
        "approx_top_k", col("recipe"), lit(math.ceil(2 / share)), lit(max_items_tracked)
    )
    return (
        production.agg(top_recipes.alias("leaders"), count("*").alias("total_rows"))
        .select(inline("leaders").alias("recipe", "rows_estimate"), "total_rows")
        .filter(col("rows_estimate") >= col("total_rows") * (0.75 * share))
    )
