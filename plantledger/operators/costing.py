"""Compute recipe and shift costs from a single fixed price list.

A recipe's unit cost (cost per kilo) is the amount-weighted mean price of its ingredients, rounded
to cents. A production row costs the unit cost times its amount, again rounded to cents, and each
worker on a shift costs a flat wage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from plantledger.functions.money import divide_money, to_money, sum_kilos, sum_money
from plantledger.operators.joins import (
    balanced_lookup,
    estimate_shuffle_partitions,
    union_all,
)
from plantledger.operators.rules import Tables, rename_from_roles, rename_to_roles
from plantledger.schema import SHIFT_KEY, SHIFTS
from plantledger.sources.scratch import materialize

DEFAULT_WAGE = Decimal(10)


def join_ingredient_prices(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Inner-join recipe lines to their ingredients, adding the other ingredient columns.

    Common ingredients appear in most recipes and skew the join key, so the lines of one ingredient
    are never shuffled into a single task.
    """
    prices = ingredients.withColumnRenamed("name", "ingredient")
    return balanced_lookup(lines, prices, ["ingredient"], "inner")


def batch_cost(price_col: str = "price_per_unit") -> Column:
    """Aggregate a recipe's priced lines into the exact cost of one batch."""
    return F.sum(col("amount") * col(price_col))


def unit_cost(price_col: str = "price_per_unit") -> Column:
    """Aggregate a recipe's priced lines into its unit cost; null if their total weight is zero."""
    return divide_money(batch_cost(price_col), sum_kilos())


def unit_costs(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return ``recipe`` and ``unit_cost`` for each recipe with at least one priced line."""
    return (
        join_ingredient_prices(lines, ingredients)
        .groupBy("recipe")
        .agg(unit_cost().alias("unit_cost"))
    )


def join_recipe_facts(
    production: DataFrame, recipe_facts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a derived table with one row per recipe onto production, the largest table.

    The planner greatly overestimates the size of a join result and would shuffle production.
    Materializing ``recipe_facts`` gives it a known size, so it is broadcast when small enough.
    """
    return balanced_lookup(production, materialize(recipe_facts), ["recipe"], how)


def production_row_cost(unit_cost_col: str = "unit_cost") -> Column:
    """Return the cost of a production row, or null if it has no unit cost."""
    return to_money(col(unit_cost_col) * col("amount"))


def aggregate_shift_activity(
    production: DataFrame, roster: DataFrame, recipe_costs: DataFrame, wage: Decimal
) -> DataFrame:
    """Compute total_amount, material_cost and labour_cost per shift with production or workers.

    A measure is null if no row contributes to it. Both tables go through one partial aggregation,
    so a shift with many rows shuffles no more data than one with few.
    """
    production_costs = join_recipe_facts(production, recipe_costs).select(
        *SHIFT_KEY, "amount", production_row_cost().alias("cost")
    )
    worker_rows = roster.select(*SHIFT_KEY, lit(1).alias("workers"))
    return (
        union_all([production_costs, worker_rows])
        .groupBy(*SHIFT_KEY)
        .agg(
            sum_kilos().alias("total_amount"),
            sum_money(col("cost")).alias("material_cost"),
            to_money(F.sum("workers") * lit(wage)).alias("labour_cost"),
        )
    )


def with_recomputed_cost(shifts: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``recomputed_cost`` to the shifts; null for those with no workers or costed production."""
    material_cost = col("material_cost")
    labour_cost = col("labour_cost")
    total_cost = to_money(
        coalesce(material_cost + labour_cost, material_cost, labour_cost)
    )
    costs = activity.select(*SHIFT_KEY, total_cost.alias("recomputed_cost"))
    renamed_shifts = rename_to_roles(shifts, SHIFTS)
    if num_partitions := estimate_shuffle_partitions(
        shifts.sparkSession, shifts.count()
    ):
        renamed_shifts = renamed_shifts.repartition(num_partitions, *SHIFT_KEY)
        costs = costs.repartition(num_partitions, *SHIFT_KEY)
    return rename_from_roles(
        renamed_shifts.join(costs, list(SHIFT_KEY), "left"), SHIFTS
    )


def shift_sheets(data: Tables) -> DataFrame:
    """Summarise every shift: ``production_rows``, ``total_amount``, ``workers`` and stored cost."""
    production_by_shift = data["production"].groupBy(*SHIFT_KEY)
    production_totals = production_by_shift.agg(
        count("*").alias("rows"), sum_kilos().alias("kilos")
    )
    worker_counts = data["workers_on_shifts"].groupBy(*SHIFT_KEY).count()
    summaries = (
        rename_to_roles(data["shifts"], SHIFTS)
        .join(production_totals, list(SHIFT_KEY), "left")
        .join(worker_counts, list(SHIFT_KEY), "left")
        .select(
            *SHIFT_KEY,
            zeroifnull("rows").alias("production_rows"),
            to_money(zeroifnull("kilos")).alias("total_amount"),
            zeroifnull("count").alias("workers"),
            to_money(col("cost")).alias("cost"),
        )
    )
    return rename_from_roles(summaries, SHIFTS)
