"""Jobs that generate seeded test data. Sizes default to those of the source tables."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    length,
    lit,
    size,
)

from plantledger.operators import generators
from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import lookup, union_all
from plantledger.operators.ordered import with_row_number
from plantledger.operators.rules import select_keys, with_rule_violations
from plantledger.plans.costing.shifts import recompute_shift_costs
from plantledger.schema import (
    RECIPE_LINES,
    RECIPES,
    ROSTER,
    SHIFTS,
    TABLES,
    DEPENDENCY_TIERS,
)
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize

DEFAULT_SEED = 1


def generate_employees(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test employees with random names and phone numbers."""
    return generators.employees(spark, _size(spark, source, "employees", count), seed)


def generate_ingredients(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test ingredients with unique random names and prices from 0.01 to 99.99."""
    return generators.ingredients(
        spark, _size(spark, source, "ingredients", count), seed
    )


def generate_recipes(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate unique test recipe names."""
    return generators.recipes(spark, _size(spark, source, "recipes", count), seed)


def generate_departments(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test departments, each with a manager sampled from all source employees."""
    data = Dataset.open(spark, source)
    departments = generators.departments(
        spark, _size(spark, data, "departments", count)
    )
    return generators.with_random_parent(
        departments, "id", data["employees"], "manager", seed
    )


def generate_shifts(
    spark: SparkSession,
    source: Source,
    start: date = generators.CALENDAR_START,
    days: int = generators.DAYS_PER_PLANT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one test shift per day after ``start``, each in a random source department."""
    departments = Dataset.open(spark, source)["departments"]
    shifts = generators.with_random_parent(
        generators.generate_shift_calendar(spark, start, days),
        "date_of_shift",
        departments,
        "department",
        seed,
    )
    return shifts.dropna(subset="department").select(*SHIFTS.columns)


def generate_roster(
    spark: SparkSession,
    source: Source,
    max_shifts: int = generators.DAYS_PER_PLANT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a test roster in which each employee works a random number of the earliest shifts.

    Only the lowest department id is used for each day, so no employee is double-booked.
    """
    data = Dataset.open(spark, source)
    shifts = select_keys(data, SHIFTS)
    daily_shifts = shifts.groupBy("shift_date").agg(
        F.min("department").alias("department")
    )
    calendar = with_row_number(materialize(daily_shifts), ["shift_date"])
    earliest_shifts = broadcast(calendar.filter(col("ordinal") <= max_shifts))
    positions = generators.generate_shift_positions(data["employees"], max_shifts, seed)
    return lookup(positions, earliest_shifts, ["ordinal"], "inner")


def generate_production(
    spark: SparkSession,
    source: Source,
    recipes: int = generators.RECIPES_PER_SHIFT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test production rows: each shift gets random amounts of the first recipes by name."""
    data = Dataset.open(spark, source)
    recipe_names = generators.first_sorted_names(data["recipes"], recipes)
    return generators.explode_with_random_amounts(
        select_keys(data, SHIFTS), recipe_names, "recipe", seed
    )


def generate_bom(
    spark: SparkSession,
    source: Source,
    lines: int = generators.LINES_PER_RECIPE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test recipe lines: each recipe gets random amounts of the first ingredients by name.

    Ingredients whose names exceed the recipe line's column length are skipped.
    """
    data = Dataset.open(spark, source)
    is_valid_length = length("name") <= RECIPE_LINES.field("ingredient").max_length
    ingredient_names = generators.first_sorted_names(
        data["ingredients"].filter(is_valid_length), lines
    )
    return generators.explode_with_random_amounts(
        select_keys(data, RECIPES), ingredient_names, "ingredient", seed
    )


def generate_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    plants: int | None = None,
    seed: int = DEFAULT_SEED,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Write all eight tables with consistent, costed test data, and validate the result.

    ``plants`` defaults to the number needed to match the source's production row count. Returns
    each table's row count, invalid row count and coverage: distinct workers for the roster, costed
    rows for the shifts, and all rows for other tables.
    """
    state = write_generated_tables(
        Dataset.open(spark, source), target, plants, seed, wage
    ).publish()
    coverage_exprs = {ROSTER: count_distinct("employee"), SHIFTS: F.count("cost")}
    return union_all(
        with_rule_violations(state[table.name], table, state, check_keys=True).agg(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            coverage_exprs.get(table, F.count("*")).alias("covered"),
            count_if(size("broken_rules") > 0).alias("broken_rows"),
        )
        for table in TABLES
    )


def write_generated_tables(
    data: Dataset, target: str | None, plants: int | None, seed: int, wage: Decimal
) -> Dataset:
    """Write generated tables in dependency order to a new, unpublished state in ``target``."""
    spark = data.spark
    if plants is None:
        rows_per_plant = generators.DAYS_PER_PLANT * generators.RECIPES_PER_SHIFT
        plants = max(math.ceil(data["production"].count() / rows_per_plant), 1)
    tables = generators.generate_plant_tables(spark, plants, seed)
    tables["shifts"] = recompute_shift_costs(tables, wage)
    state = Dataset.empty(spark, target)
    for tier in DEPENDENCY_TIERS:
        state = state.write(**{table.name: tables[table.name] for table in tier})
    return state


def _size(spark: SparkSession, source: Source, table: str, count: int | None) -> int:
    return Dataset.open(spark, source)[table].count() if count is None else count
