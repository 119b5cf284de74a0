"""Generate synthetic test tables of any size. The same seed gives the same rows on any cluster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat_ws,
    date_add,
    explode,
    lit,
    sequence,
    sort_array,
)

from plantledger.functions import draws
from plantledger.functions.draws import random_bits
from plantledger.operators.joins import lookup
from plantledger.operators.ordered import with_row_number
from plantledger.schema import STORED_COST

# Fictional first names, surnames, meats and styles for generated rows.
FIRST_NAMES = (
    "Aldric",
    "Brenna",
    "Corvin",
    "Delma",
    "Evrard",
    "Fenna",
    "Gorlan",
    "Halwen",
    "Ivoran",
    "Jessic",
    "Korwen",
    "Liora",
    "Marrek",
    "Nerys",
    "Osvin",
    "Perrin",
    "Quilla",
    "Rovena",
    "Selvar",
    "Tamsa",
)
SURNAMES = (
    "Ashvale",
    "Brackmoor",
    "Caldwen",
    "Dunmarsh",
    "Elmridge",
    "Farrowin",
    "Glenholt",
    "Hartwyn",
    "Ironmere",
    "Juniver",
    "Kestrow",
    "Larchmon",
    "Mossford",
    "Northam",
    "Oakhelm",
    "Pellgrove",
    "Rookwell",
)
MEATS = ("banger", "brawn", "gammon", "loin", "rasher", "terrine")
STYLES = ("aged", "glazed", "herbed", "potted", "rustic", "salted", "smoky", "spiced")
DEPARTMENT_NAMES = ("A", "B", "C", "D", "E")

PHONE_RANGE = (500_000_000, 899_999_999)
MAX_PRICE_CENTS = 9999
MAX_AMOUNT_CENTS = 999
CALENDAR_START = date(2017, 1, 1)

# The size of one generated plant.
EMPLOYEES_PER_PLANT = 50
INGREDIENTS_PER_PLANT = 128
RECIPES_PER_PLANT = 128
DAYS_PER_PLANT = 100
LINES_PER_RECIPE = 10
RECIPES_PER_SHIFT = 50


def employees(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate employees with 1-based ids, random names and nine-digit phone numbers."""
    return spark.range(1, count + 1).select(
        "id",
        draws.word(random_bits(seed, "first name", "id"), FIRST_NAMES).alias("name"),
        draws.word(random_bits(seed, "surname", "id"), SURNAMES).alias("surname"),
        draws.uniform_int(random_bits(seed, "phone", "id"), *PHONE_RANGE)
        .cast("string")
        .alias("phone"),
    )


def ingredients(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ingredients with 1-based ordinals, unique random names and random prices."""
    return spark.range(1, count + 1).select(
        col("id").alias("ordinal"),
        draws.unique_random_string(seed, col("id")).alias("name"),
        draws.quantity(random_bits(seed, "price", "id"), MAX_PRICE_CENTS).alias(
            "price_per_unit"
        ),
    )


def recipes(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate recipes named after a random meat and style, plus the ordinal for uniqueness."""
    meat = draws.word(random_bits(seed, "meat", "id"), MEATS)
    style = draws.word(random_bits(seed, "style", "id"), STYLES)
    return spark.range(1, count + 1).select(
        col("id").alias("ordinal"), concat_ws(" ", meat, style, "id").alias("name")
    )


def departments(spark: SparkSession, count: int) -> DataFrame:
    """Generate departments with 1-based ids and names that cycle from A to E."""
    name = lit(list(DEPARTMENT_NAMES))[(col("id") - 1) % len(DEPARTMENT_NAMES)]
    return spark.range(1, count + 1).select("id", name.alias("name"))


def generate_shift_calendar(spark: SparkSession, start: date, days: int) -> DataFrame:
    """Generate one shift per day after ``start``, with a null cost and no department yet."""
    return spark.range(1, days + 1).select(
        date_add(lit(start), col("id").cast("int")).alias("date_of_shift"),
        lit(None).cast(STORED_COST).alias("cost"),
    )


def with_random_parent(
    df: DataFrame, key_col: str, parents: DataFrame, output_col: str, seed: int
) -> DataFrame:
    """Add a parent id sampled uniformly with replacement as ``output_col``; null without parents.

    Parents are sampled by row number, so gaps in their ids do not bias the result.
    """
    numbered_parents = with_row_number(
        parents.select(col("id").alias(output_col)), [output_col], "_position"
    )
    position = draws.uniform_int(
        random_bits(seed, output_col, key_col), 1, max(parents.count(), 1)
    )
    return lookup(
        df.withColumn("_position", position), numbered_parents, ["_position"]
    ).drop("_position")


def generate_shift_positions(
    employees_df: DataFrame, max_shifts: int, seed: int
) -> DataFrame:
    """Generate calendar positions for each employee, from 1 up to a random number of shifts."""
    num_shifts = draws.rounded_uniform_int(
        random_bits(seed, "shifts worked", "id"), 1, max_shifts
    )
    positions = explode(sequence(lit(1), num_shifts))
    return employees_df.select(col("id").alias("employee"), positions.alias("ordinal"))


def explode_with_random_amounts(
    df: DataFrame, items: Column, output_col: str, seed: int
) -> DataFrame:
    """Explode the ``items`` array into ``output_col`` and give each row a random ``amount``.

    Columns whose names start with an underscore are dropped.
    """
    key_cols = [column for column in df.columns if not column.startswith("_")]
    amount = draws.quantity(
        random_bits(seed, f"{output_col} amount", *key_cols, output_col),
        MAX_AMOUNT_CENTS,
    )
    return df.select(*key_cols, explode(items).alias(output_col)).withColumn(
        "amount", amount
    )


def first_sorted_names(df: DataFrame, count: int) -> Column:
    """Return the first ``count`` names in code point order as an array literal."""
    first_rows = df.select("name").orderBy("name").limit(count).collect()
    return lit([row.name for row in first_rows]).cast("array<string>")


def generate_plant_tables(
    spark: SparkSession, num_plants: int, seed: int
) -> dict[str, DataFrame]:
    """Generate all eight tables for ``num_plants`` plants with disjoint keys and null shift costs.

    A row's plant is derived from its id or ordinal, so each join key and group spans one plant.
    """

    def plant_index(ordinal_col: str, per_plant: int) -> Column:
        return call_function("div", col(ordinal_col) - 1, lit(per_plant)).alias(
            "_plant"
        )

    def random_id_in_plant(output_col: str, per_plant: int, *key_cols: str) -> Column:
        local_id = draws.uniform_int(
            random_bits(seed, output_col, "_plant", *key_cols), 1, per_plant
        )
        return (col("_plant") * per_plant + local_id).alias(output_col)

    def first_names_per_plant(df: DataFrame, per_plant: int, limit: int) -> DataFrame:
        sorted_names = sort_array(collect_list("name"))
        return df.groupBy(plant_index("ordinal", per_plant)).agg(
            F.slice(sorted_names, 1, limit).alias("_names")
        )

    employees_df = employees(spark, num_plants * EMPLOYEES_PER_PLANT, seed)
    ingredients_df = ingredients(spark, num_plants * INGREDIENTS_PER_PLANT, seed)
    recipes_df = recipes(spark, num_plants * RECIPES_PER_PLANT, seed)
    departments_df = departments(spark, num_plants * len(DEPARTMENT_NAMES))
    days_df = spark.range(1, num_plants * DAYS_PER_PLANT + 1).select(
        plant_index("id", DAYS_PER_PLANT),
        ((col("id") - 1) % DAYS_PER_PLANT + 1).alias("ordinal"),
    )
    shift_key_cols = [
        date_add(lit(CALENDAR_START), col("ordinal").cast("int")).alias("shift_date"),
        random_id_in_plant("department", len(DEPARTMENT_NAMES), "ordinal"),
    ]
    shift_recipes_df = days_df.select("_plant", *shift_key_cols).join(
        first_names_per_plant(recipes_df, RECIPES_PER_PLANT, RECIPES_PER_SHIFT),
        "_plant",
    )
    recipe_ingredients_df = recipes_df.select(
        plant_index("ordinal", RECIPES_PER_PLANT), col("name").alias("recipe")
    ).join(
        first_names_per_plant(ingredients_df, INGREDIENTS_PER_PLANT, LINES_PER_RECIPE),
        "_plant",
    )
    roster_df = generate_shift_positions(employees_df, DAYS_PER_PLANT, seed)
    roster_df = roster_df.select("*", plant_index("employee", EMPLOYEES_PER_PLANT))
    return {
        "employees": employees_df,
        "ingredients": ingredients_df.drop("ordinal"),
        "recipes": recipes_df.drop("ordinal"),
        "departments": departments_df.select(
            "*", plant_index("id", len(DEPARTMENT_NAMES))
        ).select(
            "id", "name", random_id_in_plant("manager", EMPLOYEES_PER_PLANT, "id")
        ),
        "ingredients_in_recipes": explode_with_random_amounts(
            recipe_ingredients_df, col("_names"), "ingredient", seed
        ),
        "shifts": days_df.select(*shift_key_cols, lit(None).cast(STORED_COST)).toDF(
            "date_of_shift", "department", "cost"
        ),
        "production": explode_with_random_amounts(
            shift_recipes_df, col("_names"), "recipe", seed
        ),
        "workers_on_shifts": roster_df.select("employee", *shift_key_cols),
    }
