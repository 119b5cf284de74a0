"""Constraint checks and statistics for the stored tables, as Parquet enforces no constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from plantledger.functions.money import sum_kilos
from plantledger.operators.costing import join_ingredient_prices, join_recipe_facts
from plantledger.operators.joins import union_all
from plantledger.operators.profiles import (
    build_count_table,
    compute_approx_profile,
    compute_exact_profile,
)
from plantledger.operators.rules import (
    ORPHAN_COLUMNS,
    rename_to_roles,
    orphans,
    with_rule_violations,
)
from plantledger.schema import EMPLOYEES, INGREDIENTS, PRODUCTION, ROSTER, TABLES
from plantledger.sources.dataset import Dataset, Source


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphan rows for all eight foreign keys, once per violated key. Null keys pass."""
    data = Dataset.open(spark, source)
    return union_all(
        orphans(data[child.name], child, data[fk.parent.name], fk.parent)
        for child in TABLES
        for fk in child.foreign_keys
    ).select(ORPHAN_COLUMNS)


def check_positive(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored prices, recipe amounts and production amounts that are 0 or less. Nulls pass."""
    data = Dataset.open(spark, source)
    violations_df = union_all(
        rename_to_roles(data[table.name], table)
        .filter(col(field.role) <= 0)
        .withColumns({"table_name": lit(table.name), "bad_value": col(field.role)})
        for table in TABLES
        for field in table.fields
        if field.positive
    )
    is_price = col("table_name") == INGREDIENTS.name
    rule_name = when(is_price, "price_not_positive").otherwise("amount_not_positive")
    detail_cols = ["shift_date", "department", "recipe", "ingredient", "bad_value"]
    return violations_df.select(
        "table_name", *detail_cols, rule_name.alias("rule_name")
    )


def check_costable(spark: SparkSession, source: Source) -> DataFrame:
    """Return production rows whose recipe has no listed ingredient or a total weight of zero.

    Invalid recipes are identified first. There are usually few, so the join does not shuffle
    production rows.
    """
    data = Dataset.open(spark, source)
    lines_df = join_ingredient_prices(
        data["ingredients_in_recipes"], data["ingredients"]
    )
    # Replace null amounts with zero, so only a recipe without lines has a null weight.
    amounts_df = lines_df.select("recipe", zeroifnull("amount").alias("amount"))
    weight = sum_kilos()
    recipe_violation = when(weight.isNull(), "no_lines").when(weight == 0, "no_weight")
    invalid_recipes_df = (
        union_all([amounts_df, data["production"].select("recipe")])
        .groupBy("recipe")
        .agg(recipe_violation.alias("rule_name"))
        .dropna()
    )
    # A null recipe joins to neither a line nor an invalid recipe, so flag it explicitly.
    row_violation = when(col("recipe").isNull(), "no_lines").otherwise(col("rule_name"))
    validated_df = join_recipe_facts(data["production"], invalid_recipes_df).withColumn(
        "rule_name", row_violation
    )
    return validated_df.dropna(subset="rule_name")


def rule_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored rows violating each declared rule, including duplicate keys, for monitoring."""
    data = Dataset.open(spark, source)
    violations_df = union_all(
        with_rule_violations(data[table.name], table, data, check_keys=True).select(
            lit(table.name).alias("table_name"),
            explode("broken_rules").alias("rule_name"),
        )
        for table in TABLES
    )
    return violations_df.groupBy("table_name", "rule_name").agg(
        count("*").alias("broken_rows")
    )


def row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each stored table, for reconciling copies. No columns are read."""
    data = Dataset.open(spark, source)
    return build_count_table(
        {table.name: {"row_count": data[table.name]} for table in TABLES}
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact statistics for every column of the eight stored tables."""
    data = Dataset.open(spark, source)
    return compute_exact_profile({table.name: data[table.name] for table in TABLES})


def approx_table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute low-cost statistics for the large tables, using approximate distinct counts."""
    data = Dataset.open(spark, source)
    return compute_approx_profile(
        {t.name: data[t.name] for t in (EMPLOYEES, PRODUCTION, ROSTER)}
    )
