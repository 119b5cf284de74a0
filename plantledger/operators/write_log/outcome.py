"""Compute the final tables and costs from a statement log in which every statement succeeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from plantledger.functions.money import divide_money, to_money
from plantledger.operators.costing import production_row_cost
from plantledger.operators.deletes import DELETE_LOOKUP_COLUMNS
from plantledger.operators.joins import lookup, semi_join, union_all
from plantledger.operators.ordered import running
from plantledger.operators.rules import rename_from_roles
from plantledger.operators.write_log.statements import StatementLog
from plantledger.schema import (
    DELETE,
    DEPARTMENTS,
    EMPLOYEES,
    INGREDIENTS,
    INSERT,
    RECIPE_LINES,
    PRODUCTION,
    RECIPES,
    ROSTER,
    SHIFT_KEY,
    SHIFTS,
    UPDATE,
    Table,
)
from plantledger.sources.scratch import materialize

_MAX_STEP = 2**63 - 1


def compute_final_tables(log: StatementLog, wage: Decimal) -> dict[str, DataFrame]:
    """Return the final state of the six tables that are not append-only."""
    final_tables = {
        table: _drop_deleted_rows(log.rows(table), log, table)
        for table in DELETE_LOOKUP_COLUMNS
    }

    lines = _drop_deleted_rows(
        _drop_deleted_rows(log.rows(RECIPE_LINES), log, RECIPES), log, INGREDIENTS
    )
    final_tables[RECIPE_LINES] = _apply_latest_updates(
        lines, log, RECIPE_LINES, "number"
    )

    departments = _apply_latest_updates(
        final_tables[DEPARTMENTS], log, DEPARTMENTS, "employee"
    )
    departments = lookup(departments, log.last_deletes(EMPLOYEES), ["employee"])
    manager = when(col("deleted") > col("step"), None).otherwise(col("employee"))
    final_tables[DEPARTMENTS] = departments.withColumn("employee", manager)

    updated_cost = to_money(coalesce(zeroifnull("cost") + col("booked"), "cost"))
    final_tables[SHIFTS] = lookup(
        final_tables[SHIFTS], _compute_shift_cost_deltas(log, wage), SHIFT_KEY
    ).withColumn("cost", updated_cost)
    return {
        table.name: rename_from_roles(df.select(*table.roles), table)
        for table, df in final_tables.items()
    }


def _drop_deleted_rows(df: DataFrame, log: StatementLog, table: Table) -> DataFrame:
    """Drop the rows that are removed by a later delete on ``table``."""
    joined = lookup(df, log.last_deletes(table), DELETE_LOOKUP_COLUMNS[table])
    return joined.filter(zeroifnull("deleted") <= col("step")).drop("deleted")


def _apply_latest_updates(
    df: DataFrame, log: StatementLog, table: Table, role: str
) -> DataFrame:
    """Set each row's ``role`` value and ``step`` from its latest update since it was inserted."""
    latest_updates = (
        log.of(UPDATE, table)
        .groupBy(*table.key)
        .agg(max_by(role, "step").alias("new_value"), F.max("step").alias("updated"))
    )
    latest_value = when(col("updated") > col("step"), col("new_value")).otherwise(
        col(role)
    )
    return (
        lookup(df, latest_updates, table.key)
        .withColumns({role: latest_value, "step": greatest("step", "updated")})
        .drop("new_value", "updated")
    )


def _compute_shift_cost_deltas(log: StatementLog, wage: Decimal) -> DataFrame:
    """Return the cost that new production and roster rows add to each shift, as ``booked``."""
    new_production = log.of(INSERT, PRODUCTION).select(
        "recipe", "step", *SHIFT_KEY, col("number").alias("amount")
    )
    events = materialize(
        union_all([new_production, _compute_recipe_batch_deltas(log, new_production)])
    )
    running_totals = running(
        events,
        ["recipe"],
        ["step"],
        sums={"weight": col("kilos"), "cost": col("worth")},
    )
    unit_cost = divide_money(col("cost").cast("decimal(24,4)"), col("weight"))
    costed_production = running_totals.dropna(subset="amount").withColumn(
        "unit_cost", unit_cost
    )
    return (
        costed_production.select(*SHIFT_KEY, production_row_cost().alias("booked"))
        .union(log.of(INSERT, ROSTER).select(*SHIFT_KEY, lit(wage)))
        .groupBy(*SHIFT_KEY)
        .agg(F.sum("booked").alias("booked"))
    )


def _compute_recipe_batch_deltas(
    log: StatementLog, new_production: DataFrame
) -> DataFrame:
    """Return batch weight (``kilos``) and cost (``worth``) deltas for recipes with new production.

    A recipe or ingredient name can be deleted and reused. The step of the next delete identifies
    each version of the name, and also ends the validity interval of that version's lines.
    """
    inserted_lines = log.rows(RECIPE_LINES).withColumn("inserts", lit(1))
    events = union_all(
        [
            inserted_lines,
            log.of(UPDATE, RECIPE_LINES).select(*RECIPE_LINES.roles, "step"),
        ]
    )
    events = semi_join(events, new_production.select("recipe").distinct(), ["recipe"])
    events = _with_next_delete_step(
        _with_next_delete_step(events, log, RECIPES), log, INGREDIENTS
    )
    line_history = running(
        materialize(events),
        [*RECIPE_LINES.key, "recipe_end", "ingredient_end"],
        ["step"],
        sums={"exists": col("inserts")},
        previous={"former": zeroifnull("number")},
    )
    prices = _with_next_delete_step(log.rows(INGREDIENTS), log, INGREDIENTS).selectExpr(
        "ingredient", "ingredient_end", "number AS price", "step AS listed"
    )
    weight_delta = zeroifnull("number") - when(
        col("inserts").isNull(), col("former")
    ).otherwise(0)
    valid_from = greatest("step", "listed")
    valid_to = least("recipe_end", "ingredient_end")
    start_event = struct(valid_from.alias("step"), weight_delta.alias("kilos"))
    end_event = struct(valid_to.alias("step"), (-weight_delta).alias("kilos"))
    return (
        lookup(line_history, prices, ["ingredient", "ingredient_end"], "inner")
        .filter((col("exists") > 0) & (valid_from < valid_to))
        .select("recipe", "price", inline(array(start_event, end_event)))
        .selectExpr("recipe", "step", "kilos", "kilos * price AS worth")
    )


def _with_next_delete_step(df: DataFrame, log: StatementLog, table: Table) -> DataFrame:
    """Add the step of the next delete on ``table`` that matches each row, or ``_MAX_STEP`` if none."""
    end_column = f"{table.noun}_end"
    deletes = log.of(DELETE, table).select(
        *table.key, "step", col("step").alias("deleted")
    )
    events = materialize(union_all([df, deletes]).withColumn("countdown", -col("step")))
    backfilled = running(
        events, table.key, ["countdown"], previous={end_column: col("deleted")}
    )
    return backfilled.filter(col("deleted").isNull()).select(
        *df.columns, coalesce(end_column, lit(_MAX_STEP)).alias(end_column)
    )
