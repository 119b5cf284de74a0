"""Shift costs recomputed from the stored production and roster tables, at the stored prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, zeroifnull

from plantledger.functions.money import to_money, sum_money
from plantledger.operators import costing
from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import union_all
from plantledger.operators.rules import Tables
from plantledger.plans.costing.recipes import recipe_unit_cost
from plantledger.schema import SHIFT_KEY
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import scratch_scope


@scratch_scope()
def shift_cost(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Compute each shift's cost: recipe unit cost times amount produced, plus a wage per worker.

    The stored cost is ignored, and production rows without a unit cost are skipped. The cost is
    null for a shift with no costable production and no workers. Writes ``shifts``.
    """
    data = Dataset.open(spark, source)
    state = data.into(target, replacing=["shifts"])
    return state.write(shifts=recompute_shift_costs(data, wage)).publish()["shifts"]


def shift_material_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each shift's ingredient cost, with counts of costed and skipped production rows."""
    data = Dataset.open(spark, source)
    return (
        costing.join_recipe_facts(data["production"], recipe_unit_cost(spark, data))
        .groupBy(*SHIFT_KEY)
        .agg(
            count("unit_cost").alias("costed_rows"),
            count_if(col("unit_cost").isNull()).alias("skipped_rows"),
            sum_money(costing.production_row_cost()).alias("material_cost"),
        )
    )


def shift_labour_cost(
    spark: SparkSession, source: Source, wage: Decimal = DEFAULT_WAGE
) -> DataFrame:
    """Compute the headcount and labour cost of each rostered shift, at a flat wage per worker."""
    roster = Dataset.open(spark, source)["workers_on_shifts"]
    return roster.groupBy(*SHIFT_KEY).agg(
        count("*").alias("workers"),
        to_money(count("*") * lit(wage)).alias("labour_cost"),
    )


def shift_cost_drift(
    spark: SparkSession,
    source: Source,
    tolerance: Decimal = Decimal("0.10"),
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Find shifts whose stored cost differs from the recomputed cost by more than ``tolerance``.

    The tolerance is relative to the recomputed cost. Stored costs drift because they were booked at
    historical prices and are never repriced. Nulls are treated as 0.
    """
    data = Dataset.open(spark, source)
    recomputed_cost = zeroifnull("recomputed_cost")
    drift = zeroifnull("cost") - recomputed_cost
    return (
        costing.with_recomputed_cost(
            data["shifts"], _compute_shift_activity(data, wage)
        )
        .filter(F.abs(drift) > F.abs(recomputed_cost) * lit(tolerance))
        .select(
            "date_of_shift",
            "department",
            col("cost").alias("stored_cost"),
            to_money(recomputed_cost).alias("recomputed_cost"),
            to_money(drift).alias("drift"),
        )
    )


def monthly_cost_rollup(
    spark: SparkSession, source: Source, wage: Decimal = DEFAULT_WAGE
) -> DataFrame:
    """Aggregate costs by department and month, with department subtotals and a grand total."""
    measures = ["total_amount", "material_cost", "labour_cost"]
    agg_exprs = [
        zeroifnull(F.sum("active_shifts")).alias("active_shifts"),
        *[to_money(zeroifnull(F.sum(name))).alias(name) for name in measures],
    ]
    # Aggregate each level from the one below. rollup() would expand every shift into three rows,
    # and would return no grand total for empty input.
    monthly_totals = (
        _compute_shift_activity(Dataset.open(spark, source), wage)
        .withColumn("active_shifts", lit(1))
        .groupBy("department", trunc("shift_date", "month").alias("month_start"))
        .agg(*agg_exprs)
    )
    department_totals = monthly_totals.groupBy("department").agg(*agg_exprs)
    levels = {
        "month": monthly_totals,
        "department": department_totals,
        "total": department_totals.agg(*agg_exprs),
    }
    report = union_all(
        df.select(lit(level).alias("level_name"), "*") for level, df in levels.items()
    )
    total_cost = to_money(col("material_cost") + col("labour_cost"))
    return report.withColumn("total_cost", total_cost)


def recompute_shift_costs(data: Tables, wage: Decimal) -> DataFrame:
    """Return the shifts with the stored cost replaced by the recomputed cost."""
    shifts = costing.with_recomputed_cost(
        data["shifts"], _compute_shift_activity(data, wage)
    )
    return shifts.drop("cost").withColumnRenamed("recomputed_cost", "cost")


def _compute_shift_activity(data: Tables, wage: Decimal) -> DataFrame:
    recipe_costs = costing.unit_costs(
        data["ingredients_in_recipes"], data["ingredients"]
    )
    return costing.aggregate_shift_activity(
        data["production"], data["workers_on_shifts"], recipe_costs, wage
    )
