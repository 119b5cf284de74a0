"""Publish the standard reports as a single snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantledger.operators.profiles import build_count_table
from plantledger.plans.costing.recipes import recipe_batch_cost
from plantledger.plans.reports import production, staffing
from plantledger.sources.dataset import Dataset, Source


def publish_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    day: date = production.CUTOFF_DAY,
    more_than: int = production.FREQUENT_ROWS,
) -> DataFrame:
    """Write the twelve standard reports from one snapshot of the tables and return their row counts.

    Each report is written to its own directory, ``reports/<name>``, and together they replace the
    previously published set. Sorted reports keep their row order when files are read in name order.
    """
    data = Dataset.open(spark, source)
    non_managers_df = staffing.non_managers(spark, data)
    reports = {
        "employees": data["employees"],
        "ingredients": data["ingredients"],
        "recipes": data["recipes"],
        "recipe_bom": production.recipe_bom(spark, data),
        "recipe_batch_cost": recipe_batch_cost(spark, data),
        "department_managers": staffing.department_managers(spark, data),
        "shifts_per_department": staffing.shifts_per_department(spark, data),
        "non_managers": non_managers_df.filter(col("mode_name") == "strict"),
        "employee_shift_counts": staffing.employee_shift_counts(spark, data),
        "frequent_recipes": production.frequent_recipes(spark, data, more_than),
        "recipes_introduced_after": production.recipes_introduced_after(
            spark, data, day
        ),
        "production_since": production.production_since(spark, data, day),
    }
    staged = data.into(target).write(
        **{f"reports/{name}": df for name, df in reports.items()}
    )
    published = staged.publish()
    dfs_to_count = {
        name: {"row_count": published[f"reports/{name}"]} for name in reports
    }
    return build_count_table(dfs_to_count, "report")
