"""Budgeting and planning models, fitted with aggregations so no group is collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    weekday,
    when,
    zeroifnull,
)

from plantledger.functions.money import sum_kilos
from plantledger.operators.joins import lookup
from plantledger.operators.rules import rename_to_roles
from plantledger.schema import SHIFT_KEY, SHIFTS
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize


def department_cost_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each department's fixed cost per shift and cost per kilo by linear regression.

    The model is fitted to stored costs by least squares. The coefficients are null unless the
    department's costed shifts have at least two distinct output amounts.
    """
    data = Dataset.open(spark, source)
    shift_output = (
        data["production"].groupBy(*SHIFT_KEY).agg(sum_kilos().alias("kilos"))
    )
    costed_shifts = rename_to_roles(data["shifts"], SHIFTS).dropna(subset="cost")
    cost, kilos = col("cost"), zeroifnull("kilos")
    return (
        costed_shifts.join(shift_output, list(SHIFT_KEY), "left")
        .groupBy("department")
        .agg(
            count("*").alias("shift_count"),
            when(_has_variance(kilos), regr_intercept(cost, kilos)).alias("fixed_cost"),
            when(_has_variance(kilos), regr_slope(cost, kilos)).alias("cost_per_kilo"),
            when(
                _has_variance(kilos) & _has_variance(cost), regr_r2(cost, kilos)
            ).alias("r_squared"),
        )
    )


def shift_output_forecast(
    spark: SparkSession, source: Source, held_out_days: int = 28
) -> DataFrame:
    """Forecast shift output for the last ``held_out_days`` days, training on all earlier shifts.

    The model multiplies a department level by a weekday factor shared by all departments. Returns
    each held-out shift with its actual output, its department's mean as a baseline, and the
    forecast.
    """
    production = Dataset.open(spark, source)["production"].filter(col("amount") > 0)
    shifts = materialize(
        production.groupBy(*SHIFT_KEY).agg(sum_kilos().alias("actual_amount"))
    )
    max_date = lit(shifts.agg(F.max("shift_date")).first()[0]).cast("date")
    is_held_out = datediff(max_date, "shift_date") < held_out_days
    shifts = shifts.withColumn("weekday", weekday("shift_date"))
    history = materialize(
        shifts.filter(~is_held_out)
        .groupBy("department", "weekday")
        .agg(
            F.sum("actual_amount").cast("double").alias("output"),
            count("*").alias("shifts"),
        )
    )

    def output_per_weighted_shift(weight: Column) -> Column:
        return F.sum("output") / F.sum(col("shifts") * weight)

    mean_output = output_per_weighted_shift(lit(1))
    department_means = history.groupBy("department").agg(mean_output.alias("mean"))
    # At most seven rows, so small enough to broadcast.
    weekday_factors = broadcast(
        history.join(department_means, "department")
        .groupBy("weekday")
        .agg(output_per_weighted_shift(col("mean")).alias("factor"))
    )
    department_levels = (
        history.join(weekday_factors, "weekday")
        .groupBy("department")
        .agg(
            mean_output.alias("mean"),
            output_per_weighted_shift(col("factor")).alias("level"),
        )
    )
    baseline = coalesce("mean", history.agg(mean_output).scalar(), lit(0.0))
    forecast = coalesce("level", "baseline_amount") * coalesce("factor", lit(1.0))
    return (
        lookup(shifts.filter(is_held_out), department_levels, ["department"])
        .join(weekday_factors, "weekday", "left")
        .withColumn("baseline_amount", baseline)
        .select(
            *SHIFT_KEY,
            "actual_amount",
            "baseline_amount",
            forecast.alias("forecast_amount"),
        )
    )


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)
