"""Validation of write requests and change feeds before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, length, lit, when

from plantledger.operators import requests
from plantledger.operators.changes import find_state_conflicts
from plantledger.operators.joins import union_all
from plantledger.schema import (
    INGREDIENTS,
    INSERT,
    RECIPE_LINES,
    PRODUCTION,
    PRODUCTION_CHANGES,
    RECIPES,
    ROSTER,
    ROSTER_CHANGES,
    SHIFTS,
    TABLES,
    Table,
)
from plantledger.sources.dataset import Dataset, Source

_SIZE_LIMITED_FIELDS = (
    "name",
    "surname",
    "phone",
    "recipe",
    "ingredient",
    "number_text",
)


def parse_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each request's free-text date and number into typed values, with a parse status."""
    return requests.parse_request_fields(
        Dataset.open(spark, source)["write_requests"]
    ).select(
        "request_id",
        "date_status",
        col("shift_date").alias("parsed_date"),
        "number_status",
        col("number").alias("parsed_number"),
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find inserts with a null or empty required field, one row per missing field."""
    violations = inline(requests.field_violations(TABLES, ["missing"]))
    inserts = _parse_inserts(Dataset.open(spark, source), *TABLES)
    return inserts.select("request_id", "target_table", violations).drop("rule_name")


def check_fits(spark: SparkSession, source: Source) -> DataFrame:
    """Find inserts that exceed a column's length or numeric range, one row per invalid field."""
    violations = inline(requests.field_violations(TABLES, ["too_long", "too_large"]))
    text_length = coalesce(
        *[when(col("field_name") == f, length(f)) for f in _SIZE_LIMITED_FIELDS]
    )
    return (
        _parse_inserts(Dataset.open(spark, source), *TABLES)
        .select("*", violations)
        .withColumn("text_length", text_length)
        .select("request_id", "target_table", "field_name", "rule_name", "text_length")
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find ingredient, recipe and shift inserts whose key is null, stored or already requested."""
    data = Dataset.open(spark, source)
    tables = (INGREDIENTS, RECIPES, SHIFTS)
    inserts = _parse_inserts(data, *tables)
    null_key_violations = inserts.filter(requests.request_key(tables).isNull()).select(
        "request_id", "target_table", lit("null_key").alias("rule_name")
    )
    return union_all(
        [requests.find_key_conflicts(inserts, data, tables), null_key_violations]
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find recipe line and production inserts with duplicate keys, and double-booked workers."""
    data = Dataset.open(spark, source)
    tables = (RECIPE_LINES, PRODUCTION, ROSTER)
    return requests.find_key_conflicts(_parse_inserts(data, *tables), data, tables)


def check_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find production changes that conflict with the table's state at the time of the change.

    These indicate lost or conflicting changes: ``missing_row`` or ``stale_image`` when a row is
    removed, or ``key_taken`` when one is written. A flagged change still takes effect.
    """
    data = Dataset.open(spark, source)
    return find_state_conflicts(
        data["production"], data["production_changes"], PRODUCTION_CHANGES
    )


def check_roster_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find roster changes that conflict with the roster's state at the time of the change.

    ``key_taken`` is a double booking, which would silently overwrite the earlier one in a merge.
    ``stale_image`` is a change that removes a worker from a department they were not in that day.
    """
    data = Dataset.open(spark, source)
    return find_state_conflicts(
        data["workers_on_shifts"], data["roster_changes"], ROSTER_CHANGES
    )


def _parse_inserts(data: Dataset, *tables: Table) -> DataFrame:
    return requests.parse_request_fields(
        data["write_requests"].filter(requests.is_operation_on(INSERT, *tables))
    )
