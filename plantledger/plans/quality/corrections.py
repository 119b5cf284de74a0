"""Validation of the correction requests that clerks submit for stored or requested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, explode, lit, when

from plantledger.operators import requests
from plantledger.operators.joins import lookup, anti_join
from plantledger.operators.rules import collect_matching_labels
from plantledger.schema import (
    DELETE,
    INGREDIENTS,
    INSERT,
    RECIPE_LINES,
    PRODUCTION,
    ROSTER,
    SHIFTS,
    UPDATE,
)
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize

_UPDATABLE_TABLES = (INGREDIENTS, RECIPE_LINES, PRODUCTION, ROSTER)
_DELETABLE_TABLES = (PRODUCTION, ROSTER)
_REQUEST_COLUMNS = ("request_id", "batch_id", "target_table", "op")


def check_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Find corrections that match no row or set an invalid value, one row per ``rule_name``.

    Checks updates to prices, recipe lines, production and the roster, and deletes from the last
    two. A database silently ignores a statement that matches no row, so the sender would assume
    the error was fixed.

    A row is known if it is stored, or if a write request or an earlier correction inserts it. That
    insert may still be rejected or reverted, so a correction that passes this check can still fail.
    """
    data = Dataset.open(spark, source)
    corrections = requests.parse_request_fields(data["correction_requests"])
    edits = corrections.filter(
        requests.is_operation_on(UPDATE, *_UPDATABLE_TABLES)
        | requests.is_operation_on(DELETE, *_DELETABLE_TABLES)
    )
    return _find_field_violations(edits).unionByName(
        _find_unmatched_edits(edits, corrections, data)
    )


def _find_field_violations(edits: DataFrame) -> DataFrame:
    """Report missing or unparseable key fields as ``null_key``, and violations in the new value."""
    updated_field = when(requests.targets_tables(ROSTER), "department").otherwise(
        "number_text"
    )
    value_violations = F.filter(
        requests.field_violation_labels(_UPDATABLE_TABLES),
        lambda label: (col("op") == UPDATE) & label.startswith(updated_field),
    )
    key_violations = collect_matching_labels(
        [(requests.request_key(_UPDATABLE_TABLES).isNull(), "null_key")]
    )
    return edits.select(
        *_REQUEST_COLUMNS,
        explode(concat(key_violations, value_violations)).alias("rule_name"),
    )


def _find_unmatched_edits(
    edits: DataFrame, corrections: DataFrame, data: Dataset
) -> DataFrame:
    """Find edits whose target row, or a roster move's new shift, is unknown at request time."""
    tables = (*_UPDATABLE_TABLES, SHIFTS)
    key = requests.request_key(tables).alias("key")
    is_insert = requests.is_operation_on(INSERT, *tables)
    new_shift_key = when(
        requests.is_operation_on(UPDATE, ROSTER),
        requests.row_key(SHIFTS.noun, SHIFTS.key),
    )
    referenced_keys = array_compact(array(key, new_shift_key))
    references = materialize(
        edits.select(*_REQUEST_COLUMNS, explode(referenced_keys).alias("key"))
    )
    lookup_keys = materialize(references.select("key").distinct())

    requested_keys = requests.parse_request_fields(
        data["write_requests"].filter(is_insert)
    ).select(key)
    known_keys = requests.get_stored_keys(data, tables, edits).union(
        requested_keys.distinct()
    )
    unmatched = anti_join(
        references, requests.filter_stored_by_keys(known_keys, lookup_keys), ["key"]
    )
    first_inserts = (
        corrections.filter(is_insert)
        .groupBy(key)
        .agg(F.min("request_id").alias("since"))
    )
    return (
        lookup(unmatched, first_inserts, ["key"])
        .filter("(since < request_id) IS NOT TRUE")
        .select(
            *_REQUEST_COLUMNS, concat(lit("unknown_"), "key.kind").alias("rule_name")
        )
    )
