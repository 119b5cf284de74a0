"""Sequence write requests into a statement log in execution order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from plantledger.operators.deletes import DELETE_LOOKUP_COLUMNS
from plantledger.operators.joins import lookup, union_all
from plantledger.operators.ordered import running
from plantledger.operators.requests import is_operation_on, field_violation_labels
from plantledger.operators.rules import Tables, rename_to_roles
from plantledger.schema import (
    DELETE,
    DEPARTMENTS,
    INSERT,
    RECIPE_LINES,
    TABLES,
    UPDATE,
    Table,
)


@dataclass(frozen=True)
class StatementLog:
    """A snapshot of the stored tables (step 0) and the sequenced statements applied after it."""

    stored: Tables
    statements: DataFrame

    def of(self, op: str, *tables: Table) -> DataFrame:
        """Return the statements that perform ``op`` on any of ``tables``."""
        return self.statements.filter(is_operation_on(op, *tables))

    def rows(self, table: Table) -> DataFrame:
        """Return all stored and inserted rows, under role names, with ``step`` and ``batch_id``."""
        stored_rows = rename_to_roles(self.stored[table.name], table).withColumn(
            "step", lit(0).cast("long")
        )
        return union_all([stored_rows, self.of(INSERT, table)]).select(
            *table.roles, "step", "batch_id"
        )

    def last_deletes(self, table: Table) -> DataFrame:
        """Return each delete lookup key of a table, with its latest delete step as ``deleted``."""
        deletes = self.of(DELETE, table)
        return deletes.groupBy(*DELETE_LOOKUP_COLUMNS[table]).agg(
            F.max("step").alias("deleted")
        )


def sequence_requests(requests: DataFrame, last_ids: Mapping[Table, int]) -> DataFrame:
    """Add a ``step`` sequence number and a ``faults`` array to parsed, materialized requests.

    Batches are ordered by their first request. Every employee or department insert is assigned the
    next id and, as with a database sequence, a failed insert still consumes it.
    ``faults`` lists the validation errors that do not depend on table contents.
    """
    batch_order = requests.groupBy("batch_id").agg(F.min("request_id").alias("turn"))
    insert_counters = {
        f"{table.noun}_no": is_operation_on(INSERT, table).cast("int")
        for table in last_ids
    }
    sequenced = running(
        lookup(requests, batch_order, ["batch_id"]),
        [],
        ["turn", "request_id"],
        sums={"step": lit(1), **insert_counters},
    )
    generated_ids = {
        role: when(
            is_operation_on(INSERT, table), col(f"{table.noun}_no") + last_id
        ).otherwise(col(role))
        for table, last_id in last_ids.items()
        for role in table.key
    }
    # An invalid name in an update is not an error; it simply matches no row.
    amount_violations = F.filter(
        field_violation_labels([RECIPE_LINES]),
        lambda label: label.startswith("number_text"),
    )
    violations = (
        when(is_operation_on(INSERT, *TABLES), field_violation_labels(TABLES))
        .when(is_operation_on(UPDATE, RECIPE_LINES), amount_violations)
        .when(
            is_operation_on(DELETE, *DELETE_LOOKUP_COLUMNS)
            | is_operation_on(UPDATE, DEPARTMENTS),
            array(),
        )
        .otherwise(array(lit("unknown_statement")))
    )
    return sequenced.withColumns({**generated_ids, "faults": violations}).drop(
        "turn", *insert_counters
    )
