"""Delete rows according to the declared ON DELETE rules: RESTRICT, CASCADE and SET NULL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from plantledger.operators.joins import (
    with_match_flag,
    lookup,
    semi_join,
    union_all,
    anti_join,
)
from plantledger.operators.requests import is_operation_on
from plantledger.operators.rules import Tables, rename_from_roles, rename_to_roles
from plantledger.schema import (
    DELETE,
    DEPARTMENTS,
    EMPLOYEES,
    INGREDIENTS,
    RECIPES,
    SHIFTS,
    OnDelete,
    Table,
    get_child_tables,
)
from plantledger.sources.scratch import materialize

# Tables that support deletes, mapped to the columns (by role name) a request uses to match rows.
DELETE_LOOKUP_COLUMNS = {
    EMPLOYEES: EMPLOYEES.key,
    DEPARTMENTS: ("name",),
    INGREDIENTS: INGREDIENTS.key,
    RECIPES: RECIPES.key,
    SHIFTS: SHIFTS.key,
}


class DeletePlan(NamedTuple):
    """The keys to delete, and the rejected requests with their ``referring_rows`` counts."""

    doomed: DataFrame
    refused: DataFrame


def judge(requests: DataFrame, data: Tables, table: Table) -> DeletePlan:
    """Validate a table's typed delete requests against the current data and return a delete plan.

    A request is rejected entirely if any row it matches has a child under a RESTRICT rule. Child
    tables are scanned once, and only children of the matched rows are counted.
    """
    lookup_cols = list(DELETE_LOOKUP_COLUMNS[table])
    key_cols = list(table.key)
    delete_requests = requests.filter(is_operation_on(DELETE, table)).select(
        "request_id", "target_table", *lookup_cols
    )
    stored_df = rename_to_roles(data[table.name], table).select(
        *dict.fromkeys([*key_cols, *lookup_cols])
    )
    matched_df = materialize(
        semi_join(
            stored_df, delete_requests.select(*lookup_cols).distinct(), lookup_cols
        )
    )
    child_key_dfs = [
        rename_to_roles(data[c.name], c).select(*key_cols)
        for c in get_child_tables(table, OnDelete.RESTRICT)
    ]
    referencing_df = lookup(
        union_all(child_key_dfs or [matched_df.select(*key_cols).limit(0)]),
        matched_df,
        key_cols,
        "inner",
    )
    blocked_df = materialize(
        referencing_df.groupBy(*lookup_cols).agg(count("*").alias("referring_rows"))
    )
    return DeletePlan(
        doomed=anti_join(matched_df, blocked_df, lookup_cols).select(*key_cols),
        refused=lookup(delete_requests, blocked_df, lookup_cols, "inner").drop(
            *lookup_cols
        ),
    )


def carry_out(
    data: Tables, keys_to_delete: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Apply the deletes and return the new state of every table they can affect."""
    updated_tables: dict[Table, DataFrame] = {}

    def get_current_rows(table: Table) -> DataFrame:
        return (
            updated_tables[table]
            if table in updated_tables
            else rename_to_roles(data[table.name], table)
        )

    for parent, keys in keys_to_delete.items():
        for table in (parent, *get_child_tables(parent, OnDelete.CASCADE)):
            updated_tables[table] = anti_join(get_current_rows(table), keys, parent.key)
        for table in get_child_tables(parent, OnDelete.SET_NULL):
            flagged = with_match_flag(
                get_current_rows(table), keys, parent.key, "_orphaned"
            )
            nullified_cols = {
                role: when(~col("_orphaned"), col(role)) for role in parent.key
            }
            updated_tables[table] = flagged.withColumns(nullified_cols).drop(
                "_orphaned"
            )
    return {
        table.name: rename_from_roles(df, table) for table, df in updated_tables.items()
    }
