"""Apply delete requests. All requests are validated against the tables before any row is deleted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantledger.operators.deletes import DELETE_LOOKUP_COLUMNS, carry_out, judge
from plantledger.operators.joins import union_all
from plantledger.operators.profiles import build_count_table
from plantledger.operators.requests import parse_request_fields
from plantledger.plans.writes import marks
from plantledger.schema import DELETE, EMPLOYEES, INGREDIENTS, RECIPES, TABLES, Table
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Append, Dataset, Source
from plantledger.sources.scratch import scratch_scope


def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delete requests that must be rejected, with the number of referencing rows."""
    data = Dataset.open(spark, source)
    results = run_concurrently(
        spark,
        partial(judge, parse_request_fields(data["write_requests"]), data),
        DELETE_LOOKUP_COLUMNS,
    )
    return union_all(result.refused for result in results)


def delete_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete ingredients and never-produced recipes, cascading to their recipe lines.

    Returns the remaining recipe lines.
    """
    _, after = apply_deletes(
        Dataset.open(spark, source), target, [RECIPES, INGREDIENTS]
    )
    return after["ingredients_in_recipes"]


def delete_set_null(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete employees who never worked a shift, setting ``manager`` to null where they held it.

    Returns all departments, with ``cleared`` true where this run removed the manager.
    """
    return _with_cleared_flag(
        *apply_deletes(Dataset.open(spark, source), target, [EMPLOYEES])
    )


def delete_with_rules(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all delete requests together and return the affected row counts for each table.

    Deletes of rows that others still depend on are rejected (RESTRICT), recipe lines are deleted
    with their recipe or ingredient (CASCADE), and references to deleted managers are cleared
    (SET NULL). Stored costs are unchanged.
    """
    before, after = apply_deletes(
        Dataset.open(spark, source), target, list(DELETE_LOOKUP_COLUMNS)
    )
    dfs_to_count = {
        t.name: {"rows_before": before[t.name], "rows_after": after[t.name]}
        for t in TABLES
    }
    dfs_to_count["departments"]["rows_changed"] = _with_cleared_flag(
        before, after
    ).filter("cleared")
    rows_deleted = (col("rows_before") - col("rows_after")).alias("rows_deleted")
    counts_df = build_count_table(dfs_to_count)
    return counts_df.select(
        "table_name", "rows_before", rows_deleted, "rows_changed", "rows_after"
    )


@scratch_scope()
def apply_deletes(
    data: Dataset, target: str | None, tables: Sequence[Table]
) -> tuple[Dataset, Dataset]:
    """Apply new delete requests for ``tables`` and return the target's state before and after.

    The resulting state is published, including ``refused_deletes``.
    """
    state = data.resumed_in(target)
    inbox = marks.Inbox(data["write_requests"], state, [DELETE], tables)
    results = run_concurrently(
        data.spark, partial(judge, parse_request_fields(inbox.requests), state), tables
    )
    rejected_df = union_all(result.refused for result in results)
    staged = state.write(
        **carry_out(
            state, {table: result.doomed for table, result in zip(tables, results)}
        ),
        **marks.refusals(rejected_df),
        refused_deletes=Append(rejected_df),
    )
    id_watermarks = {
        marks.id_mark(t): marks.last_id(state, t) for t in tables if t.generated_id
    }
    return state, staged.publish(id_watermarks | inbox.marks())


def _with_cleared_flag(before: Dataset, after: Dataset) -> DataFrame:
    had_manager_df = before["departments"].select(
        "id", col("manager").isNotNull().alias("cleared")
    )
    joined_df = after["departments"].join(had_manager_df, "id")
    return joined_df.withColumn("cleared", col("cleared") & col("manager").isNull())
