"""Data quality checks and statistics, refreshed incrementally from the diff between two snapshots.

Each job stores its results in ``target`` with a checkpoint of the directories they were computed
from. The next run reads only the directories written since then, regardless of which job wrote them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantledger.operators import profiles
from plantledger.operators.joins import semi_join, union_all, anti_join
from plantledger.operators.rules import (
    ORPHAN_COLUMNS,
    rename_from_roles,
    rename_to_roles,
    select_keys,
    build_pushdown_filter,
    orphans,
)
from plantledger.schema import EMPLOYEES, PRODUCTION, ROSTER, TABLES, Table
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize, scratch_scope
from plantledger.sources.table_files import TableDiff, TableFiles


def refresh_table_profile(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the ``approx_table_profile`` statistics, reading only new and changed day partitions.

    ``sketches/<table>`` stores the row count, null count and a HyperLogLog sketch per column and
    day. The merged sketches are as accurate as a single sketch of the whole column, so distinct
    counts have a standard error under 1%. Sketches do not support deletes, so they are rebuilt for
    any rewritten day.
    """
    state = Dataset.open(spark, source).into(target)
    profiled_tables = {f"sketches/{t.name}": t for t in (EMPLOYEES, PRODUCTION, ROSTER)}
    diffs = {
        name: _diff_table(state, table, name) for name, table in profiled_tables.items()
    }

    def build_sketches(name: str) -> DataFrame:
        changed_files = diffs[name].fresh
        new_df = profiles.build_column_sketches(
            changed_files.read(spark), changed_files.partition
        )
        unchanged_dfs = (
            [state[name].filter(diffs[name].spares("day"))] if name in state else []
        )
        return profiles.merge_sketches(union_all([new_df, *unchanged_dfs]), "day")

    stale_names = [
        name
        for name, table in profiled_tables.items()
        if not state.is_made_from(name, table.name)
    ]
    state = state.write(**{name: build_sketches(name) for name in stale_names})
    checkpoints = {
        name: replace(state.tables[name], made_from=diffs[name].stamps)
        for name in stale_names
    }
    state = state.with_tables(checkpoints).publish()
    return union_all(
        profiles.profile_from_sketches(state[name], table.name, table.columns)
        for name, table in profiled_tables.items()
    )


@scratch_scope()
def refresh_orphans(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally refresh ``orphans``, the violations reported by ``check_foreign_key``.

    New and rewritten child rows are checked, and previous violations are dropped if their parent
    has been added. Other child rows are rescanned only where a parent may have been deleted. For
    shifts, that means the rewritten days. The keys of the other parent tables are stored in
    ``checked_keys/*``, so a change that deletes no key, such as a price update, reads no child
    rows. Deleted keys are looked up with a filter that is pushed down to the scan.
    """
    state = Dataset.open(spark, source).into(target)
    relationships = [
        (child, fk.parent) for child in TABLES for fk in child.foreign_keys
    ]
    checkpoint_names = {table: f"checked/{table.name}" for table in TABLES}
    diffs = {
        table: _diff_table(state, table, name)
        for table, name in checkpoint_names.items()
    }
    key_table_names = {
        parent: f"checked_keys/{parent.name}"
        for _, parent in relationships
        if not parent.day
    }
    removed_keys = {
        parent: _find_removed_keys(state, parent, name)
        for parent, name in key_table_names.items()
        if name in state and diffs[parent].outdated
    }

    def find_violations(child: Table, parent: Table) -> DataFrame:
        recheck_days = () if parent in removed_keys else diffs[parent].outdated
        child_diff = _diff_table(state, child, checkpoint_names[child], *recheck_days)
        parent_files = state.tables[parent.name].on_days(child_diff.fresh.days())
        new_df = orphans(
            child_diff.fresh.read(spark),
            child,
            _read_parents_if_needed(state, parent_files, child_diff),
            parent,
        )
        if "orphans" not in state:
            return new_df
        matches_fk = (col("child_table") == child.name) & (
            col("parent_table") == parent.name
        )
        previous_df = rename_from_roles(
            state["orphans"].filter(matches_fk & child_diff.spares("shift_date")), child
        )
        violation_dfs = [
            new_df,
            orphans(previous_df, child, diffs[parent].fresh.read(spark), parent),
        ]
        if parent in removed_keys and not removed_keys[parent].isEmpty():
            violation_dfs.append(
                _find_orphaned_children(
                    state, child, child_diff, parent, removed_keys[parent]
                )
            )
        return union_all(violation_dfs)

    updated_keys = {
        name: select_keys(state, parent)
        for parent, name in key_table_names.items()
        if name not in state or diffs[parent].days()
    }
    orphans_df = union_all(find_violations(*pair) for pair in relationships).select(
        ORPHAN_COLUMNS
    )
    checkpoints = {
        checkpoint_names[t]: TableFiles(t.schema, [], made_from=diffs[t].stamps)
        for t in TABLES
    }
    return (
        state.write(orphans=orphans_df, **updated_keys)
        .with_tables(checkpoints)
        .publish()["orphans"]
    )


def _find_removed_keys(state: Dataset, parent: Table, key_table_name: str) -> DataFrame:
    """Materialize the keys in ``key_table_name`` that no longer exist in the parent table."""
    return materialize(
        anti_join(state[key_table_name], select_keys(state, parent), parent.key)
    )


def _find_orphaned_children(
    state: Dataset,
    child: Table,
    child_diff: TableDiff,
    parent: Table,
    removed_keys_df: DataFrame,
) -> DataFrame:
    """Find child rows that reference removed keys, skipping paths already checked via ``child_diff``."""
    child_files, (role,) = state.tables[child.name], parent.key
    unchecked_files = replace(
        child_files,
        paths=sorted(set(child_files.paths).difference(child_diff.fresh.paths)),
    )
    candidates_df = rename_to_roles(unchecked_files.read(state.spark), child).filter(
        build_pushdown_filter(removed_keys_df, role)
    )
    table_name_cols = {"child_table": lit(child.name), "parent_table": lit(parent.name)}
    return semi_join(candidates_df, removed_keys_df, parent.key).withColumns(
        table_name_cols
    )


def _diff_table(
    state: Dataset, table: Table, derived_name: str, *recheck_days: str
) -> TableDiff:
    """Diff a table against the checkpoint of ``derived_name``; without one, all data counts as new."""
    checkpoint = state.tables[derived_name].made_from if derived_name in state else ()
    return state.tables[table.name].since(state.spark, checkpoint, recheck_days)


def _read_parents_if_needed(
    state: Dataset, parent_files: TableFiles, child_diff: TableDiff
) -> DataFrame:
    """Read the parent files, or return an empty DataFrame if there are no child files to check."""
    return (
        parent_files if child_diff.fresh.paths else replace(parent_files, paths=[])
    ).read(state.spark)
