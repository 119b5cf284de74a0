"""Validate stored rows against the constraints declared in ``plantledger.schema``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    isnull,
    length,
    lit,
    unix_date,
    when,
)

from plantledger.functions.text import empty_to_null
from plantledger.operators.joins import (
    broadcast_if_short,
    with_match_flag,
    find_missing_keys,
    anti_join,
)
from plantledger.operators.key_filters import find_duplicate_keys
from plantledger.schema import RECIPE_LINES, PRODUCTION, TEXT, Table
from plantledger.sources.dataset import Dataset
from plantledger.sources.scratch import materialize_all

Tables = Dataset | Mapping[str, DataFrame]

ORPHAN_COLUMNS = (
    "child_table parent_table employee department shift_date recipe ingredient".split()
)

# Maximum size of a pushed-down IN list. Above this, the filter passes all rows on to the join.
_MAX_IN_LIST_VALUES = 2000


def rename_to_roles(df: DataFrame, table: Table) -> DataFrame:
    """Rename a table's columns to their role names, so related tables share join key names."""
    return _rename_columns(df, dict(zip(table.columns, table.roles, strict=True)))


def rename_from_roles(df: DataFrame, table: Table) -> DataFrame:
    """Restore a table's own column names; the inverse of ``rename_to_roles``."""
    return _rename_columns(df, dict(zip(table.roles, table.columns, strict=True)))


def select_keys(data: Tables, table: Table) -> DataFrame:
    """Select a table's primary key columns under their role names."""
    return rename_to_roles(data[table.name], table).select(*table.key)


def on_days_of(df: DataFrame) -> Column:
    """Build a pushdown filter that matches at least every ``shift_date`` in ``df``."""
    days = (
        df.select(unix_date("shift_date"))
        .dropna()
        .distinct()
        .take(_MAX_IN_LIST_VALUES + 1)
    )
    if len(days) > _MAX_IN_LIST_VALUES or not days:
        return lit(bool(days))
    return expr(
        f"shift_date IN ({', '.join(f'date_from_unix_date({d})' for (d,) in days)})"
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown filter that matches at least every id or name in a column of ``df``."""
    values = df.select(column).dropna().distinct().take(_MAX_IN_LIST_VALUES + 1)
    return (
        lit(True)
        if len(values) > _MAX_IN_LIST_VALUES
        else col(column).isin([v for (v,) in values])
    )


def orphans(
    child_df: DataFrame, child: Table, parent_df: DataFrame, parent: Table
) -> DataFrame:
    """Return child rows, under role names, whose fully non-null foreign key matches no parent."""
    referencing_df = rename_to_roles(child_df, child).filter(all_not_null(parent.key))
    orphan_df = anti_join(
        referencing_df,
        rename_to_roles(parent_df, parent).select(*parent.key),
        parent.key,
    )
    return orphan_df.withColumns(
        {"child_table": lit(child.name), "parent_table": lit(parent.name)}
    )


def collect_matching_labels(labeled_conditions: Iterable[tuple[Column, str]]) -> Column:
    """Return an array of the labels whose condition is true for the row."""
    labels = [
        when(condition, label).otherwise("") for condition, label in labeled_conditions
    ]
    return array_remove(array(*labels), "")


def with_rule_violations(
    df: DataFrame, table: Table, parents: Tables, check_keys: bool
) -> DataFrame:
    """Convert empty strings to null and add ``broken_rules``, the names of all violated rules.

    Violating keys are found and materialized first, so rows are joined only against those keys.
    The duplicate key check shuffles a hash of every key, so callers that know their keys are unique
    can skip it with ``check_keys=False``.
    """
    checked_df = rename_to_roles(df, table).withColumns(
        {f.role: empty_to_null(col(f.role)) for f in table.fields if f.type == TEXT}
    )
    checks = []
    for field in table.fields:
        value = col(field.role)
        if field.required:
            checks.append((value.isNull(), f"missing_{field.name}"))
        if field.max_length:
            checks.append((length(value) > field.max_length, f"{field.name}_too_long"))
        if field.positive:
            checks.append((value <= 0, f"{field.name}_not_positive"))
    invalid_keys_by_rule = {}
    if check_keys:
        invalid_keys_by_rule["repeated_key"] = find_duplicate_keys(
            checked_df, table.key
        )
    for parent in (fk.parent for fk in table.foreign_keys):
        keys = select_keys(parents, parent)
        invalid_keys_by_rule[f"unknown_{parent.noun}"] = find_missing_keys(
            checked_df, keys, parent.key
        )
    if table is PRODUCTION:
        invalid_keys_by_rule["no_lines"] = find_missing_keys(
            checked_df, parents[RECIPE_LINES.name], ["recipe"]
        )
    materialized_keys = (
        materialize_all(*invalid_keys_by_rule.values()) if invalid_keys_by_rule else []
    )
    for rule, keys in zip(
        invalid_keys_by_rule, map(broadcast_if_short, materialized_keys), strict=True
    ):
        checked_df = with_match_flag(checked_df, keys, keys.columns, rule)
        is_violated = col(rule)
        checks.append(
            (
                is_violated | isnull("recipe") if rule == "no_lines" else is_violated,
                rule,
            )
        )
    validated_df = checked_df.select(
        *table.roles, collect_matching_labels(checks).alias("broken_rules")
    )
    return rename_from_roles(validated_df, table)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.toDF(*[mapping.get(name, name) for name in df.columns])
