"""Identify the batches of a write log that fail, taking all earlier batches into account.

Every rule reduces to whether a key exists at a given step, which the latest write before that step
determines. The log is therefore converted to a per-key timeline of *write events* and *existence
checks*. One ordered pass evaluates all checks, provided it is known which batches commit.

That is resolved by fixed-point iteration: assume that no batch fails, validate them all, then
revalidate without the writes of the failed batches until the results converge. A batch's result
depends only on earlier batches, so every pass corrects at least the earliest wrong result, and the
final result matches serial execution. The number of passes depends on the longest chain of batches
that change each other's results, not on the number of batches, and each pass revisits only the keys
written by batches whose result just changed. Deletes that match no row are detected and excluded
in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from plantledger.operators.deletes import DELETE_LOOKUP_COLUMNS
from plantledger.operators.joins import (
    with_match_flag,
    lookup,
    semi_join,
    tiled_join,
    union_all,
    anti_join,
)
from plantledger.operators.key_filters import prefilter_by_keys
from plantledger.operators.ordered import BlockOrdering
from plantledger.operators.requests import (
    NATURAL_KEY_TABLES,
    targets_tables,
    is_operation_on,
    row_key,
    filter_stored_by_keys,
)
from plantledger.operators.rules import select_keys, on_days_of
from plantledger.operators.write_log.statements import StatementLog
from plantledger.schema import (
    DELETE,
    DEPARTMENTS,
    INGREDIENTS,
    INSERT,
    RECIPE_LINES,
    PRODUCTION,
    RECIPES,
    ROSTER,
    SHIFT_KEY,
    SHIFTS,
    TABLES,
    UPDATE,
    OnDelete,
    Table,
    get_child_tables,
)
from plantledger.sources.scratch import materialize, materialize_all

# Not a violation: marks an update or delete of a nonexistent row as a no-op, suppressing its violations.
NO_MATCH_RULE = "matches_no_row"

_STATEMENT_COLUMNS = ("request_id", "batch_id", "step")
_CHECK_KEY = ("request_id", "rule")


class ValidationResults(NamedTuple):
    """Each ``rule`` violated by a statement, and the ``step`` of each no-op (``idle``) statement."""

    violations: DataFrame
    idle: DataFrame

    @classmethod
    def of(cls, failed_checks: DataFrame) -> ValidationResults:
        """Split failed checks into violations and no-op steps, ignoring the violations of no-ops."""
        noop_steps = failed_checks.filter(col("rule") == NO_MATCH_RULE).select("step")
        return cls(
            anti_join(failed_checks, noop_steps, ["step"]).drop("step"), noop_steps
        )

    def assumptions(self, ambiguous_deletes: DataFrame) -> DataFrame:
        """Return the next pass's state: each failed ``batch_id`` and ambiguous no-op ``step``."""
        failed_batches = self.violations.select("batch_id").distinct()
        return union_all(
            [failed_batches, semi_join(ambiguous_deletes, self.idle, ["step"])]
        )


def validate_log(log: StatementLog) -> ValidationResults:
    """Return the validation results that executing the batches serially would produce."""
    checks, ambiguous_deletes = materialize_all(
        _build_existence_checks(log), _find_ambiguous_deletes(log)
    )
    date_filter = on_days_of(log.statements)
    keys = materialize(checks.select("key").distinct())
    writes = materialize(
        filter_stored_by_keys(union_all(_build_write_events(log, date_filter)), keys)
    )

    # Most checks read no key written by another batch or an ambiguous delete, and are evaluated once.
    is_contended = (
        "count(present) > 0 AND (min(batch_id) < max(batch_id) OR any(is_doubtful))"
    )
    log_writes = with_match_flag(
        writes.dropna(subset="batch_id"), ambiguous_deletes, ["step"], "is_doubtful"
    )
    contended_keys = (
        union_all([checks, log_writes])
        .groupBy("key")
        .agg(expr(is_contended).alias("is_contested"))
        .filter("is_contested")
    )
    contended_check_ids = materialize(
        semi_join(checks, contended_keys, ["key"]).select(*_CHECK_KEY).distinct()
    )
    empty_state = checks.select("batch_id", "step").limit(0)
    uncontended_checks = anti_join(checks, contended_check_ids, _CHECK_KEY)
    uncontended_failures, contended_checks = materialize_all(
        _evaluate_checks(
            uncontended_checks,
            writes,
            empty_state,
            _build_event_ordering(checks, writes),
        ),
        semi_join(checks, contended_check_ids, _CHECK_KEY),
    )
    contended_writes = materialize(
        semi_join(writes, contended_checks.select("key").distinct(), ["key"])
    )

    state = materialize(
        ValidationResults.of(uncontended_failures).assumptions(ambiguous_deletes)
    )
    ordering = _build_event_ordering(contended_checks, contended_writes)
    contended_failures = materialize(
        _evaluate_checks(contended_checks, contended_writes, state, ordering)
    )
    while True:
        results = ValidationResults.of(uncontended_failures.union(contended_failures))
        previous_state = state
        state = materialize(results.assumptions(ambiguous_deletes))
        state_changes = (
            previous_state.union(state)
            .groupBy(*previous_state.columns)
            .count()
            .filter("count = 1")
        )
        affected_check_ids = materialize(
            _find_affected_checks(state_changes, contended_writes, contended_checks)
        )
        if affected_check_ids.isEmpty():
            return results
        affected_checks = semi_join(contended_checks, affected_check_ids, _CHECK_KEY)
        affected_writes = semi_join(
            contended_writes, affected_checks.select("key").distinct(), ["key"]
        )
        new_failures = _evaluate_checks(
            affected_checks, affected_writes, state, ordering
        )
        contended_failures = materialize(
            anti_join(contended_failures, affected_check_ids, _CHECK_KEY).union(
                new_failures
            )
        )


def _find_affected_checks(
    state_changes: DataFrame, writes: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return the checks that read a key after a write by a batch or step whose result changed."""
    changed_writes = union_all(
        semi_join(
            writes.dropna(subset="batch_id"),
            state_changes.select(column).dropna(),
            [column],
        )
        for column in ("batch_id", "step")
    )
    earliest_changes = changed_writes.groupBy("key").agg(F.min("step").alias("since"))
    later_checks = lookup(checks, earliest_changes, ["key"], "inner").filter(
        "step > since"
    )
    return later_checks.select(*_CHECK_KEY).distinct()


def _find_ambiguous_deletes(log: StatementLog) -> DataFrame:
    """Return the steps of deletes that would cascade to stored lines even if they matched no row."""

    def find_steps(table: Table) -> DataFrame:
        unmatched_deletes = anti_join(
            log.of(DELETE, table), select_keys(log.stored, table), table.key
        )
        referenced_keys = log.stored[RECIPE_LINES.name].select(*table.key).distinct()
        return semi_join(unmatched_deletes, referenced_keys, table.key).select("step")

    return union_all(find_steps(fk.parent) for fk in RECIPE_LINES.foreign_keys)


def _build_event_ordering(checks: DataFrame, writes: DataFrame) -> BlockOrdering:
    """Order each key's events by step, with a statement's checks (null ``present``) before its writes."""
    return BlockOrdering.sampled(
        union_all([checks, writes]), ["key"], ["step", "present"]
    )


def _evaluate_checks(
    checks: DataFrame, writes: DataFrame, state: DataFrame, ordering: BlockOrdering
) -> DataFrame:
    """Return the checks that fail, given earlier writes by their own batch and by non-failed batches."""
    failed_batches = state.dropna(subset="batch_id")
    writes = anti_join(writes, state.select("step").dropna(), ["step"])
    # Encode a write's order and value in one number: twice the step, plus 1 if present.
    encoded_write = col("step") * 2 + col("present").cast("int")
    events = ordering.running(
        union_all(
            [checks, with_match_flag(writes, failed_batches, ["batch_id"], "undone")]
        ),
        previous={
            "last": when(
                encoded_write.isNotNull(),
                struct("batch_id", encoded_write.alias("stamp")),
            ),
            "last_standing": when(~col("undone"), encoded_write),
        },
    )
    is_same_batch = col("last.batch_id") == col("batch_id")
    visible_write = when(is_same_batch, col("last.stamp")).otherwise(
        zeroifnull("last_standing")
    )
    return (
        events.filter(col("present").isNull())
        .groupBy(*_STATEMENT_COLUMNS, "rule", "expected", "subject")
        .agg((F.max(visible_write) % 2 == 1).alias("found"))
        .groupBy(*_STATEMENT_COLUMNS, "rule", "expected")
        .agg(bool_or("found").alias("found"))
        .filter(col("found") != col("expected"))
        .select(*_STATEMENT_COLUMNS, "rule")
    )


def _table_row_key(table: Table) -> Column:
    return row_key(table.noun, table.key)


def _parent_reference_key(table: Table) -> Column:
    """Return the key that marks a parent as referenced by child rows that are never deleted."""
    return row_key(f"{table.noun} used", DELETE_LOOKUP_COLUMNS[table])


def _bulk_delete_key(table: Table) -> Column:
    """Return the tombstone key that lets a delete remove many rows with a single write event."""
    return row_key(f"{table.noun} swept", DELETE_LOOKUP_COLUMNS[table])


def _permanent_line_key() -> Column:
    return row_key("lasting line", RECIPES.key)


def _get_keyed_deletes(log: StatementLog) -> DataFrame:
    key = coalesce(
        *[
            when(targets_tables(table), _bulk_delete_key(table))
            for table in DELETE_LOOKUP_COLUMNS
        ]
    )
    return log.of(DELETE, *DELETE_LOOKUP_COLUMNS).withColumn("key", key)


def _build_write_events(log: StatementLog, date_filter: Column) -> Iterator[DataFrame]:
    def to_events(df: DataFrame, present: bool, *keys: Column) -> DataFrame:
        key = explode(array(*keys)).alias("key")
        return df.select(key, "step", "batch_id", lit(present).alias("present"))

    for table in TABLES:
        df = log.rows(table)
        yield to_events(
            df.filter(date_filter) if "shift_date" in table.key else df,
            True,
            _table_row_key(table),
        )
    # Reference markers are only needed for parents that the log deletes.
    for table in (PRODUCTION, ROSTER):
        for parent in (fk.parent for fk in table.foreign_keys):
            df = log.rows(table).filter(date_filter if parent is SHIFTS else lit(True))
            deleted_parents = materialize(log.last_deletes(parent))
            child_rows = prefilter_by_keys(
                df.select(*parent.key, "step", "batch_id"), deleted_parents, parent.key
            )
            references = lookup(child_rows, deleted_parents, parent.key, "inner")
            yield to_events(references.distinct(), True, _parent_reference_key(parent))
    yield to_events(_get_keyed_deletes(log), False, col("key"))

    # Shifts and lines not targeted by a shift or ingredient delete collapse to one key per parent.
    shifts = anti_join(log.rows(SHIFTS), log.last_deletes(SHIFTS), SHIFT_KEY)
    yield to_events(
        _with_department_name(shifts, log), True, _parent_reference_key(DEPARTMENTS)
    ).distinct()
    lines = anti_join(
        log.rows(RECIPE_LINES), log.last_deletes(INGREDIENTS), INGREDIENTS.key
    )
    yield to_events(lines, True, _permanent_line_key()).distinct()


def _build_existence_checks(log: StatementLog) -> DataFrame:
    """Return one row for each key that a statement's rule depends on.

    The latest write to any key of a ``subject`` determines whether it exists. A rule is violated
    when ``expected`` differs from whether at least one of its subjects exists.
    """
    direct_checks = coalesce(
        *[
            when(is_operation_on(*statement_type), array(*exprs))
            for statement_type, exprs in _checks_by_statement_type().items()
            if exprs
        ]
    )
    # Departments are deleted by name, so checks on a department must resolve its id to a name.
    references_department = is_operation_on(INSERT, SHIFTS) | is_operation_on(
        UPDATE, DEPARTMENTS
    )
    department_statements = log.statements.filter(
        references_department & isnotnull("department")
    ).drop("name")
    other_statements = log.statements.filter(~references_department)
    statements = other_statements.unionByName(
        _with_department_name(department_statements, log)
    )

    # Shifts and lines that may be deleted are checked individually.
    at_risk_shifts = _with_department_name(
        log.last_deletes(SHIFTS).select(*SHIFT_KEY), log
    )
    department_delete_shifts = tiled_join(
        log.of(DELETE, DEPARTMENTS).select(*_STATEMENT_COLUMNS, "name"),
        at_risk_shifts,
        ["name"],
    )
    new_production = log.of(INSERT, PRODUCTION).select(*_STATEMENT_COLUMNS, "recipe")
    production_lines = tiled_join(new_production, _find_at_risk_lines(log), ["recipe"])
    check_sources = [
        (statements, explode(direct_checks)),
        (
            department_delete_shifts,
            _existence_check("still_referred_to", False, *_existence_keys(SHIFTS)),
        ),
        (
            production_lines,
            _existence_check("no_lines", True, *_existence_keys(RECIPE_LINES)),
        ),
    ]
    checks = union_all(
        df.select(*_STATEMENT_COLUMNS, check.alias("asked"))
        for df, check in check_sources
    ).select(
        *_STATEMENT_COLUMNS,
        "asked.rule",
        "asked.expected",
        col("asked.keys")[0].alias("subject"),
        explode("asked.keys").alias("key"),
    )
    # A subject's tombstone keys are only relevant if a delete writes to them.
    deleted_keys = _get_keyed_deletes(log).select("key").distinct()
    flagged_checks = with_match_flag(checks, deleted_keys, ["key"], "is_deleted")
    return flagged_checks.filter("key = subject OR is_deleted").drop("is_deleted")


def _checks_by_statement_type() -> dict[tuple[str, Table], list[Column]]:
    """Map each (operation, table) to the existence checks derived from the statement alone."""

    def build_foreign_key_checks(table: Table) -> list[Column]:
        return [
            _existence_check(
                f"unknown_{fk.parent.noun}", True, *_existence_keys(fk.parent)
            )
            for fk in table.foreign_keys
        ]

    checks = {(INSERT, table): build_foreign_key_checks(table) for table in TABLES}
    for table in NATURAL_KEY_TABLES:
        checks[INSERT, table].append(
            _existence_check("key_taken", False, *_existence_keys(table))
        )
    checks[INSERT, PRODUCTION].append(
        _existence_check(
            "no_lines", True, _permanent_line_key(), _bulk_delete_key(RECIPES)
        )
    )
    checks[UPDATE, DEPARTMENTS] = build_foreign_key_checks(DEPARTMENTS)
    checks[UPDATE, DEPARTMENTS].append(
        _existence_check(NO_MATCH_RULE, True, *_existence_keys(DEPARTMENTS))
    )
    for table, lookup_columns in DELETE_LOOKUP_COLUMNS.items():
        # Stored rows can hold a dangling reference to a key, but never to a name.
        checks[DELETE, table] = (
            [_existence_check(NO_MATCH_RULE, True, *_existence_keys(table))]
            if lookup_columns == table.key
            else []
        )
        if get_child_tables(table, OnDelete.RESTRICT):
            checks[DELETE, table].append(
                _existence_check(
                    "still_referred_to", False, _parent_reference_key(table)
                )
            )
    return checks


def _existence_check(rule: str, expected: bool, *keys: Column) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(expected).alias("expected"),
        array(*keys).alias("keys"),
    )


def _existence_keys(table: Table) -> list[Column]:
    """Return the keys that determine whether a row exists: its own and any applicable tombstones."""
    cascade_parents = [
        fk.parent for fk in table.foreign_keys if fk.on_delete is OnDelete.CASCADE
    ]
    return [
        _table_row_key(table),
        *map(
            _bulk_delete_key,
            [table] if table in DELETE_LOOKUP_COLUMNS else cascade_parents,
        ),
    ]


def _find_at_risk_lines(log: StatementLog) -> DataFrame:
    """Return lines whose ingredient may be deleted, unless their recipe is guaranteed another line."""
    lines = log.rows(RECIPE_LINES)
    deleted_ingredients = log.last_deletes(INGREDIENTS)
    produced_recipes = log.stored[PRODUCTION.name].select("recipe").distinct()
    deletable_recipes = anti_join(
        log.last_deletes(RECIPES), produced_recipes, ["recipe"]
    )
    permanent_lines = anti_join(
        log.stored[RECIPE_LINES.name], deleted_ingredients, ["ingredient"]
    )
    safe_recipes = anti_join(
        permanent_lines.select("recipe").distinct(), deletable_recipes, ["recipe"]
    )
    at_risk_lines = anti_join(
        semi_join(lines, deleted_ingredients, ["ingredient"]), safe_recipes, ["recipe"]
    )
    return at_risk_lines.select(*RECIPE_LINES.key).distinct()


def _with_department_name(df: DataFrame, log: StatementLog) -> DataFrame:
    return lookup(
        df, log.rows(DEPARTMENTS).select("department", "name"), ["department"]
    )
