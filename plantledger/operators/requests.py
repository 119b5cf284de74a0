"""Parse raw write requests and validate inserts against the schema constraints."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)

from plantledger.functions.text import (
    empty_to_null,
    is_number,
    parse_date,
    parse_quantity,
)
from plantledger.operators.joins import (
    with_match_flag,
    lookup,
    union_all,
    find_missing_keys,
)
from plantledger.operators.key_filters import (
    prefilter_by_keys,
    bloom_prefilter,
    sparse_lookup,
)
from plantledger.operators.rules import (
    Tables,
    all_not_null,
    select_keys,
    on_days_of,
    collect_matching_labels,
)
from plantledger.schema import (
    RECIPE_LINES,
    PRODUCTION,
    ROLE_TYPES,
    TABLES,
    Field,
    Table,
)
from plantledger.sources.scratch import materialize

FIELD_RULES = ("missing", "too_long", "unreadable", "too_large", "not_positive")

# Tables whose primary key is supplied by the request. The rest use generated ids, which cannot conflict.
NATURAL_KEY_TABLES = tuple(table for table in TABLES if not table.generated_id)

_TEXT_FIELDS = (
    "name",
    "surname",
    "phone",
    "recipe",
    "ingredient",
    "date_text",
    "number_text",
)
_RAW_COLUMN_BY_ROLE = {"shift_date": "date_text", "number": "number_text"}

# Fields of the row key struct and the roles that map to each. A key uses at most one role per field.
_KEY_SLOTS = {
    "id": ("employee", "department", "request_id"),
    "day": ("shift_date",),
    "name": ("recipe", "name"),
    "part": ("ingredient",),
}


def parse_request_fields(requests: DataFrame) -> DataFrame:
    """Convert empty strings to null and add the parsed ``shift_date`` and ``number`` columns.

    A parsed request has a column for every role it can supply. ``date_status`` and
    ``number_status`` are either ``ok`` or the reason the parsed value is null.
    """
    text_columns = [name for name in _TEXT_FIELDS if name in requests.columns]
    parsed = requests.withColumns(
        {
            **{name: empty_to_null(col(name)) for name in text_columns},
            "shift_date": parse_date(col("date_text")),
            "number": parse_quantity(col("number_text")),
        }
    )

    def parse_status(role: str, error_status: Column | str) -> Column:
        is_missing = isnull(_RAW_COLUMN_BY_ROLE[role])
        is_ok = isnotnull(role)
        return when(is_missing, "missing").when(is_ok, "ok").otherwise(error_status)

    number_error = when(is_number(col("number_text")), "too_large").otherwise(
        "unreadable"
    )
    return parsed.withColumns(
        {
            "date_status": parse_status("shift_date", "unreadable"),
            "number_status": parse_status("number", number_error),
        }
    )


def targets_tables(*tables: Table) -> Column:
    """Return a predicate matching requests that target any of ``tables``."""
    return expr(_targets_tables_sql(*tables))


def is_operation_on(op: str, *tables: Table) -> Column:
    """Return a predicate matching requests that perform ``op`` on any of ``tables``."""
    return expr(f"op = '{op}' AND {_targets_tables_sql(*tables)}")


def field_violations(
    tables: Iterable[Table], rules: Collection[str] = FIELD_RULES
) -> Column:
    """Return an array of (``field_name``, ``rule_name``) for each rule a parsed request violates."""

    def build_checks_sql(table: Table) -> str:
        return ", ".join(
            f"if({condition}, struct('{_raw_column_name(field)}' AS field_name, '{rule}' AS rule_name), NULL)"
            for field in table.fields
            if not (table.generated_id and field.role in table.key)
            for rule, condition in _field_violation_conditions(field).items()
            if rule in rules
        )

    cases = " ".join(
        f"WHEN '{table.name}' THEN array({build_checks_sql(table)})" for table in tables
    )
    return expr(f"array_compact(CASE target_table {cases} ELSE array() END)")


def field_violation_labels(tables: Iterable[Table]) -> Column:
    """Return the field violations as an array of labels, such as ``surname_too_long``."""
    return transform(
        field_violations(tables),
        lambda violation: concat_ws("_", violation.field_name, violation.rule_name),
    )


def validate_requests(requests: DataFrame, data: Tables, table: Table) -> DataFrame:
    """Add ``reason``: each parsed request's first field or foreign key violation, in isolation."""
    first_violation = get(field_violation_labels([table]), 0)
    return validate_parent_keys(
        requests.withColumn("reason", first_violation), data, table
    )


def validate_parent_keys(requests: DataFrame, data: Tables, table: Table) -> DataFrame:
    """Set ``reason``, where still null, on requests that reference a parent that is not stored."""
    for foreign_key in table.foreign_keys:
        parent = foreign_key.parent
        missing_parent_reason = when(
            all_not_null(parent.key) & ~col("_listed"), f"unknown_{parent.noun}"
        )
        requests = (
            with_match_flag(requests, select_keys(data, parent), parent.key, "_listed")
            .withColumn("reason", coalesce("reason", missing_parent_reason))
            .drop("_listed")
        )
    return requests


def row_key(kind: str, roles: Sequence[str]) -> Column:
    """Build a key struct with a common schema, so one join covers all tables; null if incomplete."""
    field_exprs = [f"'{kind}' AS kind"]
    for slot, slot_roles in _KEY_SLOTS.items():
        typed_null = f"CAST(NULL AS {ROLE_TYPES[slot_roles[0]].simpleString()})"
        field_exprs.append(
            f"{next((role for role in slot_roles if role in roles), typed_null)} AS {slot}"
        )
    return when(all_not_null(roles), expr(f"struct({', '.join(field_exprs)})"))


def request_key(tables: Iterable[Table]) -> Column:
    """Return the key of a parsed request's target row; null if incomplete or for other tables."""
    return coalesce(*[when(targets_tables(t), row_key(t.noun, t.key)) for t in tables])


def get_stored_keys(
    data: Tables, tables: Sequence[Table], requests: DataFrame
) -> DataFrame:
    """Return the stored keys of ``tables``, pruning daily tables to the dates in ``requests``."""
    keys_by_table = {table: select_keys(data, table) for table in tables}
    if daily_tables := [table for table in tables if table.day]:
        is_requested_day = on_days_of(
            requests.filter(targets_tables(*[t for t in TABLES if t.day]))
        )
        keys_by_table |= {
            table: keys_by_table[table].filter(is_requested_day)
            for table in daily_tables
        }
    return union_all(
        df.select(row_key(t.noun, t.key).alias("key"))
        for t, df in keys_by_table.items()
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys``, which must be distinct.

    Uses an inner join because Spark would repeat a semi join for every table in a union of
    stored keys.
    """
    return lookup(rows, keys.select("key"), ["key"], "inner")


def filter_stored_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``filter_by_keys`` to full tables, given materialized ``keys``.

    A prefilter drops almost all non-matching rows before the shuffle.
    """
    return filter_by_keys(prefilter_by_keys(stored, keys, ["key"]), keys)


def find_key_conflicts(
    inserts: DataFrame, data: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Return parsed inserts whose key is already ``stored`` or ``repeated`` from an earlier insert.

    Duplicate keys are found and materialized first, so only the inserts that use them are joined.
    """
    insert_keys = inserts.select(
        "request_id", "target_table", request_key(tables).alias("key")
    )
    insert_keys = materialize(insert_keys).filter("key IS NOT NULL")
    stored_keys = bloom_prefilter(
        get_stored_keys(data, tables, inserts), insert_keys, ["key"]
    )
    duplicate_keys = materialize(
        union_all([insert_keys, stored_keys.withColumn("stored", lit(True))])
        .groupBy("key")
        .agg(
            F.min("request_id").alias("first_request_id"),
            bool_or(isnotnull("stored")).alias("stored"),
            count("*").alias("claims"),
        )
        .filter("claims > 1")
    )
    is_stored = col("stored")
    first_request_id = col("first_request_id")
    return (
        lookup(
            prefilter_by_keys(insert_keys, duplicate_keys, ["key"]),
            duplicate_keys,
            ["key"],
            "inner",
        )
        .filter(is_stored | (first_request_id < col("request_id")))
        .select(
            "request_id",
            "target_table",
            when(is_stored, "stored").otherwise("repeated").alias("rule_name"),
            when(~is_stored, first_request_id).alias("first_request_id"),
        )
    )


def find_missing_parents(inserts: DataFrame, data: Tables) -> DataFrame:
    """Return ``request_id`` and ``rule`` for each missing parent of a parsed insert.

    A parent must be stored or supplied by an earlier insert in the same batch. In addition to its
    recipe and shift, a production row requires that recipe to have at least one line.
    """
    has_line_key = row_key("has_line", ["recipe"])

    def required_keys_for(table: Table) -> Column:
        keys = [row_key(fk.parent.noun, fk.parent.key) for fk in table.foreign_keys]
        if table is PRODUCTION:
            keys.append(has_line_key)
        return when(targets_tables(table), array(*keys))

    required_keys = coalesce(
        *[required_keys_for(table) for table in TABLES if table.foreign_keys]
    )
    references = inserts.select(
        "request_id", "batch_id", explode(required_keys).alias("key")
    ).dropna()

    parents = list(
        dict.fromkeys(fk.parent for table in TABLES for fk in table.foreign_keys)
    )
    stored_keys = get_stored_keys(data, parents, inserts)
    stored_keys = stored_keys.union(
        data[RECIPE_LINES.name].select(has_line_key).distinct()
    )
    referenced_keys = materialize(references.select("key").distinct())
    missing_keys = materialize(
        find_missing_keys(
            referenced_keys,
            bloom_prefilter(stored_keys, referenced_keys, ["key"]),
            ["key"],
        )
    )
    unresolved_references = filter_stored_by_keys(references, missing_keys)

    inserted_keys = array(
        request_key(parent for parent in parents if not parent.generated_id),
        when(targets_tables(RECIPE_LINES), has_line_key),
    )
    parent_inserts = (
        inserts.select(
            "request_id", "batch_id", explode(array_compact(inserted_keys)).alias("key")
        )
        .groupBy("batch_id", "key")
        .agg(F.min("request_id").alias("offered_by"))
    )
    kind = col("key.kind")
    parent_request_id = col("offered_by")
    rule = when(kind == "has_line", "no_lines").otherwise(concat(lit("unknown_"), kind))
    return (
        lookup(unresolved_references, parent_inserts, ["batch_id", "key"])
        .filter(parent_request_id.isNull() | (parent_request_id > col("request_id")))
        .select("request_id", rule.alias("rule"))
    )


def with_rule_violations(
    inserts: DataFrame, data: Tables, other_inserts: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, the names of all violated rules, to materialized, parsed inserts.

    ``other_inserts`` are parsed inserts that are not validated, but whose keys must not be reused.
    """
    conflicts = find_key_conflicts(
        inserts.unionByName(other_inserts), data, NATURAL_KEY_TABLES
    ).select("request_id", concat(lit("key_"), "rule_name").alias("rule"))
    key_violations = materialize(
        conflicts.union(find_missing_parents(inserts, data))
        .groupBy("request_id")
        .agg(sort_array(collect_list("rule")).alias("broken_rules"))
    )
    violations = concat(
        collect_matching_labels([(~targets_tables(*TABLES), "unknown_table")]),
        field_violation_labels(TABLES),
        coalesce("broken_rules", array()),
    )
    return sparse_lookup(inserts, key_violations, ["request_id"]).withColumn(
        "broken_rules", violations
    )


def requests_to_rows(
    requests: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Convert the parsed requests that target ``table`` to rows with that table's column names."""
    columns = [
        (col(f.role) if f.role in requests.columns else lit(None).cast(f.type)).alias(
            f.name
        )
        for f in table.fields
    ]
    return requests.filter(targets_tables(table)).select(*columns, *extra_columns)


def _raw_column_name(field: Field) -> str:
    return _RAW_COLUMN_BY_ROLE.get(field.role, field.role)


def _targets_tables_sql(*tables: Table) -> str:
    return f"target_table IN ({', '.join(repr(table.name) for table in tables)})"


def _field_violation_conditions(field: Field) -> dict[str, str]:
    """Map each rule that applies to a field to the SQL condition that detects a violation."""
    raw_column = _raw_column_name(field)
    parsed_column = field.role
    conditions = {}
    if field.required:
        conditions["missing"] = f"{raw_column} IS NULL"
    if field.max_length:
        conditions["too_long"] = f"length({raw_column}) > {field.max_length}"
    if field.role == "shift_date":
        conditions["unreadable"] = "date_status = 'unreadable'"
    if field.role == "number":
        conditions["unreadable"] = "number_status = 'unreadable'"
        conditions["too_large"] = "number_status = 'too_large'"
    if field.positive:
        conditions["not_positive"] = f"{parsed_column} <= 0"
    return conditions
