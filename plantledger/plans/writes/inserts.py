"""Insert rows from raw write requests.

These jobs resume from the state in ``target`` if there is one, and process only the source
requests it has not yet handled. Reruns are idempotent: no row or cost is added twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    when,
    zeroifnull,
)

from plantledger.functions.money import to_money
from plantledger.operators import costing, requests
from plantledger.operators.changes import accepted, refused
from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import (
    with_match_flag,
    lookup,
    semi_join,
    union_all,
    anti_join,
)
from plantledger.operators.key_filters import sparse_lookup
from plantledger.operators.requests import requests_to_rows
from plantledger.operators.rules import (
    rename_from_roles,
    rename_to_roles,
    select_keys,
    on_days_of,
)
from plantledger.plans.writes import marks
from plantledger.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    INGREDIENTS,
    INSERT,
    RECIPE_LINES,
    PRODUCTION,
    ROSTER,
    SHIFT_KEY,
    SHIFTS,
    TABLES,
    UPDATE,
    Table,
)
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Append, Dataset, Source, Upsert
from plantledger.sources.scratch import materialize, scratch_scope


@scratch_scope()
def validated_insert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Run the full write path: validate raw insert batches, append valid ones and post their costs.

    One invalid request rejects its whole batch, which is written to ``rejected_inserts`` with the
    violated rules. Accepted output is costed at the unit costs in effect after the accepted recipe
    lines are added; output without a unit cost adds nothing. A batch is validated on all its
    requests received so far, including those already handled by an earlier run or another job,
    which are not written again. Returns one row per batch.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    inbox = marks.Inbox(data["write_requests"], state, [INSERT])
    validated_df = materialize(_validate_batches(inbox, state))
    invalid_count = count_if(size("broken_rules") > 0)
    batches_df = validated_df.groupBy("batch_id").agg(
        count("*").alias("requests"),
        invalid_count.alias("bad_requests"),
        (invalid_count == 0).alias("accepted"),
    )
    rejected_ids_df = (
        validated_df.filter(size("broken_rules") > 0).select("batch_id").distinct()
    )
    rejected_batches_df = materialize(
        rejected_ids_df.withColumn("accepted", lit(False))
    )
    flagged_df = materialize(
        sparse_lookup(
            validated_df.filter(~inbox.is_handled), rejected_batches_df, ["batch_id"]
        ).withColumn("accepted", when(isnotnull("batch_id"), isnull("accepted")))
    )
    accepted_df = flagged_df.filter("accepted")

    def assign_ids(table: Table) -> tuple[DataFrame, dict[str, int]]:
        df = requests_to_rows(accepted_df, table, "request_id")
        return marks.with_fresh_ids(df, table, marks.last_id(state, table))

    new_rows = {table: requests_to_rows(accepted_df, table) for table in TABLES}
    watermarks = inbox.marks()
    id_tables = (EMPLOYEES, DEPARTMENTS)
    for table, (df, id_watermark) in zip(
        id_tables, run_concurrently(spark, assign_ids, id_tables), strict=True
    ):
        new_rows[table] = df.drop("request_id")
        watermarks |= id_watermark

    # New shifts are upserted together with the costs, so all tables can be written concurrently.
    changes = {table.name: Append(df) for table, df in new_rows.items()}
    costed_shifts_df = _with_added_costs(state, new_rows, wage)
    changes[SHIFTS.name] = Upsert(
        costed_shifts_df, SHIFTS.key_columns, partition=SHIFTS.day
    )
    staged = state.write(
        **changes,
        **marks.refusals(flagged_df.filter(size("broken_rules") > 0)),
        insert_batches=Upsert(batches_df, ["batch_id"]),
        rejected_inserts=Append(flagged_df.filter(~col("accepted")).drop("accepted")),
    )
    return staged.publish(watermarks)["insert_batches"]


@scratch_scope()
def insert_employees(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Append new hires with consecutive ids in request order, overwriting any id supplied.

    Ids start above ``last_id``, which defaults to the highest id ever used. This high-water mark is
    persisted so that deleted ids are never reused. Returns all employees after the insert, with
    ``request_id`` set for new hires.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    max_used_id = marks.last_id(state, EMPLOYEES)
    if last_id is not None and last_id < max_used_id:
        raise ValueError(
            f"last_id is {last_id}, but ids up to {max_used_id} have been used"
        )
    inbox = marks.Inbox(data["write_requests"], state, [INSERT], [EMPLOYEES])
    validated_df = materialize(
        requests.validate_requests(
            requests.parse_request_fields(inbox.requests), state, EMPLOYEES
        )
    )
    hires_df, id_watermark = marks.with_fresh_ids(
        requests_to_rows(accepted(validated_df), EMPLOYEES, "request_id"),
        EMPLOYEES,
        max_used_id if last_id is None else last_id,
    )
    staged = state.write(
        employees=Append(hires_df.drop("request_id")),
        hires=Append(hires_df.select("id", "request_id")),
        refused_hires=Append(refused(validated_df)),
        **marks.refusals(refused(validated_df)),
    )
    state = staged.publish(id_watermark | inbox.marks())
    return state["employees"].join(state["hires"], "id", "left")


@scratch_scope()
def insert_shifts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert planned shifts. Timestamps are truncated to dates before the key is checked.

    The first request for each new day and department is accepted; the rest are quarantined with a
    reason. Returns all shifts after the insert, with ``request_id`` set for new shifts.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    inbox = marks.Inbox(data["write_requests"], state, [INSERT], [SHIFTS])
    requests_df = requests.parse_request_fields(inbox.requests)
    first_requests_df = requests_df.groupBy(*SHIFT_KEY).agg(
        F.min("request_id").alias("winner")
    )
    key_status_df = with_match_flag(
        first_requests_df, select_keys(state, SHIFTS), SHIFT_KEY, "stored"
    )
    conflict_reason = when(col("stored"), "key_stored").when(
        col("winner") != col("request_id"), "key_repeated"
    )
    validated_df = materialize(
        lookup(
            requests.validate_requests(requests_df, state, SHIFTS),
            key_status_df,
            SHIFT_KEY,
        )
        .withColumn("reason", coalesce("reason", conflict_reason))
        .drop("winner", "stored")
    )
    new_shifts_df = requests_to_rows(accepted(validated_df), SHIFTS, "request_id")
    state = state.write(
        shifts=Append(new_shifts_df.drop("request_id")),
        planned_shifts=Append(new_shifts_df.drop("cost")),
        refused_shifts=Append(refused(validated_df)),
        **marks.refusals(refused(validated_df)),
    ).publish(inbox.marks())
    key_cols = SHIFTS.key_columns
    request_ids_df = (
        state["planned_shifts"]
        .groupBy(*key_cols)
        .agg(F.max("request_id").alias("request_id"))
    )
    return state["shifts"].join(request_ids_df, key_cols, "left")


@scratch_scope()
def upsert_recipe_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert recipe lines, applying the latest accepted request for each line.

    Inserts and updates both set the amount, even to null. Writes and returns the resulting lines,
    with ``request_id`` set for upserted lines, and quarantines rejected requests with a reason.
    """
    data = Dataset.open(spark, source)
    state = data.resumed_in(target)
    key_cols = list(RECIPE_LINES.key)
    inbox = marks.Inbox(data["write_requests"], state, [INSERT, UPDATE], [RECIPE_LINES])
    validated_df = materialize(
        requests.validate_requests(
            requests.parse_request_fields(inbox.requests), state, RECIPE_LINES
        )
    )
    latest_aggs = [
        max_by(name, "request_id").alias(name) for name in ("number", "request_id")
    ]
    upserts_df = rename_from_roles(
        accepted(validated_df).groupBy(*key_cols).agg(*latest_aggs), RECIPE_LINES
    )
    unchanged_df = state[RECIPE_LINES.name].join(upserts_df, key_cols, "left_anti")
    staged = state.write(
        traced_lines=union_all([unchanged_df, upserts_df]),
        refused_lines=Append(refused(validated_df)),
        **marks.refusals(refused(validated_df)),
    )
    return staged.with_columns_of("traced_lines", RECIPE_LINES).publish(inbox.marks())[
        "traced_lines"
    ]


def _validate_batches(inbox: marks.Inbox, state: Dataset) -> DataFrame:
    """Parse and validate all inserts in batches that contain a new request, adding ``broken_rules``.

    Already handled requests keep their earlier result, because revalidating one would report a
    conflict with the row it inserted.
    """
    open_batches_df = inbox.requests.select("batch_id").distinct()
    inserts_df = inbox.requests.union(
        semi_join(inbox.handled, open_batches_df, ["batch_id"])
    )
    other_requests_df = requests.parse_request_fields(
        anti_join(inbox.handled, open_batches_df, ["batch_id"])
    )
    validated_df = requests.with_rule_violations(
        materialize(requests.parse_request_fields(inserts_df)), state, other_requests_df
    )
    violations = (
        when(col("was_refused"), array(lit("refused_earlier")))
        .when(inbox.is_handled, array())
        .otherwise(col("broken_rules"))
    )
    flagged_df = with_match_flag(
        validated_df, inbox.refused, ["request_id"], "was_refused"
    )
    return flagged_df.withColumn("broken_rules", violations).drop("was_refused")


def _with_added_costs(
    state: Dataset, new_rows: dict[Table, DataFrame], wage: Decimal
) -> DataFrame:
    """Return new shifts, and existing shifts with new output or workers, with their updated cost."""
    production_df, roster_df, new_shifts_df = (
        new_rows[table] for table in (PRODUCTION, ROSTER, SHIFTS)
    )
    lines_df, prices_df = (
        union_all([state[t.name], new_rows[t]]) for t in (RECIPE_LINES, INGREDIENTS)
    )
    lines_df = semi_join(
        lines_df, production_df.select("recipe").distinct(), ["recipe"]
    )
    activity_df = costing.aggregate_shift_activity(
        production_df, roster_df, costing.unit_costs(lines_df, prices_df), wage
    )
    existing_shifts_df = rename_to_roles(state[SHIFTS.name], SHIFTS).filter(
        on_days_of(union_all([production_df, roster_df]))
    )
    shifts_df = union_all(
        [
            rename_from_roles(existing_shifts_df, SHIFTS),
            new_shifts_df.withColumn("is_new", lit(True)),
        ]
    )
    return (
        costing.with_recomputed_cost(shifts_df, activity_df)
        .filter("is_new OR recomputed_cost IS NOT NULL")
        .withColumn("cost", to_money(zeroifnull("cost") + col("recomputed_cost")))
        .select(SHIFTS.columns)
    )
