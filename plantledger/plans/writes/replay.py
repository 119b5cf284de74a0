"""Replay a log of mixed insert, update and delete batches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, lit, sort_array

from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import semi_join, anti_join
from plantledger.operators.profiles import build_count_table
from plantledger.operators.requests import (
    targets_tables,
    requests_to_rows,
    parse_request_fields,
)
from plantledger.operators.write_log.outcome import compute_final_tables
from plantledger.operators.write_log.statements import StatementLog, sequence_requests
from plantledger.operators.write_log.verdicts import validate_log
from plantledger.plans.writes import marks
from plantledger.schema import INSERT, PRODUCTION, ROSTER, TABLES
from plantledger.sources.dataset import Append, Dataset, Source
from plantledger.sources.scratch import materialize, scratch_scope


@scratch_scope()
def replay_write_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Apply insert, update and delete batches in order as transactions, and compute the costs.

    Each request sees the stored tables, all earlier accepted batches and the earlier requests in
    its own batch. The whole batch is rejected if a request has an unknown statement type, an
    invalid field, a duplicate key or a missing parent row, produces a recipe with no lines, or
    deletes a row that is still referenced. An update or delete that matches no row is a no-op. The
    job resumes from the target, and rejects the rest of any batch in which another job has already
    rejected a request.

    Production is costed at the unit cost in effect at that point in the log, and adds no cost if
    there is none. Publishes the eight tables along with ``accepted_requests`` and
    ``rejected_requests``, and returns a per-table summary of the changes.
    """
    dataset = Dataset.open(spark, source)
    initial_state = dataset.resumed_in(target)
    inbox = marks.Inbox(dataset["write_requests"], initial_state)
    requests = materialize(parse_request_fields(inbox.requests))
    last_ids = marks.last_ids(initial_state)
    statements = materialize(sequence_requests(requests, last_ids))

    errors = statements.select(
        "request_id", "batch_id", explode("faults").alias("rule")
    )
    errors = errors.union(
        inbox.refused.select("request_id", "batch_id", lit("refused_earlier"))
    )
    candidates = materialize(
        anti_join(statements.drop("faults"), _batches(errors), ["batch_id"])
    )
    violations, noop_steps = validate_log(StatementLog(initial_state, candidates))
    failures = materialize(errors.union(violations))
    reasons = failures.groupBy("request_id").agg(
        sort_array(collect_list("rule")).alias("rules")
    )
    rejected = semi_join(statements.drop("faults"), _batches(failures), ["batch_id"])
    logged_state = initial_state.write(
        accepted_requests=anti_join(candidates, _batches(failures), ["batch_id"]),
        rejected_requests=rejected.join(reasons, "request_id", "left"),
        **marks.refusals(reasons),
    )

    applied_log = StatementLog(
        initial_state,
        materialize(anti_join(logged_state["accepted_requests"], noop_steps, ["step"])),
    )
    final_state = logged_state.write(
        **compute_final_tables(applied_log, wage),
        **{
            t.name: Append(requests_to_rows(applied_log.of(INSERT, t), t))
            for t in (PRODUCTION, ROSTER)
        },
    )
    id_watermarks = {
        marks.id_mark(table): last_id
        + StatementLog(initial_state, statements).of(INSERT, table).count()
        for table, last_id in last_ids.items()
    }
    return _summarize_changes(
        initial_state, final_state.publish(id_watermarks | inbox.marks())
    )


def _batches(requests: DataFrame) -> DataFrame:
    return requests.select("batch_id").distinct()


def _summarize_changes(before: Dataset, after: Dataset) -> DataFrame:
    accepted = after["accepted_requests"]
    rejected = after["rejected_requests"]
    counts = build_count_table(
        {
            table.name: {
                "accepted_requests": accepted.filter(targets_tables(table)),
                "rejected_requests": rejected.filter(targets_tables(table)),
                "rows_before": before[table.name],
                "rows_inserted": accepted.filter(
                    targets_tables(table) & (col("op") == INSERT)
                ),
                "rows_after": after[table.name],
            }
            for table in TABLES
        }
    )
    deleted_count = col("rows_before") + col("rows_inserted") - col("rows_after")
    return counts.withColumn("rows_deleted", deleted_count)
