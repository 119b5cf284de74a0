"""Department maintenance: inserts, then manager updates, then deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, max_by

from plantledger.operators import requests
from plantledger.operators.changes import accepted, refused
from plantledger.operators.joins import union_all, update_by_key
from plantledger.plans.reports.staffing import with_manager_names
from plantledger.plans.writes import marks
from plantledger.plans.writes.deletes import apply_deletes
from plantledger.schema import DEPARTMENTS, INSERT, UPDATE
from plantledger.sources.dataset import Append, Dataset, Source
from plantledger.sources.scratch import materialize, scratch_scope


def department_change_cycle(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert, update and delete departments in order, listing them before and after each step.

    Each step publishes the departments table and its rejected requests.
    """
    data = Dataset.open(spark, source)
    states = {"before": data.resumed_in(target)}
    states["after_insert"] = _insert(data, states["before"])
    states["after_update"] = _set_managers(data, states["after_insert"])
    _, states["after_delete"] = apply_deletes(
        data, states["before"].folder, [DEPARTMENTS]
    )
    snapshots_df = union_all(
        state["departments"].select(lit(stage).alias("stage"), "*")
        for stage, state in states.items()
    )
    enriched_df = with_manager_names(
        snapshots_df, states["before"]["employees"], "left"
    )
    return enriched_df.orderBy(array_position(lit(list(states)), col("stage")), "id")


@scratch_scope()
def _insert(data: Dataset, state: Dataset) -> Dataset:
    inbox = marks.Inbox(data["write_requests"], state, [INSERT], [DEPARTMENTS])
    validated_df = materialize(
        requests.validate_requests(
            requests.parse_request_fields(inbox.requests), state, DEPARTMENTS
        )
    )
    new_departments_df, id_watermark = marks.with_fresh_ids(
        requests.requests_to_rows(accepted(validated_df), DEPARTMENTS, "request_id"),
        DEPARTMENTS,
        marks.last_id(state, DEPARTMENTS),
    )
    staged = state.write(
        departments=Append(new_departments_df.drop("request_id")),
        refused_departments=Append(refused(validated_df)),
        **marks.refusals(refused(validated_df)),
    )
    return staged.publish(id_watermark | inbox.marks())


def _set_managers(data: Dataset, state: Dataset) -> Dataset:
    inbox = marks.Inbox(data["write_requests"], state, [UPDATE], [DEPARTMENTS])
    requests_df = inbox.requests.withColumn("reason", lit(None))
    validated_df = requests.validate_parent_keys(requests_df, state, DEPARTMENTS)
    latest_managers_df = (
        accepted(validated_df)
        .groupBy(col("department").alias("id"))
        .agg(max_by("employee", "request_id").alias("manager"))
    )
    return state.write(
        departments=update_by_key(state["departments"], latest_managers_df, ["id"]),
        refused_managers=Append(refused(validated_df)),
        **marks.refusals(refused(validated_df)),
    ).publish(inbox.marks())
