"""End-to-end job that builds a demo database from scratch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from plantledger.operators.costing import DEFAULT_WAGE
from plantledger.operators.joins import union_all
from plantledger.operators.profiles import build_count_table
from plantledger.plans.generation import DEFAULT_SEED, write_generated_tables
from plantledger.plans.reports.publishing import publish_reports
from plantledger.plans.writes.inserts import validated_insert
from plantledger.schema import TABLES
from plantledger.sources.dataset import Dataset, Source

# A sample product. One recipe batch weighs 10 kilos and costs 89.00, so its first shift costs
# 356.00 for the output plus one worker's wage.
_STARTER_PRODUCT = {"recipe": "house terrine"}
_STARTER_SHIFT = {"date_text": "30.09.2016", "department": 1}
STARTER_BATCH = (
    ("ingredients", {"ingredient": "house belly", "number_text": "8.00"}),
    ("ingredients", {"ingredient": "house herbs", "number_text": "26.00"}),
    ("recipes", _STARTER_PRODUCT),
    (
        "ingredients_in_recipes",
        {**_STARTER_PRODUCT, "ingredient": "house belly", "number_text": "9.5"},
    ),
    (
        "ingredients_in_recipes",
        {**_STARTER_PRODUCT, "ingredient": "house herbs", "number_text": "0.5"},
    ),
    ("shifts", _STARTER_SHIFT),
    ("workers_on_shifts", {**_STARTER_SHIFT, "employee": 1}),
    ("production", {**_STARTER_SHIFT, **_STARTER_PRODUCT, "number_text": "40"}),
)


def rebuild_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    plants: int | None = None,
    seed: int = DEFAULT_SEED,
    wage: Decimal = DEFAULT_WAGE,
) -> DataFrame:
    """Regenerate all tables, insert manually entered rows, and publish the reports.

    The manually entered rows go through the validated write path. ``STARTER_BATCH`` comes first; it
    adds a new product with its first output and is valid for any generated tables. The source's
    write requests follow, and any that reference a row that was not generated are rejected.

    Returns row counts by ``step`` and ``item``: the generated tables, the accepted and rejected
    batches, the tables after the inserts, and the reports.
    """
    data = Dataset.open(spark, source)
    staged = write_generated_tables(data, target, plants, seed, wage)
    generated = staged.write(
        write_requests=_prepend_starter_batch(data["write_requests"])
    ).publish()
    batches_df = validated_insert(spark, generated, generated.folder, wage)
    completed = Dataset.open(spark, generated.folder)
    report_counts_df = publish_reports(spark, completed, completed.folder)

    def count_rows(dfs: dict[str, DataFrame]) -> DataFrame:
        return build_count_table(
            {name: {"row_count": df} for name, df in dfs.items()}, "item"
        )

    batches_by_status = {
        "accepted": batches_df.filter("accepted"),
        "rejected": batches_df.filter("NOT accepted"),
    }
    counts_by_step = {
        "generated": count_rows(
            {table.name: generated[table.name] for table in TABLES}
        ),
        "batches": count_rows(batches_by_status),
        "completed": count_rows(
            {table.name: completed[table.name] for table in TABLES}
        ),
        "reported": report_counts_df.withColumnRenamed("report", "item"),
    }
    return union_all(
        df.select(lit(step).alias("step"), "*") for step, df in counts_by_step.items()
    )


def _prepend_starter_batch(requests_df: DataFrame) -> DataFrame:
    """Prepend the starter batch to the requests, using ids that do not collide with theirs."""
    min_id = requests_df.agg(F.min(least("request_id", "batch_id"))).first()[0] or 0
    starter_rows = [
        {
            "request_id": request_id,
            "batch_id": min_id - 1,
            "target_table": table,
            "op": "I",
            **fields,
        }
        for request_id, (table, fields) in enumerate(
            STARTER_BATCH, min_id - len(STARTER_BATCH)
        )
    ]
    return requests_df.sparkSession.createDataFrame(
        starter_rows, requests_df.schema
    ).union(requests_df)
