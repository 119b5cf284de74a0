"""Streaming jobs that consume the price feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plantledger.operators import costing, pricing
from plantledger.operators.changes import accepted
from plantledger.operators.joins import semi_join, union_all, update_by_key
from plantledger.sources.dataset import Dataset, Source, Upsert
from plantledger.sources.journal import first_seq, build_log_upsert, get_opening_prices
from plantledger.sources.scratch import materialize
from plantledger.streaming.runner import DEFAULT_BATCHES, FeedStream

_AUDIT_LOG_SCHEMA = """seq bigint, ingredient string, old_price decimal(6,2), new_price decimal(6,2),
    message string, changed_at timestamp_ntz, changed_on date"""


def stream_price_audit(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Log price updates to ``price_audit``. A late update also corrects the row that follows it.

    The streaming state holds each ingredient's latest price. A batch rolls those prices back only
    to its own earliest change, so it reads and rewrites just the most recent days of the log.
    """
    dataset = Dataset.open(spark, source)
    opening_prices = get_opening_prices(dataset)

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        new_changes = batch.where("seq IS NOT NULL")
        previous_prices = batch.where("seq IS NULL")
        if (min_seq := first_seq(new_changes)) is None:
            return state
        changed_names = new_changes.select("name").distinct()
        base_prices = semi_join(opening_prices, changed_names, ["name"])
        latest_prices = update_by_key(
            base_prices, previous_prices.select(*opening_prices.columns), ["name"]
        )
        recent_log = state["price_audit"].where(col("seq") >= min_seq)
        affected_log = semi_join(
            recent_log, changed_names.toDF("ingredient"), ["ingredient"]
        )
        changes_to_replay = new_changes.union(pricing.as_price_changes(affected_log))
        validated = pricing.screen_prices(
            changes_to_replay, pricing.before_moves(latest_prices, affected_log)
        )
        price_moves = pricing.price_moves(
            materialize(accepted(validated)), "changed_at"
        )
        return state.write(
            price_audit=build_log_upsert(pricing.with_audit_message(price_moves))
        )

    stream = FeedStream("price_audit", dataset, target, batches)
    stream.start_empty(price_audit=_AUDIT_LOG_SCHEMA)
    changes = stream.read("price_changes")
    state = stream.run(
        union_all([changes, _get_previous_prices(changes)]), process_batch, poll_seconds
    )
    return state["price_audit"].drop("changed_at", "changed_on")


def stream_unit_cost(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``unit_costs`` (each recipe's cost per kilo) as ingredient prices change.

    The streaming state holds the price with the highest seq for each ingredient. Each batch
    recomputes costs only for recipes that use a changed ingredient.
    """
    dataset = Dataset.open(spark, source)
    recipe_lines = dataset["ingredients_in_recipes"]

    def process_batch(state: Dataset, batch: DataFrame) -> Dataset:
        changed_prices = semi_join(batch, dataset["ingredients"], ["name"])
        state = state.write(current_prices=Upsert(changed_prices, ["name"]))
        repriced_lines = semi_join(
            recipe_lines,
            changed_prices.withColumnRenamed("name", "ingredient"),
            ["ingredient"],
        )
        affected_recipe_lines = semi_join(
            recipe_lines, repriced_lines.select("recipe").distinct(), ["recipe"]
        )
        costs = _compute_unit_costs(affected_recipe_lines, state["current_prices"])
        return state.write(unit_costs=Upsert(costs, ["recipe"]))

    stream = FeedStream("unit_cost", dataset, target, batches)
    opening_prices = get_opening_prices(dataset).withColumn(
        "last_seq", lit(None).cast("long")
    )
    stream.start_with(
        current_prices=opening_prices,
        unit_costs=_compute_unit_costs(recipe_lines, opening_prices),
    )
    latest_prices = pricing.latest_prices(stream.read("price_changes")).select(
        "name", col("latest_price").alias("price_per_unit"), "last_seq"
    )
    return stream.run(latest_prices, process_batch, poll_seconds)["unit_costs"]


def _get_previous_prices(changes: DataFrame) -> DataFrame:
    """For each ingredient repriced in a micro-batch, emit its latest price from earlier batches.

    Each task first deduplicates to the latest change per ingredient, so a hot key does not overload
    the task that holds its state. The UDFs are closures, so executors do not need this package.
    """

    def deduplicate_by_name(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pdf.sort_values("seq").drop_duplicates("name", keep="last")

    def update_price_state(
        key: tuple[str], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = [tuple(state.get)] if state.exists else []
        batch_latest = max(
            max(zip(pdf.seq.tolist(), pdf.cents.tolist())) for pdf in pdfs
        )
        state.update(max([*previous, batch_latest]))
        yield from (
            pd.DataFrame({"name": key, "cents": [cents]}) for _, cents in previous
        )

    cents_df = changes.selectExpr(
        "name", "seq", "bigint(price_per_unit * 100) AS cents"
    )
    grouped = (
        cents_df.where("cents > 0")
        .mapInPandas(deduplicate_by_name, cents_df.schema)
        .groupBy("name")
    )
    previous_prices = grouped.applyInPandasWithState(
        update_price_state,
        outputStructType="name string, cents bigint",
        stateStructType="seq bigint, cents bigint",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return previous_prices.selectExpr(
        "name", "CAST(cents * 0.01 AS decimal(6,2)) AS price_per_unit"
    )


def _compute_unit_costs(recipe_lines: DataFrame, prices: DataFrame) -> DataFrame:
    return (
        costing.join_ingredient_prices(recipe_lines, prices)
        .groupBy("recipe")
        .agg(
            costing.unit_cost().alias("unit_cost"), F.max("last_seq").alias("last_seq")
        )
    )
