"""Row numbering, positional lookups and random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from plantledger.functions.draws import random_bits
from plantledger.operators.joins import union_all
from plantledger.operators.ordered import get_row_at, top_n_per_group, with_row_number
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Dataset, Source

_SORT_KEYS = {
    "shifts": ["date_of_shift", "department"],
    "recipes": ["name"],
    "ingredients": ["name"],
}


def row_ordinal(spark: SparkSession, source: Source) -> DataFrame:
    """Assign 1-based row numbers to shifts, recipes and ingredients in key order, per table."""
    data = Dataset.open(spark, source)

    def number_rows(table_name: str) -> DataFrame:
        sort_cols = _SORT_KEYS[table_name]
        numbered_df = with_row_number(data[table_name].select(*sort_cols), sort_cols)
        return numbered_df.select(
            lit(table_name).alias("table_name"), "ordinal", *sort_cols
        )

    return union_all(run_concurrently(spark, number_rows, _SORT_KEYS))


def nth_row(
    spark: SparkSession, source: Source, position: int | None = None
) -> DataFrame:
    """Return the shift at ``position`` in calendar order, defaulting to the middle row."""
    shifts_df = Dataset.open(spark, source)["shifts"]
    if position is None:
        position = (shifts_df.count() + 1) // 2
    row_df = get_row_at(shifts_df, _SORT_KEYS["shifts"], position)
    return row_df.select(lit(position).cast("long").alias("ordinal"), "*")


def random_pick(
    spark: SparkSession, source: Source, seeds: int = 20, count: int = 1
) -> DataFrame:
    """Sample ``count`` employees for each seed from 1 to ``seeds``, deterministically per seed."""
    employees_df = Dataset.open(spark, source)["employees"]
    seed_numbers = explode(sequence(lit(1), lit(seeds), lit(1))).alias("seed_no")
    keyed_df = employees_df.select(seed_numbers, "id", "name", "surname").withColumn(
        "ticket", random_bits(col("seed_no"), "pick", "id")
    )
    # Split each seed's random sort keys (``ticket``) into ``count`` buckets. No sampled key can
    # exceed the largest bucket minimum, which prunes nearly all rows without sorting them.
    cutoffs_df = (
        keyed_df.groupBy("seed_no", pmod("ticket", lit(count)))
        .agg(F.min("ticket").alias("lowest"))
        .groupBy("seed_no")
        .agg(when(F.count("*") == count, F.max("lowest")).alias("cutoff"))
    )
    is_candidate = isnull("cutoff") | (col("ticket") <= col("cutoff"))
    candidates_df = keyed_df.join(broadcast(cutoffs_df), "seed_no").filter(is_candidate)
    sampled_df = top_n_per_group(
        candidates_df, ["seed_no"], ["ticket", "id"], count, "place"
    )
    return sampled_df.select("seed_no", "id", "name", "surname")
