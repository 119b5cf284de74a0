"""Load a validated copy of the tables, and write clustered and bucketed layouts for lookups."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when
from pyspark.sql.types import DecimalType

from plantledger.operators.costing import shift_sheets
from plantledger.operators.joins import union_all
from plantledger.operators.rules import with_rule_violations
from plantledger.schema import TABLES, DEPENDENCY_TIERS, Table
from plantledger.session import run_concurrently
from plantledger.sources import files
from plantledger.sources.buckets import (
    BUCKETED_TABLES,
    compute_per_shift,
    write_bucketed_copies,
)
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.layouts import LAYOUTS
from plantledger.sources.scratch import scratch_scope
from plantledger.sources.table_files import (
    PARTITION_DIR_KEY,
    TableFiles,
    repartition_by_day,
)

_COUNT_COLUMNS = ["table_name", "rows_read", "rows_loaded", "rows_set_aside"]


def load_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    check_keys: bool = False,
    read_back: bool = False,
) -> DataFrame:
    """Load typed copies of the eight tables, enforcing the declared rules, and return row counts.

    Parents load before children, so the children of a quarantined row are also quarantined. These
    rows are written to ``set_aside/<table>`` with the rules they violate. A database export already
    has unique keys; for other sources, ``check_keys`` also quarantines all rows that share a key.

    Shifts, production and the roster are partitioned by day. Row counts are observed during the
    write; ``read_back`` counts the loaded rows from the written files instead.
    """
    data = Dataset.open(spark, source)
    typed_dfs = dict(
        zip(
            TABLES,
            run_concurrently(spark, partial(_cast_to_schema, data), TABLES),
            strict=True,
        )
    )

    def load_table(
        parents: Dataset, table: Table
    ) -> tuple[dict[str, TableFiles], tuple]:
        validated_df = with_rule_violations(
            typed_dfs[table], table, parents, check_keys
        )
        partitioned_df = repartition_by_day(
            validated_df, table.day, table.key_columns, sized_like=typed_dfs[table]
        )
        valid_files, rejected_files, counts = _write_valid_and_rejected(
            parents, partitioned_df, table
        )
        valid_count = (
            valid_files.read(spark).count()
            if read_back
            else counts["read"] - counts["set_aside"]
        )
        written_tables = {
            table.name: valid_files,
            f"set_aside/{table.name}": rejected_files,
        }
        return written_tables, (
            table.name,
            counts["read"],
            valid_count,
            counts["set_aside"],
        )

    state = data.into(target, replacing=[table.name for table in TABLES])
    summary_rows = []
    for tier in DEPENDENCY_TIERS:
        for tables, counts in run_concurrently(spark, partial(load_table, state), tier):
            state = state.with_tables(tables)
            summary_rows.append(counts)
    state.publish()
    return spark.createDataFrame(
        pa.table(list(zip(*summary_rows)), names=_COUNT_COLUMNS)
    )


def clustered_write(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_name: str = "Belvan",
    amount: Decimal = Decimal("1.00"),
    recipe: str = "hearth sausage",
) -> DataFrame:
    """Write copies of employees and production clustered by their lookup keys, in place of indexes.

    Lookups by name, amount and recipe use these copies, and every later job keeps them up to date.
    Reads each copy back and returns its row count, its distinct key count and the number of rows
    matched by a sample lookup of ``first_name``, ``amount`` or ``recipe``.
    """
    state = (
        Dataset.open(spark, source)
        .into(target)
        .with_copies(LAYOUTS, anew=True)
        .publish()
    )
    lookup_values = {"name": first_name, "amount": amount, "recipe": recipe}
    rows_per_key = col("count")
    return union_all(
        state[name]
        .groupBy(*key_cols)
        .count()
        .agg(
            lit(name).alias("layout_name"),
            F.sum(rows_per_key).alias("row_count"),
            count("*").alias("distinct_keys"),
            F.sum(
                when(col(key_cols[0]) == lookup_values[key_cols[0]], rows_per_key)
            ).alias("lookup_rows"),
        )
        for name, (_, key_cols) in LAYOUTS.items()
    ).fillna(0)


@scratch_scope()
def bucket_by_shift(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write production, the roster and the shifts bucketed by shift, for shuffle-free joins.

    ``production_with_shifts`` uses these copies for all days unchanged since they were written. Any
    change to a table that is not yet partitioned by day invalidates its whole copy, so load it
    first. Returns each shift's rows, kilos, workers and cost, aggregated and joined from the copies.
    """
    state = write_bucketed_copies(
        Dataset.open(spark, source).into(target), buckets
    ).publish()
    return compute_per_shift(state, shift_sheets, *BUCKETED_TABLES)


def _write_valid_and_rejected(
    state: Dataset, validated_df: DataFrame, table: Table
) -> tuple[TableFiles, TableFiles, dict[str, int]]:
    """Write valid and rejected rows in a single pass, collecting row counts during the write."""
    spark = state.spark
    path = state.new_path(table.name)
    day_col = table.day
    is_invalid = size("broken_rules") > 0
    observation = Observation()
    # Observe after the last shuffle, so each row is counted once even if a lost stage is retried.
    metrics = count("*").alias("read"), count_if(is_invalid).alias("set_aside")
    destination = when(is_invalid, "set_aside").otherwise("loaded")
    routed_df = validated_df.observe(observation, *metrics).withColumn(
        PARTITION_DIR_KEY, destination
    )
    if day_col:
        # Write the few rejected rows to one partition to avoid a small file for every day.
        routed_df = routed_df.withColumns(
            {"_day": col(day_col), day_col: when(~is_invalid, col(day_col))}
        )
    routed_df.write.parquet(
        path,
        partitionBy=[PARTITION_DIR_KEY, day_col] if day_col else [PARTITION_DIR_KEY],
    )

    valid_path, rejected_path = (
        f"{path}/{PARTITION_DIR_KEY}={name}" for name in ("loaded", "set_aside")
    )
    for directory in (valid_path, rejected_path):
        files.make_folder(spark, directory)
    valid_files = TableFiles.found_in(
        spark, valid_path, validated_df.select(table.columns).schema, day_col
    )
    if not day_col:
        return (
            valid_files,
            TableFiles(validated_df.schema, [rejected_path]),
            observation.get,
        )
    undated_df = spark.read.schema(routed_df.drop(PARTITION_DIR_KEY).schema).parquet(
        rejected_path
    )
    rejected_df = undated_df.withColumn(day_col, col("_day")).select(
        validated_df.columns
    )
    return (
        valid_files,
        TableFiles.write(rejected_df, state.new_path(f"set_aside/{table.name}")),
        observation.get,
    )


def _cast_to_schema(data: Dataset, table: Table) -> DataFrame:
    """Cast a table to its declared types, raising if any column is missing.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    raw_df = data.as_found(table.name)
    source_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    if missing := [name for name in table.columns if name not in source_types]:
        raise ValueError(f"table {table.name} lacks the columns {missing}")
    # Posting costs widens the cost column, so preserve the source's decimal type on load.
    preserved_cols = (
        {"cost"} if isinstance(source_types.get("cost"), DecimalType) else set()
    )
    return raw_df.select(
        *[
            col(f.name)
            .cast(source_types[f.name] if f.name in preserved_cols else f.type)
            .alias(f.name)
            for f in table.fields
        ]
    )
