"""Copies of the production, roster and shifts tables, co-bucketed by shift key.

A shift's rows fall in the same bucket in all three copies, so Spark can group and join by shift
without a shuffle. Spark only uses bucketing for catalog tables, so each copy is registered under a
unique temporary name just long enough to open it.

Each bucket is a single task, which adaptive query execution cannot split. *Skewed* shifts, those
large enough to fill a bucket on their own, are therefore stored in separate unbucketed tables and
joined normally.

Later writes do not update the copies. Dates that have changed since are read from the base tables,
so only those dates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from plantledger.operators.joins import union_all
from plantledger.operators.rules import rename_from_roles
from plantledger.schema import PRODUCTION, ROSTER, SHIFT_KEY, SHIFTS, Table
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Dataset
from plantledger.sources.scratch import materialize
from plantledger.sources.table_files import ANY_DAY, TableFiles, is_on_days

BUCKETED_TABLES = (PRODUCTION, ROSTER, SHIFTS)

# Target rows per bucket, and the maximum number of buckets that Spark allows.
BUCKET_ROWS, _MAX_BUCKETS = 5_000_000, 100_000


def write_bucketed_copies(state: Dataset, num_buckets: int | None = None) -> Dataset:
    """Return the state with new bucketed copies. The default bucket count scales with row count."""
    spark = state.spark
    shift_keys = union_all(
        state[table.name].select(*SHIFT_KEY) for table in (PRODUCTION, ROSTER)
    )
    row_count = shift_keys.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = num_buckets or min(
        max(row_count // BUCKET_ROWS, num_cores), _MAX_BUCKETS
    )
    # There are fewer skewed shifts than buckets, so their keys are small enough to broadcast.
    key_counts = shift_keys.groupBy(*SHIFT_KEY).count()
    skewed_shifts = materialize(
        key_counts.filter(col("count") > max(row_count // num_buckets, BUCKET_ROWS))
    )
    has_skew = not skewed_shifts.isEmpty()

    def write_table_copies(table: Table) -> dict[str, TableFiles]:
        key_columns = _shift_key_columns(table)
        fingerprints = state.tables[table.name].stamps(spark)
        base_df = state[table.name]
        skewed_keys = broadcast(rename_from_roles(skewed_shifts, table))
        bucketed_name, skewed_name = _names(table)
        non_skewed_df = base_df.join(skewed_keys, key_columns, "left_anti").select(
            *base_df.columns
        )
        copies = {
            bucketed_name: _write_bucketed(
                non_skewed_df, state.new_path(bucketed_name), key_columns, num_buckets
            )
        }
        if has_skew:
            skewed_df = base_df.join(skewed_keys, key_columns, "left_semi").select(
                *base_df.columns
            )
            copies[skewed_name] = TableFiles.write(
                skewed_df, state.new_path(skewed_name)
            )
        else:
            copies[skewed_name] = TableFiles(base_df.schema, [])
        return {
            name: replace(copy, made_from=fingerprints) for name, copy in copies.items()
        }

    for copies in run_concurrently(spark, write_table_copies, BUCKETED_TABLES):
        state = state.with_tables(copies)
    return state


def compute_per_shift(
    dataset: Dataset,
    compute: Callable[[Mapping[str, DataFrame]], DataFrame],
    *tables: Table,
) -> DataFrame:
    """Apply ``compute`` to the tables, using their bucketed copies for all unchanged dates.

    ``compute`` must process each shift independently, because it is applied separately to the
    skewed shifts and changed dates.
    """
    changed_days = {
        day for table in tables for day in _get_changed_days(dataset, table)
    }
    if ANY_DAY in changed_days:
        return compute({table.name: dataset[table.name] for table in tables})

    bucketed_dfs, unbucketed_dfs = {}, {}
    for table in tables:
        (bucketed_name, skewed_name), has_changed = _names(table), is_on_days(
            table.day, changed_days
        )
        bucketed_dfs[table.name] = _read_bucketed(
            dataset, bucketed_name, _shift_key_columns(table)
        ).filter(~has_changed)
        changed_df = (
            dataset.tables[table.name]
            .on_days(changed_days)
            .read(dataset.spark)
            .filter(has_changed)
        )
        unbucketed_dfs[table.name] = changed_df.unionByName(
            dataset[skewed_name].filter(~has_changed)
        )
    if not (
        changed_days
        or any(
            dataset.tables[skewed_name].paths for _, skewed_name in map(_names, tables)
        )
    ):
        return compute(bucketed_dfs)
    return compute(bucketed_dfs).union(compute(unbucketed_dfs))


def _get_changed_days(dataset: Dataset, table: Table) -> set[str]:
    """Return the dates on which the bucketed copy may be stale; ``ANY_DAY`` if there is no copy."""
    bucketed_name, _ = _names(table)
    if bucketed_name not in dataset:
        return {ANY_DAY}
    return (
        dataset.tables[table.name]
        .since(dataset.spark, dataset.tables[bucketed_name].made_from)
        .days()
    )


def _write_bucketed(
    df: DataFrame, path: str, key_columns: list[str], num_buckets: int
) -> TableFiles:
    # Repartitioning uses the same hash as bucketing, so each task writes one sorted file.
    writer = (
        df.repartition(num_buckets, *key_columns)
        .write.bucketBy(num_buckets, *key_columns)
        .sortBy(*key_columns)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path)
    return TableFiles(df.schema, [path], buckets=num_buckets)


def _read_bucketed(
    dataset: Dataset, bucketed_name: str, key_columns: list[str]
) -> DataFrame:
    table = dataset.tables[bucketed_name]
    columns = ", ".join(key_columns)
    location = table.paths[0].replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(dataset.spark) as name:
        dataset.spark.sql(
            f"""CREATE TABLE {name} ({table.schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {table.buckets} BUCKETS
                LOCATION '{location}'"""
        )
        return dataset.spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name. On exit, drop the catalog entry but keep the files."""
    name = f"plantledger_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _names(table: Table) -> tuple[str, str]:
    return f"by_shift/{table.name}", f"crowded_shifts/{table.name}"


def _shift_key_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.role in SHIFT_KEY]
