"""Copies of tables sorted by a lookup key, which act as secondary indexes through data skipping.

Each file in a copy covers one key range, so Parquet min/max statistics let a lookup skip the other
files. Within that range, row groups that do not contain the value are skipped as well: by
dictionary filtering if they have few distinct keys, and by a Bloom filter otherwise.

The copies are refreshed with every published version. Appended rows become an additional sorted
run. The copy of a partitioned table is sorted within each date partition, so other changes re-sort
only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plantledger.sources.table_files import TableFiles, repartition_by_day

# Maps each sorted copy to its base table and lookup key columns.
LAYOUTS = {
    "employees_by_name": ("employees", ["name", "surname"]),
    "production_by_amount": ("production", ["amount"]),
    "production_by_recipe": ("production", ["recipe"]),
}


def write_sorted_copy(
    spark: SparkSession,
    table: TableFiles,
    key_columns: Sequence[str],
    path: str,
    by_day: bool,
) -> TableFiles:
    """Write a new copy, sorted globally or, with ``by_day``, within any date partitions."""
    fingerprints = table.stamps(spark)
    sorted_copy = _write_sorted(
        table.read(spark), key_columns, path, table.partition if by_day else None
    )
    return replace(sorted_copy, made_from=fingerprints)


def update_sorted_copy(
    spark: SparkSession,
    table: TableFiles,
    key_columns: Sequence[str],
    path: str,
    sorted_copy: TableFiles,
) -> TableFiles:
    """Update a sorted copy incrementally where possible, and rebuild it otherwise."""
    stale_days, new_files, fingerprints = table.since(spark, sorted_copy.made_from)
    if stale_days and not (sorted_copy.partition and table.partition):
        return write_sorted_copy(spark, table, key_columns, path, by_day=True)
    stale_paths = sorted_copy.on_days(stale_days).paths if stale_days else ()
    added_files = _write_sorted(
        new_files.read(spark), key_columns, path, sorted_copy.partition
    )
    return replace(
        sorted_copy.swapped(stale_paths, added_files), made_from=fingerprints
    )


def _write_sorted(
    df: DataFrame, key_columns: Sequence[str], path: str, partition_column: str | None
) -> TableFiles:
    # Use the remaining columns as tiebreakers so that a hot key is split across several files.
    sort_columns = list(dict.fromkeys([*key_columns, *df.columns]))
    sorted_df = (
        repartition_by_day(df, partition_column, key_columns)
        if partition_column
        else df.orderBy(*sort_columns)
    )
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in key_columns
    }
    adaptive_size_options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    return TableFiles.write(
        sorted_df,
        path,
        partition_column,
        **bloom_filter_options,
        **adaptive_size_options,
    )
