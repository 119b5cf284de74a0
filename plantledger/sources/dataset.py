"""A versioned folder of Parquet tables with atomic commits.

An unversioned folder stores each table as ``<name>.parquet``, either a file or a folder of files.
Jobs never overwrite these. They write to new folders, ``<name>/<unique id>``, and then publish a
*version*: a small manifest under ``_editions`` that lists the folders making up each table. Readers
use the latest version, so a job that fails midway has no visible effect and is safe to rerun.

Tables that grow daily are partitioned by date (see ``table_files``), so a change reads and writes
only the affected partitions.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantledger.operators.joins import semi_join
from plantledger.operators.key_filters import bloom_anti_join
from plantledger.schema import SCHEMAS, Table
from plantledger.session import run_concurrently
from plantledger.sources import files
from plantledger.sources.layouts import LAYOUTS, write_sorted_copy, update_sorted_copy
from plantledger.sources.scratch import (
    materialize,
    scratch_scope,
    create_temporary_folder,
)
from plantledger.sources.table_files import (
    PARTITION_DIR_KEY,
    TableFiles,
    repartition_by_day,
    is_plain,
)

log = logging.getLogger(__name__)


class TargetAheadError(RuntimeError):
    """Raised when publishing would overwrite target changes that are missing from the source."""


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. Missing columns are filled with nulls."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert, unique by ``key``. Keys for which ``removed`` is true are deleted instead.

    An unpartitioned table is rewritten in full. If ``partition`` names a date column determined by
    the key, the table is partitioned by that column, so the full rewrite happens only once.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: Column | bool = False
    partition: str | None = None


Change = DataFrame | Append | Upsert


@dataclass(frozen=True)
class Dataset:
    """A snapshot of a folder's tables; ``dataset["production"]`` reads a table.

    ``edition`` is the version number. ``marks`` are monotonically increasing watermarks, such as
    the last change applied, and are published atomically with the tables.
    """

    spark: SparkSession
    folder: str
    edition: int
    tables: Mapping[str, TableFiles]
    marks: Mapping[str, int]
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Dataset:
        """Open the latest snapshot of a folder. An already open dataset is returned unchanged."""
        if isinstance(source, Dataset):
            return source
        folder = files.qualify_path(spark, str(source))
        version = _get_latest_version(spark, folder)
        tables = {
            name: TableFiles(schema, [f"{folder}/{name}.parquet"])
            for name, schema in SCHEMAS.items()
        }
        if version == 0:
            return cls(spark, folder, version, tables, {})
        manifest = json.loads(files.read_text(spark, _version_path(folder, version)))
        for name, entry in manifest["tables"].items():
            tables[name] = TableFiles.from_listing(entry, folder)
        return cls(spark, folder, version, tables, manifest["marks"])

    @classmethod
    def empty(cls, spark: SparkSession, target: str | None) -> Dataset:
        """Return a snapshot with no tables that publishes to ``target`` or a temporary folder."""
        folder = files.qualify_path(
            spark, str(target or create_temporary_folder(spark).path)
        )
        return cls(spark, folder, _get_latest_version(spark, folder), {}, {})

    def into(self, target: str | None, replacing: Collection[str] = ()) -> Dataset:
        """Return a snapshot that publishes to ``target``, without copying unchanged tables.

        Other jobs' outputs in the target are preserved. Raises ``TargetAheadError`` if the target
        is ahead of this snapshot, either by a watermark or by changes to a stored table that is
        not listed in ``replacing``.
        """
        destination = Dataset.empty(self.spark, target)
        if destination.folder == self.folder:
            return self
        target_state = (
            Dataset.open(self.spark, destination.folder)
            if destination.edition
            else destination
        )
        target_tables = {
            name: t
            for name, t in target_state.tables.items()
            if t.is_written_in(destination.folder)
        }
        modified_tables = [
            name for name in target_tables if name in SCHEMAS and name not in replacing
        ]
        conflicts = [
            name
            for name in modified_tables
            if target_tables[name] != self.tables.get(name)
        ]
        conflicts += [
            name
            for name, value in target_state.marks.items()
            if self.marks.get(name, value - 1) < value
        ]
        if conflicts:
            raise TargetAheadError(
                f"{destination.folder} is ahead of the source in {conflicts}; use it as the source instead"
            )
        return dataclasses.replace(
            destination, tables={**target_tables, **self.tables}, marks=self.marks
        )

    def resumed_in(self, target: str | None) -> Dataset:
        """Return the latest snapshot published in ``target``, or these tables if there is none."""
        destination = Dataset.empty(self.spark, target)
        return (
            Dataset.open(self.spark, destination.folder)
            if destination.edition
            else self.into(destination.folder)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.tables[name].read(self.spark)
        return self._frames[name]

    def fetch(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the table's rows that match ``keys``, reading only those keys' date partitions."""
        return semi_join(
            self.tables[name].on_days_of(keys).read(self.spark), keys, keys.columns
        )

    def for_lookup(self, layout: str) -> DataFrame:
        """Read a sorted copy from ``LAYOUTS``, or its base table if the copy is stale or absent."""
        base_table, _ = LAYOUTS[layout]
        return self[layout if self.is_made_from(layout, base_table) else base_table]

    def is_made_from(self, derived_name: str, name: str) -> bool:
        """Return whether table ``derived_name`` exists and is up to date with table ``name``."""
        fingerprints = (
            self.tables[derived_name].made_from if derived_name in self else None
        )
        return fingerprints is not None and set(fingerprints) == set(
            self.tables[name].stamps(self.spark)
        )

    def as_found(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its raw files instead of the declared one."""
        paths = self.tables[name].paths
        is_raw = paths and all(map(is_plain, paths))
        return self.spark.read.parquet(*paths) if is_raw else self[name]

    def write(self, **changes: Change) -> Dataset:
        """Write changes to the named tables; a plain DataFrame overwrites the table.

        Existing partitioning is preserved. The returned snapshot reads the new files, which are
        not visible to other readers until it is published.
        """
        written = run_concurrently(
            self.spark, lambda item: self._changed(*item), changes.items()
        )
        return self.with_tables(dict(zip(changes, written, strict=True)))

    def with_copies(self, layouts: Iterable[str], anew: bool = False) -> Dataset:
        """Refresh the sorted copies for the given ``LAYOUTS``; ``anew`` forces a global re-sort."""

        def refresh_copy(layout: str) -> TableFiles:
            name, key_columns = LAYOUTS[layout]
            copy_args = (
                self.spark,
                self.tables[name],
                key_columns,
                self.new_path(layout),
            )
            if anew or layout not in self:
                return write_sorted_copy(*copy_args, by_day=not anew)
            return update_sorted_copy(*copy_args, self.tables[layout])

        to_refresh = [
            name
            for name in layouts
            if anew or not self.is_made_from(name, LAYOUTS[name][0])
        ]
        return self.with_tables(
            dict(
                zip(
                    to_refresh,
                    run_concurrently(self.spark, refresh_copy, to_refresh),
                    strict=True,
                )
            )
        )

    def with_tables(self, tables: Mapping[str, TableFiles]) -> Dataset:
        """Return a snapshot with the given tables pointing to files that are already written."""
        return dataclasses.replace(self, tables={**self.tables, **tables})

    def with_columns_of(self, name: str, table: Table) -> Dataset:
        """Define ``table`` as a projection of the wider table ``name``, without rewriting data."""
        wide_table = self.tables[name]
        schema = StructType([wide_table.schema[column] for column in table.columns])
        return self.with_tables(
            {table.name: dataclasses.replace(wide_table, schema=schema)}
        )

    def publish(self, watermarks: Mapping[str, int] | None = None) -> Dataset:
        """Refresh any existing sorted copies and commit this snapshot as the latest version.

        Fails if another job has published in the meantime.
        """
        new_watermarks = {
            name: max(value, self.marks.get(name, value))
            for name, value in (watermarks or {}).items()
        }
        state = self.with_copies(LAYOUTS.keys() & self.tables.keys())
        state = dataclasses.replace(
            state, edition=self.edition + 1, marks={**self.marks, **new_watermarks}
        )
        tables = {
            name: table.to_listing(self.folder) for name, table in state.tables.items()
        }
        manifest = {"marks": state.marks, "tables": tables}
        path = _version_path(state.folder, state.edition)
        files.create_text_atomically(self.spark, path, json.dumps(manifest))
        log.info(
            "published edition %d of %s, marks %s",
            state.edition,
            state.folder,
            new_watermarks,
        )
        return state

    def new_path(self, name: str) -> str:
        """Return a unique output path for the named table."""
        return f"{self.folder}/{name}/{PARTITION_DIR_KEY}={self.edition + 1:06d}-{uuid4().hex[:12]}"

    @scratch_scope()
    def _changed(self, name: str, change: Change) -> TableFiles:
        df = change if isinstance(change, DataFrame) else change.rows
        table = self.tables.get(name, TableFiles(df.schema, []))
        stale_paths = table.paths
        path = self.new_path(name)
        if not isinstance(change, DataFrame):
            # Align the rows with the table schema, promoting each column to the wider type.
            empty_df = dataclasses.replace(table, paths=[]).read(self.spark).limit(0)
            df = empty_df.unionByName(df, allowMissingColumns=True)
            stale_paths = ()
        if isinstance(change, Upsert):
            return _apply_upsert(table, dataclasses.replace(change, rows=df), path)
        written = TableFiles.write(
            repartition_by_day(df, table.partition), path, table.partition
        )
        return table.swapped(stale_paths, written)


Source = str | Dataset


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_row_df = spark.range(1).select(
        lit(None).cast(f"struct<{schema}>").alias("row")
    )
    return null_row_df.select("row.*").limit(0)


def _apply_upsert(table: TableFiles, upsert: Upsert, path: str) -> TableFiles:
    """Rewrite the folders affected by an upsert under ``path`` and return the updated table."""
    partition_column = table.partition or upsert.partition
    key_columns = list(upsert.key)
    changes_df = upsert.rows.withColumn("_removed", lit(upsert.removed))
    changes_df = (
        materialize(changes_df) if table.paths or partition_column else changes_df
    )
    affected_files = table.on_days_of(changes_df)
    merged_df = upper_bound_df = changes_df.filter("NOT _removed").select(
        *table.schema.names
    )
    if affected_files.paths:
        existing_df = affected_files.read(merged_df.sparkSession)
        upper_bound_df = merged_df.unionByName(existing_df)
        merged_df = merged_df.unionByName(
            bloom_anti_join(existing_df, changes_df, key_columns)
        )
    partitioned_df = repartition_by_day(
        merged_df, partition_column, key_columns, sized_like=upper_bound_df
    )
    return table.swapped(
        affected_files.paths, TableFiles.write(partitioned_df, path, partition_column)
    )


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/_editions/{version:012d}.json"


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    name = files.find_last_file_name(spark, f"{folder}/_editions/*.json")
    return int(name.removesuffix(".json")) if name else 0
