"""Tables represented as lists of immutable Parquet folders.

A table partitioned by a date column uses Hive-style partitioning with one folder per day, e.g.
``production/part=<unique id>/shift_date=2017-08-01``. Spark discovers the column from the folder
names, so filters and joins on it benefit from partition pruning. An update replaces the folders
of the affected days; an unpartitioned table is treated as a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from plantledger.operators.joins import union_all
from plantledger.sources import files

# Directory level that identifies each write. Spark also treats it as a partition column.
PARTITION_DIR_KEY = "part"

# Wildcard partition value for a folder that may contain rows from any day.
ANY_DAY = "*"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate maximum number of rows per file in a partitioned write.
FILE_ROWS_SETTING = "spark.plantledger.fileRows"
DEFAULT_FILE_ROWS = 8_000_000

# Target number of rows to sort per task when a task handles several whole days.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and paths, along with its ``partition`` column or number of ``buckets``.

    For a derived table, ``made_from`` holds the version stamps of the source table's folders.
    """

    schema: StructType
    paths: Sequence[str]
    partition: str | None = None
    buckets: int | None = None
    made_from: Sequence[str] | None = None

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, partition: str | None = None, **options: str
    ) -> TableFiles:
        """Write rows to a new folder. Apply ``repartition_by_day`` before a partitioned write."""
        rows.write.options(**options).parquet(path, partitionBy=partition)
        return cls.found_in(rows.sparkSession, path, rows.schema, partition)

    @classmethod
    def found_in(
        cls, spark: SparkSession, path: str, schema: StructType, partition: str | None
    ) -> TableFiles:
        """Return the table stored at ``path`` by a single write."""
        return cls(
            schema,
            files.list_partition_folders(spark, path) if partition else [path],
            partition,
        )

    @classmethod
    def from_listing(cls, listing: Mapping[str, Any], folder: str) -> TableFiles:
        """Deserialize a manifest entry produced by ``to_listing``."""
        paths = [
            folder + path[1:] if path.startswith("./") else path
            for path in listing["paths"]
        ]
        return cls(
            **{
                **listing,
                "schema": StructType.fromJson(listing["schema"]),
                "paths": paths,
            }
        )

    def to_listing(self, folder: str) -> dict[str, Any]:
        """Serialize to a manifest entry. Paths under ``folder`` are relative so it can be moved."""
        paths = [path.replace(f"{folder}/", "./", 1) for path in self.paths]
        return {**vars(self), "schema": self.schema.jsonValue(), "paths": paths}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        if not (self.partition and self.paths):
            return spark.read.schema(self.schema).parquet(*self.paths)
        schema = StructType(
            [*self.schema, StructField(PARTITION_DIR_KEY, StringType())]
        )
        return union_all(
            spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in groupby(
                sorted(self.paths), lambda path: path.rsplit("/", 2)[0]
            )
        ).select(*self.schema.names)

    def on_days(self, days: Collection[str]) -> TableFiles:
        """Prune the table to the folders that may contain rows for the given days."""
        if not self.partition or ANY_DAY in days:
            return self
        return replace(self, paths=[path for path in self.paths if _day(path) in days])

    def on_days_of(self, rows: DataFrame) -> TableFiles:
        """Prune the table to the days in ``rows``. Only the distinct days are collected."""
        if not (self.partition and self.paths):
            return self
        days = rows.select(col(self.partition).cast("string")).distinct().collect()
        return self.on_days({day for (day,) in days})

    def days(self) -> set[str]:
        """Return the table's partition values."""
        return set(map(_day, self.paths))

    def swapped(self, old: Collection[str], new: TableFiles) -> TableFiles:
        """Return the table with the ``old`` paths replaced by those of ``new``, in its schema."""
        return replace(new, paths=sorted({*self.paths, *new.paths}.difference(old)))

    def stamps(self, spark: SparkSession) -> list[str]:
        """Return a version stamp for each folder, which changes whenever its data does."""
        return [_folder_version_stamp(spark, path) for path in self.paths]

    def since(
        self, spark: SparkSession, seen: Collection[str], doubted: Collection[str] = ()
    ) -> TableDiff:
        """Diff the table against the ``seen`` stamps, treating ``doubted`` days as stale."""
        stamps, seen = self.stamps(spark), set(seen)
        stale_days = {*doubted, *map(_day, seen.difference(stamps))}
        if stale_days and not self.partition:
            stale_days = {ANY_DAY}
        to_read = {
            path
            for path, stamp in zip(self.paths, stamps, strict=True)
            if stamp not in seen
        }
        to_read.update(self.on_days(stale_days).paths if stale_days else ())
        return TableDiff(stale_days, replace(self, paths=sorted(to_read)), stamps)

    def is_written_in(self, folder: str) -> bool:
        """Return whether a job wrote any of the table's files under ``folder``, or it has none."""
        is_job_output = (
            path.startswith(f"{folder}/") and not is_plain(path) for path in self.paths
        )
        return any(is_job_output) or not self.paths


class TableDiff(NamedTuple):
    """The changes needed to incrementally refresh data derived from a table.

    Data derived from the ``outdated`` days is invalid, and the ``fresh`` folders still need to be
    read. ``stamps`` identifies the source folder versions that the refreshed result reflects.
    """

    outdated: set[str]
    fresh: TableFiles
    stamps: list[str]

    def spares(self, day: str) -> Column:
        """Return a predicate for derived rows that are still valid, based on the ``day`` column."""
        return ~is_on_days(day, self.outdated)

    def days(self) -> set[str]:
        """Return the days with inserted, updated or deleted rows."""
        return self.outdated | self.fresh.days()


def is_on_days(column: str, days: Collection[str]) -> Column:
    """Return a predicate that matches a date column against the given partition values."""
    if ANY_DAY in days or not days:
        return lit(bool(days))
    return coalesce(col(column).cast("string"), lit(_NULL_PARTITION)).isin(*days)


def repartition_by_day(
    rows: DataFrame,
    partition: str | None,
    key: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Repartition rows for a partitioned write, sorting by ``key`` within each day.

    Rows are counted per day first, so task and file counts scale with the data volume rather than
    the cluster size. If every day fits in a file, each gets one. Otherwise, all rows are range
    partitioned by day and key. If ``rows`` is expensive to compute, pass a cheaper DataFrame with
    similar daily row counts as ``sized_like``.
    """
    if not partition:
        return rows
    spark = rows.sparkSession
    sort_cols = list(dict.fromkeys([partition, *key, *rows.columns]))
    rows_per_file = int(spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
    daily_counts = (
        (rows if sized_like is None else sized_like).groupBy(partition).count()
    )
    row_counts = [count for (count,) in daily_counts.select("count").collect()] or [1]
    # Opening a file has overhead too, so spread many small partitions across the cores.
    min_tasks = min(len(row_counts), spark.sparkContext.defaultParallelism)
    num_tasks = max(math.ceil(sum(row_counts) / rows_per_file), min_tasks)
    if max(row_counts) <= rows_per_file:
        num_tasks = max(
            num_tasks, min(math.ceil(sum(row_counts) / TASK_ROWS), len(row_counts))
        )
        return rows.repartition(num_tasks, partition).sortWithinPartitions(*sort_cols)
    return rows.repartitionByRange(num_tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def is_plain(path: str) -> bool:
    """Return whether the path is a raw input table, which its owner may overwrite at any time."""
    return path.endswith(".parquet")


def _folder_version_stamp(spark: SparkSession, path: str) -> str:
    if is_plain(path):
        return f"{files.stamp(spark, path)} {path}"
    return path[path.index(f"/{PARTITION_DIR_KEY}=") :]


def _day(path: str) -> str:
    column, _, value = path.rpartition("/")[2].partition("=")
    return value if value and column != PARTITION_DIR_KEY else ANY_DAY
