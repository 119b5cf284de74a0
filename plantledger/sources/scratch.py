"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate
size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plantledger.session import is_local, run_concurrently
from plantledger.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which a cluster has to name.

    A session that runs in one process may leave it unset, and then uses the system's folder for
    temporary files. Its settings stay as they are, and nothing is left there when it ends.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is accessible to all executors for the lifetime of the application."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(write_scratch(rows))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def write_scratch(rows: DataFrame) -> str:
    """Write the rows to a new scratch table and return its path."""
    folder = create_temporary_folder(rows.sparkSession)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block or decorated job on exit.

    Use this for work that publishes its results or saves them with the yielded function, which
    materializes a DataFrame outside the scope. Scratch tables created outside any scope are kept
    until the application ends, because a returned DataFrame may still read them.
    """
    scoped_folders: list[TemporaryFolder] = []
    outer_context = copy_context()
    token = _scope.set(scoped_folders)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
