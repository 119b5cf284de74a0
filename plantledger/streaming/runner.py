"""Read change feeds as streams and commit each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from plantledger.operators.joins import union_all, anti_join
from plantledger.operators.key_filters import deduplicate_new_rows
from plantledger.schema import SCHEMAS
from plantledger.session import run_concurrently, create_streaming_session
from plantledger.sources import files, journal
from plantledger.sources.dataset import Dataset
from plantledger.sources.scratch import materialize, scratch_scope, write_scratch
from plantledger.sources.table_files import TableFiles

DEFAULT_BATCHES = 3

# Caps the micro-batch size regardless of the backlog.
MAX_FILES_PER_BATCH = 4096

BatchHandler = Callable[[Dataset, DataFrame], Dataset]

_CHANGE_KEY = ["feed", "seq"]
_SEEN_CHANGES_SCHEMA = (
    "feed string, seq bigint, changed_at timestamp_ntz, changed_on date"
)


class FeedStream:
    """A streaming job that reads the feeds of ``data`` and stores ``state`` in a target folder."""

    def __init__(
        self, name: str, data: Dataset, target: str | None, batches: int
    ) -> None:
        self.data = data
        self.state = data.resumed_in(target)
        self._session = create_streaming_session(data.spark)
        self._batches = batches
        # The checkpoint and the tables must stay in sync. Marker keys include the folder path so
        # copies of the state do not inherit them, and every fresh start gets its own checkpoint.
        stream_dir = f"{self.state.folder}/_streams/{name}"
        self._start_mark = f"first_edition/{stream_dir}"
        self._mark = f"last_batch/{stream_dir}"
        start_version = self.state.marks.get(self._start_mark, self.state.edition)
        self._checkpoint = f"{stream_dir}/{start_version}"
        self._deliveries = f"{self.state.folder}/_deliveries/{name}/{start_version}"
        self._seen = f"seen/{name}"
        self._stamps: dict[str, tuple[int, int]] = {}

    def start_with(self, **tables: DataFrame) -> None:
        """Initialize the job's tables from the given DataFrames, on the first run only."""
        if self._mark not in self.state.marks:
            self.state = self.state.write(**tables)

    def start_empty(self, **schemas: str) -> None:
        """Create empty tables from the given DDL schemas, on the first run only."""
        if self._mark not in self.state.marks:
            empty_tables = {
                name: TableFiles(StructType.fromDDL(ddl), [])
                for name, ddl in schemas.items()
            }
            self.state = self.state.with_tables(empty_tables)

    def read(self, feed: str) -> DataFrame:
        """Read a feed as a file stream with its declared schema."""
        spark, schema = self._session, SCHEMAS[feed]
        (path,) = self.data.tables[feed].paths
        if files.is_file(spark, path):
            path = self._deliver(feed)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = min(
            max(math.ceil(num_files / self._batches), 1), MAX_FILES_PER_BATCH
        )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def run_on_new_changes(
        self, feeds: list[str], handler: BatchHandler, poll_seconds: int | None
    ) -> Dataset:
        """Call ``run`` on the deduplicated union of the feeds, tagged with a ``feed`` column.

        Duplicates can arrive arbitrarily late, so every processed seq is retained. They are stored
        in a table partitioned by change date, and each batch reads and writes only its own days.
        """
        self.start_empty(**{self._seen: _SEEN_CHANGES_SCHEMA})
        tagged_changes = union_all(
            self.read(feed).withColumn("feed", lit(feed)) for feed in feeds
        )
        return self.run(
            tagged_changes, partial(self._on_new_changes, handler), poll_seconds
        )

    def run(
        self, stream_df: DataFrame, handler: BatchHandler, poll_seconds: int | None
    ) -> Dataset:
        """Apply ``handler`` to each micro-batch and return the final state.

        The batch ID is committed together with the tables, so a batch that Spark replays after a
        restart is detected and skipped.
        """
        if self._mark not in self.state.marks:
            self.state = self.state.publish(
                {self._start_mark: self.state.edition, self._mark: -1}
            )
        spark = self.state.spark
        folder = self.state.folder

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Stage the batch and read it back through the job's own session, so it is computed
                # once and its joins use adaptive query execution, which stateful streams disable.
                staged_batch = spark.read.schema(batch.schema).parquet(
                    write_scratch(batch)
                )
                state = Dataset.open(spark, folder)
                if batch_id > state.marks[self._mark]:
                    handler(state, staged_batch).publish({self._mark: batch_id})

        polling_trigger = {"processingTime": f"{poll_seconds} seconds"}
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .trigger(**(polling_trigger if poll_seconds else {"availableNow": True}))
            .foreachBatch(commit_batch)
            .start()
        )
        try:
            while poll_seconds and not query.awaitTermination(poll_seconds):
                for feed in self._stamps:
                    self._deliver(feed)
            query.awaitTermination()
        finally:
            query.stop()
        return Dataset.open(spark, folder)

    def _on_new_changes(
        self, handler: BatchHandler, state: Dataset, batch: DataFrame
    ) -> Dataset:
        seen_changes = (
            state.tables[self._seen]
            .on_days_of(journal.with_change_date(batch))
            .read(state.spark)
        )
        new_changes = materialize(
            deduplicate_new_rows(batch, _CHANGE_KEY, seen_changes)
        )
        seen_upsert = {
            self._seen: journal.build_log_upsert(
                new_changes.select(*_CHANGE_KEY, "changed_at"), _CHANGE_KEY
            )
        }
        writes = [
            partial(handler, state, new_changes),
            partial(state.write, **seen_upsert),
        ]
        updated_state, seen_state = run_concurrently(
            state.spark, lambda write: write(), writes
        )
        return updated_state.with_tables({self._seen: seen_state.tables[self._seen]})

    def _deliver(self, feed: str) -> str:
        """Append a single-file feed's new rows to its staging folder and return the folder path."""
        spark, (path,) = self.data.spark, self.data.tables[feed].paths
        staging_dir = f"{self._deliveries}/{feed}"
        stamp = files.stamp(spark, path)
        if self._stamps.get(feed) != stamp:
            self._stamps[feed] = stamp
            files.make_folder(spark, staging_dir)
            new_rows, staged_rows = (
                spark.read.schema(SCHEMAS[feed]).parquet(p) for p in (path, staging_dir)
            )
            if staged_rows.inputFiles():
                new_rows = anti_join(
                    new_rows, staged_rows.select("seq").distinct(), ["seq"]
                )
            if rows_per_file := math.ceil(new_rows.count() / self._batches):
                new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_dir, mode="append"
                )
        return staging_dir


def select_feed_changes(batch: DataFrame, feed: str) -> DataFrame:
    """Select one feed's changes from a batch produced by ``FeedStream.run_on_new_changes``."""
    return batch.filter(col("feed") == feed).select(*SCHEMAS[feed].names)
