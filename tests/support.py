"""Helpers for building small datasets and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from plantledger.schema import SCHEMAS
from plantledger.sources.dataset import Dataset

NOON = datetime(2017, 8, 10, 12)


def day(number: int) -> date:
    """Return the given day of August 2017."""
    return date(2017, 8, number)


def make_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts of non-null columns. Decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )
        for row in rows
    ]
    for record in records:
        record.update(
            {c: Decimal(record[c]) for c in decimal_cols if record.get(c) is not None}
        )
    return pa.Table.from_pylist(records, schema)


def write_dataset(dataset_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])),
            dataset_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(dataset_dir)


def make_change_row(
    seq: int,
    op: str,
    old: Sequence = (),
    new: Sequence = (),
    timestamp: datetime = NOON,
) -> tuple:
    """Build a row for the production or roster change feed."""
    nulls = [None] * len(old or new)
    return (seq, timestamp, op, *(old or nulls), *(new or nulls))


def price(seq: int, ingredient: str, new_price: str | None) -> tuple:
    """Build a row for the price change feed."""
    return (seq, NOON, ingredient, new_price)


def make_write_requests(*batches: Sequence[tuple[str, str, Mapping]]) -> list[dict]:
    """Build write requests with sequential IDs from batches of (op, table, fields)."""
    requests = [
        (batch_id, *request)
        for batch_id, batch in enumerate(batches, 1)
        for request in batch
    ]
    return [
        {
            "request_id": request_id,
            "batch_id": batch_id,
            "op": op,
            "target_table": table,
            **fields,
        }
        for request_id, (batch_id, op, table, fields) in enumerate(requests, 1)
    ]


@contextmanager
def stop_at_publication(number: int, after: bool = False) -> Iterator[None]:
    """Raise InterruptedError just before, or just after, the nth call to `Dataset.publish`."""
    original_publish = Dataset.publish
    call_counter = itertools.count(1)

    def publish_or_interrupt(dataset: Dataset, marks: Mapping | None = None) -> Dataset:
        if next(call_counter) != number:
            return original_publish(dataset, marks)
        if after:
            original_publish(dataset, marks)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(Dataset, "publish", publish_or_interrupt):
        yield


def get_partition_dirs(
    dataset: Dataset, table_names: Iterable[str], *dates: date
) -> set[str]:
    """Return the partition directories of the given tables for the given dates."""
    suffixes = tuple(f"={partition_date}" for partition_date in dates)
    return {
        path
        for name in table_names
        for path in dataset.tables[name].paths
        if path.endswith(suffixes)
    }


@contextmanager
def spoilt(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in the given directories so that any read fails."""
    files = [
        file
        for folder in folders
        for file in Path(urlparse(folder).path).glob("*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def run_duckdb_query(dataset_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a plain Parquet dataset and return all rows."""
    with create_duckdb_connection(dataset_dir) as connection:
        return connection.sql(query).fetchall()


def create_duckdb_connection(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table of a plain Parquet dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, dataset_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with create_duckdb_connection(dataset_dir) as connection:
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
