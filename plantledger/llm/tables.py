"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from plantledger.llm.sieve import BloomFilter
from plantledger.operators.joins import lookup, union_all
from plantledger.sources.scratch import materialize

BROADCAST_BYTES_CONF = "spark.plantledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20
_HASH_TABLE_BYTES_PER_ROW = 32

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns for use as a join key."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def document_key() -> Column:
    """Return the ``document`` key: a hash of id and text, as ``doc_id`` may be null or duplicated."""
    return digest(col("doc_id").cast("long"), text_or_empty()).alias("document")


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key, ``doc_id`` and ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key(), col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to text.

    Spark's default lets a batch of documents grow to 64 MB, and a task holds several copies of it
    off-heap. A smaller limit is set on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has one row per join key.

    The lookup table is broadcast if its estimated memory size is within ``BROADCAST_BYTES_CONF``.
    Otherwise a Bloom filter of its keys is broadcast, if one fits, and only the rows that pass it
    are shuffled, using a join that splits hot keys. Every strategy returns the same result.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = (
        _estimate_memory_bytes(struct("*"), lookup_df.schema)
        + _HASH_TABLE_BYTES_PER_ROW
    )
    total_bytes, row_count = lookup_df.agg(
        zeroifnull(F.sum(row_bytes)), count("*")
    ).first()
    if total_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(on), how)
    bloom_filter = BloomFilter.of(lookup_df.select(*on), row_count, max_bytes)
    if bloom_filter is None:
        return lookup(df, lookup_df, on, how)
    candidates, unmatched = bloom_filter.split(df)
    joined = lookup(candidates, lookup_df, on, how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each row into a ``row`` struct and join it to materialized ``results`` on ``document``."""
    packed = docs.select(struct("*").alias("row"), document_key())
    return join_lookup(packed, results, ["document"], how)


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the (``key``, ``member``) rows whose key occurs more than once.

    Adds the key's row count as ``size`` and its smallest member as ``head``. Keys are aggregated
    before the shuffle, so hot keys do not cause skew. Most duplicate keys have just two rows, which
    are recovered from the min and max member; only the rest need a second pass over the input.
    """
    member_bounds = F.min("member").alias("head"), F.max("member").alias("last")
    keys = materialize(
        df.groupBy("key")
        .agg(*member_bounds, count("*").alias("size"))
        .filter("size > 1")
    )
    pairs = keys.filter("size = 2").withColumn("member", explode(array("head", "last")))
    larger_groups = join_lookup(
        df, keys.filter("size > 2").drop("last"), ["key"], "inner"
    )
    return larger_groups.unionByName(pairs.drop("last"))


def sample_distinct(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample about ``size`` distinct rows by hash, or all if there are fewer."""
    stride = max(-(-df.count() // size), 1)
    return df.filter(xxhash64(*df.columns) % stride == 0).distinct()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to the executors, together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    """Unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, wrapped: object) -> None:
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    header_bytes = lit(16).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_memory_bytes(value[f.name], f.dataType) for f in data_type),
            header_bytes,
        )
    if isinstance(data_type, ArrayType):
        return zeroifnull(
            aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _estimate_memory_bytes(x, data_type.elementType),
            )
        )
    if isinstance(data_type, StringType | BinaryType):
        return header_bytes + zeroifnull(octet_length(value))
    return lit(8)
