"""Table profiling: row counts and column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plantledger.operators.joins import union_all

# 2 ** 14 HyperLogLog (HLL) registers give a standard error below 1%.
_SKETCH_BITS = 14


def build_count_table(
    dfs_by_label: Mapping[str, Mapping[str, DataFrame]],
    label_column: str = "table_name",
) -> DataFrame:
    """Return row counts with one row per outer key and one column per inner key, 0 where missing."""
    columns = list(
        dict.fromkeys(column for dfs in dfs_by_label.values() for column in dfs)
    )
    tagged_dfs = [
        df.selectExpr(f"'{label}' AS {label_column}", f"'{column}' AS _column")
        for label, dfs in dfs_by_label.items()
        for column, df in dfs.items()
    ]
    single_row = tagged_dfs[0].sparkSession.range(0, 1, numPartitions=1)
    all_labels = single_row.select(explode(lit(list(dfs_by_label))).alias(label_column))
    counts = [count_if(col("_column") == column).alias(column) for column in columns]
    return union_all([*tagged_dfs, all_labels]).groupBy(label_column).agg(*counts)


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts for each column, plus its min and max as strings.

    Each table is scanned once and unpivoted into one slot column per data type, so min and max use
    the column's native ordering. Equal values are pre-aggregated before the single large shuffle.
    """
    data_types = sorted(
        {data_type for df in tables.values() for _, data_type in df.dtypes}
    )
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]

    def unpivot(table_name: str) -> DataFrame:
        structs = [
            struct(
                lit(column_index).alias("column_no"),
                *[
                    (
                        col(column)
                        if slot_type == column_type
                        else lit(None).cast(slot_type)
                    ).alias(slot)
                    for slot, slot_type in slots.items()
                ],
            )
            for column_index, (table, column, column_type) in enumerate(columns)
            if table == table_name
        ]
        return tables[table_name].select(inline(array(*structs)))

    def coalesce_as_string(values: list[Column]) -> Column:
        return coalesce(*[value.cast("string") for value in values])

    is_null = coalesce_as_string([col(slot) for slot in slots]).isNull()
    statistics = (
        union_all(map(unpivot, tables))
        .groupBy("column_no", *slots)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            coalesce_as_string([F.min(slot) for slot in slots]).alias("min_value"),
            coalesce_as_string([F.max(slot) for slot in slots]).alias("max_value"),
        )
    )
    spark = statistics.sparkSession
    qualified_name = lit([[table, column] for table, column, _ in columns])[col("id")]
    column_metadata = spark.range(0, len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column_no"),
        qualified_name[0].alias("table_name"),
        qualified_name[1].alias("column_name"),
    )
    return (
        column_metadata.join(statistics, "column_no", "left")
        .fillna(0)
        .drop("column_no")
    )


def compute_approx_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and approximate distinct counts per column, shuffling only small sketches."""

    def build_column_stats(table_name: str, column: str) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            hll_sketch_estimate(_hll_sketch(column)).alias("distinct_estimate"),
        )

    return union_all(
        df.agg(
            array(*[build_column_stats(name, column) for column in df.columns]).alias(
                "columns"
            )
        )
        for name, df in tables.items()
    ).select(inline("columns"))


def build_column_sketches(df: DataFrame, date_column: str | None) -> DataFrame:
    """Return the row count, null count and HLL ``sketch`` for each ``day`` and ``column_name``.

    ``day`` comes from ``date_column``. If that is None, all rows are grouped under a null ``day``.
    """

    def summarize_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            _hll_sketch(column).alias("sketch"),
        )

    by_day = df.groupBy(
        (col(date_column) if date_column else lit(None).cast("date")).alias("day")
    )
    summaries = by_day.agg(array(*map(summarize_column, df.columns)).alias("columns"))
    return summaries.select("day", inline("columns"))


def merge_sketches(sketches: DataFrame, *group_by: str) -> DataFrame:
    """Merge ``build_column_sketches`` output into one row per column and ``group_by`` combination."""
    return sketches.groupBy(*group_by, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        hll_union_agg("sketch").alias("sketch"),
    )


def profile_from_sketches(
    sketches: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return a table's ``compute_approx_profile`` result using only ``build_column_sketches`` output."""
    single_row = sketches.sparkSession.range(0, 1, numPartitions=1)
    all_columns = single_row.select(explode(lit(list(columns))).alias("column_name"))
    return merge_sketches(union_all([sketches, all_columns])).select(
        lit(table_name).alias("table_name"),
        "column_name",
        zeroifnull("row_count").alias("row_count"),
        zeroifnull("null_count").alias("null_count"),
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first: HLL sketches ignore empty strings and do not support dates or decimals.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)
