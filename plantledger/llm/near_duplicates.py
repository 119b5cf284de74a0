"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from plantledger.llm.arrays import chunks
from plantledger.llm.linking import SimilarityLinker
from plantledger.llm.minhash import MultiIndex
from plantledger.llm.similar_texts import cluster_similar_texts
from plantledger.llm.tables import (
    join_lookup,
    select_keyed_bytes,
    map_batches,
    join_document_results,
)
from plantledger.sources.scratch import materialize, scratch_scope

HAMMING_LINKER = SimilarityLinker(MultiIndex())

# DuckDB reference implementation of ``cluster_near_duplicates`` with its default arguments. Not
# designed to scale.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes sa ON sa.doc_id = a.doc_id JOIN sizes sb ON sb.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, sa.n, sb.n
    HAVING 100 * count(*) >= 75 * (sa.n + sb.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_SKETCHES_SCHEMA = (
    "document struct<high long, low long>, doc_id long, end int, "
    "n_shingles long, content binary, signature binary"
)


def cluster_near_duplicates(
    docs: DataFrame, linker: SimilarityLinker = HAMMING_LINKER
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are linked if their signatures are within the index's radius and their full shingle sets
    meet the similarity threshold. ``component_id`` is the smallest id in the connected component,
    and that document is marked ``kept``. Null or blank texts have no shingles and are never linked.
    Duplicate rows get the same result. ``component_id`` is null only if every id in the component
    is null. Hashing a text needs about 30 times its size in memory.
    """
    with scratch_scope() as materialize_result:
        return materialize_result(_assign_clusters(docs, linker).drop("document"))


def drop_near_duplicates(
    docs: DataFrame, linker: SimilarityLinker = HAMMING_LINKER
) -> DataFrame:
    """Return the original rows that ``cluster_near_duplicates`` keeps, minus exact duplicates."""
    with scratch_scope() as materialize_result:
        counts_df = _assign_clusters(docs, linker).groupBy("document", "kept").count()
        duplicates_df = materialize_result(
            counts_df.filter("NOT kept OR count > 1").drop("count")
        )
    result_df = join_document_results(docs, duplicates_df, "left_anti").select("row")
    if not duplicates_df.filter("kept").isEmpty():
        exact_duplicates_df = join_document_results(
            docs, duplicates_df.filter("kept"), "left_semi"
        )
        result_df = result_df.union(
            exact_duplicates_df.dropDuplicates(["document"]).select("row")
        )
    return result_df.select("row.*")


def _assign_clusters(docs: DataFrame, linker: SimilarityLinker) -> DataFrame:
    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = linker.shingle_sets(chunk["text"])
            passthrough = {name: chunk[name] for name in ("document", "doc_id", "end")}
            sketches = shingles.sketches(linker.index.size)
            yield pa.record_batch(
                {**passthrough, "n_shingles": np.diff(shingles.offsets), **sketches}
            )

    texts_df = select_keyed_bytes(docs)
    sketches_df = map_batches(
        texts_df.withColumn("end", octet_length("text")),
        compute_sketches,
        _SKETCHES_SCHEMA,
    )
    items_df = materialize(
        sketches_df.withColumn("item", monotonically_increasing_id())
    )
    full_spans_df = items_df.filter("n_shingles > 0").withColumn("start", lit(0))
    clusters_df = cluster_similar_texts(full_spans_df, texts_df, linker)

    labelled_df = join_lookup(items_df, clusters_df, ["item"])
    linked_df = labelled_df.filter("label IS NOT NULL")
    min_ids_df = materialize(
        linked_df.groupBy("label").agg(F.min("doc_id").alias("first"))
    )
    component_id = coalesce("first", "doc_id")
    return join_lookup(labelled_df, min_ids_df, ["label"]).select(
        "document",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
