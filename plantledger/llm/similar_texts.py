"""Cluster similar texts as the connected components of a verified MinHash self-join.

No step enumerates a bucket's pairs, and a text is shuffled once per group, not once per candidate:

1. Exact duplicates are excluded, and assigned to their representative's cluster at the end.
2. Index buckets are merged into *candidate groups*, so that each bucket lies entirely in one group.
3. A task takes a group's texts, verifies candidate pairs on their full shingle sets, and returns
   only the edges that merge separate components.
4. A group that is too large for one task is first split into random *tiles*, which connects a large
   set of near-duplicates in linear time. An exact pass then finds any missed edges: texts are
   regrouped by their rarest shingles, which separates those that only share boilerplate, and every
   text outside a group's largest cluster is compared with the whole group.

The last step is quadratic only for an oversized group whose texts have almost no rare shingles, yet
stay below the similarity threshold with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from plantledger.llm.linking import SimilarityLinker
from plantledger.llm.tables import join_lookup, map_batches, filter_duplicate_keys
from plantledger.operators.graphs import label_connected_components
from plantledger.operators.joins import lookup
from plantledger.sources.scratch import materialize

# Graphs with up to this many edges are labelled in memory by one task; larger ones are distributed.
MAX_TASK_LINKS = 1_000_000

# Target index keys per task. Nearly all are distinct, so each takes its own hash table entry.
TASK_KEYS = 500_000

_MIN_STRIP_TEXTS, _MAX_STRIP_TEXTS = 4, 512


def cluster_similar_texts(
    items: DataFrame, sources: DataFrame, linker: SimilarityLinker
) -> DataFrame:
    """Return a materialized table of ``item`` and ``label`` for items that are linked to another.

    ``items`` is a materialized table with a unique ``item``, its ``content`` and ``signature``, and
    its location: the byte range from ``start`` to ``end`` in the ``text`` of a ``document`` in
    ``sources``. Each cluster is labelled with one of its items.
    """
    contents = items.selectExpr("content AS key", "item AS member")
    duplicates = materialize(
        filter_duplicate_keys(contents).select(col("member").alias("item"), "head")
    )
    distinct_items = join_lookup(
        items, duplicates.where("item != head"), ["item"], "left_anti"
    )
    groups = _build_candidate_groups(
        _build_index_keys(distinct_items, items.count(), linker)
    )
    texts = materialize(_attach_texts(groups, items, sources))
    tile_count = ceil(F.sum(_strip_fraction(linker)) / 2).alias("tiles")
    skewed_groups = materialize(
        texts.groupBy("group").agg(tile_count).where("tiles > 1")
    )

    edges = _links(_assign_random_tiles(texts, skewed_groups), linker)
    labels = _connected_components(edges)
    if not skewed_groups.isEmpty():
        skewed_texts = (
            join_lookup(texts, skewed_groups, ["group"], "left_semi")
            .select("item", "text")
            .distinct()
        )
        skewed_texts = materialize(_attach_labels(skewed_texts, labels))
        regrouped = materialize(
            join_lookup(
                _build_candidate_groups(_prefixes(skewed_texts, linker)),
                skewed_texts,
                ["item"],
            )
        )
        labels = _connected_components(
            edges.union(_links(_assign_unresolved_tiles(regrouped, linker), linker))
        )

    duplicate_labels = _attach_labels(duplicates.toDF("copy", "item"), labels).select(
        "copy", "label"
    )
    return materialize(labels.union(duplicate_labels).distinct())


def _build_index_keys(
    items: DataFrame, max_items: int, linker: SimilarityLinker
) -> DataFrame:
    """Return ``key`` and ``member`` rows, with partitions sized by the number of keys.

    During aggregation, a signature's keys take tens of times more memory than the signature, so
    partitions sized by their input would fill the heap and spill.
    """
    index = linker.index
    num_partitions = max_items * index.key_count // TASK_KEYS + 1
    signatures = items.selectExpr("item AS member", "signature").repartition(
        num_partitions, "member"
    )
    key_indices = explode(sequence(lit(0), lit(index.key_count - 1)))
    key = index.key(col("signature"), col("number")).alias("key")
    return signatures.withColumn("number", key_indices).select(key, "member")


def _build_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return ``group`` and ``item`` rows such that all members of a duplicate key share a group.

    Each member maps to the key's smallest member, ``head``, which in turn maps to the smallest
    member it shares any key with.
    """
    memberships = materialize(
        filter_duplicate_keys(keys).select("head", "member").distinct()
    )
    head_groups = memberships.groupBy("member").agg(F.min("head")).toDF("head", "group")
    grouped = lookup(memberships, head_groups, ["head"], "inner")
    return grouped.select("group", col("member").alias("item")).distinct()


def _attach_texts(groups: DataFrame, items: DataFrame, sources: DataFrame) -> DataFrame:
    locations = lookup(
        groups, items.select("item", "document", "start", "end"), ["item"], "inner"
    )
    parts = collect_list(struct("group", "item", "start", "end")).alias("parts")
    parts_by_document = materialize(locations.groupBy("document").agg(parts))

    def extract_text(part: Column) -> Column:
        start = (part.start + 1).cast("int")
        length = (part.end - part.start).cast("int")
        return part.withField("text", substring("text", start, length)).dropFields(
            "start", "end"
        )

    joined = join_lookup(
        sources.select("document", "text"), parts_by_document, ["document"], "inner"
    )
    return joined.select(inline(transform("parts", extract_text))).distinct()


def _prefixes(texts: DataFrame, linker: SimilarityLinker) -> DataFrame:
    """Return each text's rarest shingles as prefix filter keys; any two similar texts share one.

    With shingles sorted by frequency, two texts can only overlap from their rarest common shingle
    onwards. This gives an upper bound, ``reach``, on the size of a match at that shingle (Xiao,
    Wang, Lin and Yu, "PPJoin", 2008). The smaller text of a similar pair has ``reach >= size``, so
    shingles where no text satisfies this are pruned. That excludes boilerplate shared by pages that
    each have enough unique content.
    """
    shingles = map_batches(
        texts.select("item", "text"), linker.list_shingles, "key long, member long"
    )
    by_frequency = sort_array(collect_list(struct("count", "key")))
    max_unmatched = floor(count("*") * (100 - linker.percent) / 100).cast("int")
    max_match_size = (
        f"(size - pos) * {100 + linker.percent} DIV {linker.percent} - size AS reach"
    )
    prefixes = materialize(
        lookup(shingles, shingles.groupBy("key").count(), ["key"], "inner")
        .groupBy("member")
        .agg(
            F.slice(by_frequency, 1, max_unmatched + 1).alias("prefix"),
            count("*").alias("size"),
        )
        .select("member", "size", posexplode("prefix"))
        .where("col.count > 1")
        .selectExpr("col.key", "member", "size", max_match_size)
    )
    smaller_by_key = prefixes.where("reach >= size").groupBy("key")
    bounds = smaller_by_key.agg(
        F.min("size").alias("least"), F.max("reach").alias("most")
    )
    candidates = lookup(prefixes, bounds, ["key"], "inner").where(
        "size <= most AND reach >= least"
    )
    return materialize(candidates.select("key", "member"))


def _assign_random_tiles(texts: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Assign one tile per small group, and hash skewed groups into tiles twice so they overlap."""
    salts = when(col("tiles").isNull(), lit([0])).otherwise(lit([0, 1]))
    tile = xxhash64("group", "deal", pmod(xxhash64("item", "deal"), "tiles"))
    salted = join_lookup(texts, skewed_groups, ["group"]).withColumn(
        "deal", explode(salts)
    )
    return salted.withColumns({"tile": tile, "label": col("item")})


def _assign_unresolved_tiles(texts: DataFrame, linker: SimilarityLinker) -> DataFrame:
    """Assign tiles that cover every pair in a group, except pairs within its largest cluster.

    Texts are hashed into strips, and each tile is a pair of strips. The first ``loose`` strips hold
    texts outside the largest cluster, ``core``, and the next ``bound`` strips hold that cluster.
    """
    cluster_size = col("share")
    strip = col("strip")
    non_core_strips = col("loose")
    layouts = (
        texts.groupBy("group", "label")
        .agg(F.sum(_strip_fraction(linker)).alias("share"))
        .groupBy("group")
        .agg(
            max_by("label", struct(cluster_size, "label")).alias("core"),
            ceil(F.sum(cluster_size) - F.max(cluster_size)).alias("loose"),
            ceil(F.max(cluster_size)).alias("bound"),
        )
        .where(non_core_strips > 0)
    )
    item_hash = xxhash64("item")
    last_strip = non_core_strips + col("bound") - 1
    core_strip = when(
        col("label") == col("core"), non_core_strips + pmod(item_hash, "bound")
    )
    paired_strips = sequence(
        lit(0), when(strip < non_core_strips, last_strip).otherwise(non_core_strips - 1)
    )
    tile = xxhash64("group", least(strip, "partner"), greatest(strip, "partner"))
    return (
        join_lookup(texts, materialize(layouts), ["group"], "inner")
        .withColumn("strip", core_strip.otherwise(pmod(item_hash, non_core_strips)))
        .withColumn("partner", explode(array_remove(paired_strips, strip)))
        .withColumn("tile", tile)
    )


def _strip_fraction(linker: SimilarityLinker) -> Column:
    fraction = octet_length("text") / linker.strip_bytes
    return least(
        greatest(fraction, lit(1 / _MAX_STRIP_TEXTS)), lit(1 / _MIN_STRIP_TEXTS)
    )


def _links(tiled: DataFrame, linker: SimilarityLinker) -> DataFrame:
    by_tile = (
        tiled.select("tile", "label", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return materialize(map_batches(by_tile, linker.link_tiles, "a long, b long"))


def _attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return join_lookup(rows, labels, ["item"]).withColumn(
        "label", coalesce("label", "item")
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    if edges.count() > MAX_TASK_LINKS:
        return materialize(label_connected_components(edges).toDF("item", "label"))
    return materialize(
        map_batches(edges.coalesce(1), _union_find, "item long, label long")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each edge's larger root to its smaller root and compress paths until convergence."""
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches]
    codes, items = pd.factorize(np.concatenate([np.empty(0, np.int64), *endpoints]))
    roots = np.arange(len(items))
    while ((a := roots[codes[::2]]) != (b := roots[codes[1::2]])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"item": items, "label": items[roots]})
