"""Iterative graph algorithms. Each iteration is materialized, so executor loss reruns only that one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    min_by,
    unix_date,
)

from plantledger.functions.draws import random_bits
from plantledger.operators.joins import lookup, semi_join, tiled_join
from plantledger.schema import SHIFT_KEY
from plantledger.sources.scratch import materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its component ``label`` for each node with an edge (``a``, ``b``) to another.

    The label is the ID of one node in the component. Each iteration contracts every node into the
    minimum of itself and its neighbours under a random ordering. The graph shrinks by a constant
    fraction regardless of topology, so even a long chain needs O(log n) iterations (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Each ordering is used for two
    iterations, which collapses a hub of any degree. The first is the natural order of the node IDs.
    """
    label_mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        endpoints = explode(array("a", "b"))
        seed = len(label_mappings) // 2
        representative = min_by(
            "near", random_bits(seed, "merge", "near") if seed else "near"
        )
        neighbours = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("near")
        )
        label_mappings.append(
            materialize(neighbours.groupBy("node").agg(representative.alias("label")))
        )
        edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
                )
            )
        )
    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``origin``, ``end`` and the minimum ``depth`` for all reachable pairs in a directed graph.

    Uses path doubling: any new shortest path of up to twice the current maximum depth has a prefix
    of exactly that depth. Terminates on cyclic graphs too, since cycles add no new shortest paths.
    """
    paths = materialize(edges.select("origin", "end", lit(1).alias("depth")))
    max_depth = 1
    while not (frontier := paths.filter(col("depth") == max_depth)).isEmpty():
        extended_paths = tiled_join(
            frontier.select("origin", col("end").alias("via")),
            paths.withColumnRenamed("origin", "via"),
            ["via"],
        ).select("origin", "end", col("depth") + max_depth)
        shortest = (
            paths.union(extended_paths)
            .groupBy("origin", "end")
            .agg(F.min("depth").alias("depth"))
        )
        paths = materialize(shortest)
        max_depth = max_depth * 2
    return paths


def find_first_exposures(roster: DataFrame, source_shifts: DataFrame) -> DataFrame:
    """Return each exposed ``employee`` and their first exposure date, ``exposed_on``.

    An employee is exposed by working a source shift or sharing a shift with an exposed worker.
    Each iteration propagates only from employees whose exposure date just moved earlier, and only
    over the newly covered dates, so no roster row is expanded twice. Every hop advances by at least
    one day, so the date range bounds the number of iterations.
    """

    def get_shift_exposures(assignments: DataFrame, shifts: DataFrame) -> DataFrame:
        on_duty = semi_join(
            assignments, shifts.select(*SHIFT_KEY).distinct(), SHIFT_KEY
        )
        null_followed_from = lit(None).cast("date").alias("followed_from")
        return on_duty.select(
            "employee", col("shift_date").alias("exposed_on"), null_followed_from
        )

    shift_date, exposed_on, followed_from = map(
        col, ("shift_date", "exposed_on", "followed_from")
    )
    candidates = get_shift_exposures(roster, source_shifts)
    while True:
        exposed = materialize(
            candidates.groupBy("employee").agg(
                F.min(exposed_on).alias("exposed_on"),
                F.min(followed_from).alias("followed_from"),
            )
        )
        frontier = exposed.filter(~exposed_on.eqNullSafe(followed_from))
        min_epoch_day = frontier.agg(F.min(unix_date(exposed_on))).first()[0]
        if min_epoch_day is None:
            return exposed.drop("followed_from")
        later_roster = roster.filter(
            shift_date > date_from_unix_date(lit(min_epoch_day))
        )
        exposed_shifts = lookup(later_roster, frontier, ["employee"], "inner").filter(
            (shift_date > exposed_on)
            & (followed_from.isNull() | (shift_date < followed_from))
        )
        candidates = exposed.withColumn("followed_from", exposed_on).union(
            get_shift_exposures(later_roster, exposed_shifts)
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_new"), [column])
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
