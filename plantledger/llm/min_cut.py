"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    If there are several minimum cuts, the one with the smallest source side is used. A positive
    terminal is a capacity from the source, and a negative one a capacity to the sink. Edges are
    undirected (node, node, capacity) tuples. Each node's supply is routed along shortest augmenting
    paths to the nearest demand. Nodes that can no longer reach any demand are assigned to the source
    side and skipped by later searches, so a long chain takes roughly linear time.
    """
    supply = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    source_side = [False] * len(supply)

    for start in range(len(supply)):
        while supply[start] > 0 and not source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, supply, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if supply[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors
