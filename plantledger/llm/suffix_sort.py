"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts the suffixes of each bucket to a shallow depth. Groups that are still tied
have long common prefixes and are sorted with blind tries. A blind trie stores only the positions
where its strings branch, so each suffix is compared in full with just one other.

Every step is an array operation over all unresolved groups, so no Python code runs per suffix.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plantledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

SHALLOW_DEPTH = 32

# Larger groups stay in quicksort until they split to this size or reach the full depth.
MAX_TRIE_SIZE = 48

_SYMBOL_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def deep_shallow_sort(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes.

    ``suffixes`` holds start positions in ``data``, and ``bucket_offsets`` splits it into buckets.
    Every suffix must be at least ``depth`` bytes long. Returns the suffix array and a mask of the
    entries that share their first ``depth`` bytes with an adjacent entry in the same bucket.
    """
    if depth < _SYMBOL_BYTES:
        raise ValueError(f"the depth must be at least {_SYMBOL_BYTES}")
    suffix_array = suffixes.copy()
    is_tied = np.zeros(len(suffixes), bool)
    starts, sizes, depths = _multikey_quicksort(
        data, suffix_array, bucket_offsets, depth
    )
    is_unresolved = depths < depth
    is_tied[concat_ranges(starts[~is_unresolved], sizes[~is_unresolved])] = True

    if is_unresolved.any():
        indices = concat_ranges(starts[is_unresolved], sizes[is_unresolved])
        ranks = _BlindTries(
            data, suffix_array[indices], sizes[is_unresolved], depth
        ).ranks()
        order = np.argsort(ranks, kind="stable")
        suffix_array[indices] = suffix_array[indices[order]]
        is_tied[indices] = np.bincount(ranks)[ranks[order]] > 1
    return suffix_array, is_tied


def _multikey_quicksort(
    data: np.ndarray, suffix_array: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Partially sort in place and return the starts, sizes and depths of the groups still tied."""
    symbols_at = np.ndarray(
        max(len(data) - _SYMBOL_BYTES + 1, 0), "<u8", data, strides=(1,)
    )
    rng = np.random.default_rng(0)
    groups = np.stack(
        [
            bucket_offsets[:-1],
            np.diff(bucket_offsets),
            np.zeros_like(bucket_offsets[1:]),
        ]
    )
    tied_groups = []
    while True:
        _, sizes, depths = groups
        is_done = (depths >= depth) | (
            (depths >= SHALLOW_DEPTH) & (sizes <= MAX_TRIE_SIZE)
        )
        tied_groups.append(groups[:, is_done & (sizes > 1)])
        starts, sizes, depths = groups[:, ~is_done & (sizes > 1)]
        if not len(starts):
            return np.hstack(tied_groups)

        suffixes = suffix_array[concat_ranges(starts, sizes)]
        group_ids = parent_indices(sizes)
        symbol_offsets = np.minimum(depths, depth - _SYMBOL_BYTES)
        symbols = symbols_at[suffixes + symbol_offsets[group_ids]].byteswap()
        pivots = symbols[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            group_ids
        ]
        partitions = []
        for mask, step in (
            (symbols < pivots, 0),
            (symbols == pivots, 1),
            (symbols > pivots, 0),
        ):
            counts = np.bincount(group_ids[mask], minlength=len(sizes))
            suffix_array[concat_ranges(starts, counts)] = suffixes[mask]
            partitions.append(
                np.stack([starts, counts, depths + step * _SYMBOL_BYTES])[:, counts > 1]
            )
            starts = starts + counts
        groups = np.hstack(partitions)


class _BlindTries:
    """One binary blind trie per group of suffixes, all built in lockstep.

    Inserting suffix i creates internal node i, which tests one bit and stores its children in
    slots 2i and 2i + 1. A leaf is encoded as ~i. A group's first suffix creates no node, so its
    first slot holds the root.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data, self._suffixes = data, suffixes
        self._prefixes = sliding_window_view(data, depth)
        self._firsts = lengths_to_offsets(sizes)[:-1]
        self._tested_bits = np.zeros(len(suffixes), np.int64)
        self._slots = np.repeat(~np.arange(len(suffixes)), 2)
        self._leaves = np.arange(len(suffixes))
        for step in range(1, sizes.max()):
            group_starts = self._firsts[sizes > step]
            self._insert(group_starts + step, 2 * group_starts)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each suffix's leaf across all tries."""
        nodes = self._slots[2 * self._firsts]
        while (is_internal := nodes >= 0).any():
            left_indices = lengths_to_offsets(1 + is_internal)[:-1][is_internal]
            parents = nodes[is_internal]
            nodes = np.repeat(nodes, 1 + is_internal)
            nodes[left_indices], nodes[left_indices + 1] = (
                self._slots[2 * parents],
                self._slots[2 * parents + 1],
            )
        ranks = np.empty_like(self._leaves)
        ranks[~nodes] = np.arange(len(nodes))
        return ranks[self._leaves]

    def _insert(self, suffix_ids: np.ndarray, roots: np.ndarray) -> None:
        bit_limits = np.full(len(suffix_ids), 8 * self._prefixes.shape[1])
        nearest_ids = ~self._slots[self._descend(suffix_ids, roots, bit_limits)]
        new_starts = self._suffixes[suffix_ids]
        nearest_starts = self._suffixes[nearest_ids]
        lcp = (self._prefixes[new_starts] != self._prefixes[nearest_starts]).argmax(
            axis=1
        )
        byte_xor = self._data[new_starts + lcp] ^ self._data[nearest_starts + lcp]
        differs = byte_xor > 0
        self._leaves[suffix_ids[~differs]] = nearest_ids[~differs]

        suffix_ids = suffix_ids[differs]
        branch_bits = (8 * lcp + _LEADING_ZEROS[byte_xor])[differs]
        slots = self._descend(suffix_ids, roots[differs], branch_bits)
        self._tested_bits[suffix_ids] = branch_bits
        self._slots[2 * suffix_ids + 1 - self._bit(suffix_ids, branch_bits)] = (
            self._slots[slots]
        )
        self._slots[slots] = suffix_ids

    def _descend(
        self, suffix_ids: np.ndarray, roots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Return the first slot on each suffix's path with a leaf or a node at or past its bit limit."""
        slots = roots.copy()
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._tested_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                suffix_ids[active], self._tested_bits[nodes]
            )
        return slots

    def _bit(self, suffix_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._data[self._suffixes[suffix_ids] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
        ) & 1
