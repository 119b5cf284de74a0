"""Arrow and NumPy helpers for code that runs on executors.

Nested lists are stored as flat values plus *offsets*: the start index of each list, followed by
the total length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's intermediate arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 32

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``size`` bytes of ``column``, or one oversized value."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(run_offsets(np.cumsum(lengths) // size)):
            yield batch.slice(start, end - start)


def chunk_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks split only at key boundaries. The input must be sorted by the numeric key."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunks(batches, size=size):
        last_group_start = run_offsets(chunk[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != chunk[key][0]):
            yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's first minimum hash, comparing only the high 32 bits."""
    packed = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        packed = np.minimum(packed[:-step], packed[step:])
        covered_width = covered_width + step
    return (packed & _LOW_32_MASK).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHasher:
    """Compute a 64-bit polynomial hash of any span of an unsigned array in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(symbols) + 1))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[1:], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span. Equal spans have equal hashes, even across arrays."""
        return mix64(
            self._polynomials(starts, ends) + (ends - starts).astype(np.uint64)
        )

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window. Cheaper than ``spans``; the high bits are the best mixed."""
        return self._polynomials(slice(None, -width), slice(width, None))

    def _polynomials(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        # Make hashes position-independent: shift each span to the array's end, then back to index 0.
        inverse_power = np.uint64(
            pow(int(GOLDEN_RATIO_64), -len(self._powers), 1 << 64)
        )
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_power
        )
