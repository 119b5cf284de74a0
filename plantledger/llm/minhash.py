"""Word shingles, MinHash signatures, and two indexes for finding similar signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import substring, xxhash64

from plantledger.llm.arrays import SpanHasher, mix64, lengths_to_offsets, concat_ranges

# A signature keeps the low 16 bits of each minimum (Li and Koenig, "b-bit minwise hashing", 2010).
SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Shingles:
    """One list of hashed shingles per word sequence, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> Shingles:
        """Hash every window of ``width`` consecutive words.

        A sequence shorter than ``width`` produces one shingle, and an empty one produces none.
        """
        counts = np.maximum(ends - starts - width + 1, ends > starts)
        shingle_starts = concat_ranges(starts, counts)
        shingle_ends = np.minimum(shingle_starts + width, np.repeat(ends, counts))
        return cls(
            SpanHasher(word_hashes).spans(shingle_starts, shingle_ends),
            lengths_to_offsets(counts),
        )

    def distinct(self) -> Shingles:
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Shingles(
            values[is_first[:-1]], lengths_to_offsets(is_first)[self.offsets]
        )

    def signatures(self, size: int) -> np.ndarray:
        """Return a MinHash signature of ``size`` symbols per list, all zeros for an empty list."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        values = self.values.astype(np.uint32)
        starts = self.offsets[non_empty]
        multipliers = (
            mix64(np.arange(1, size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(self.offsets) - 1, size), SYMBOL_DTYPE)
        signatures[non_empty] = np.column_stack(min_hashes).astype(SYMBOL_DTYPE)
        return signatures

    def sketches(self, size: int) -> dict[str, pa.Array]:
        """Return the binary columns ``content`` (a 128-bit digest per list) and ``signature``."""
        shingle_lists = (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return {
            "content": pa.array(
                map(xxhash.xxh3_128_digest, shingle_lists), pa.binary()
            ),
            "signature": pa.array(map(bytes, self.signatures(size)), pa.binary()),
        }


@dataclass(frozen=True)
class BandIndex:
    """LSH banding index: signatures collide if all ``rows`` symbols of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_size: int = 64
    ) -> BandIndex:
        """Return the index with the longest bands that achieves ``recall`` at ``similarity``.

        Signatures are limited to ``max_size`` symbols.
        """
        for rows in range(max_size, 0, -1):
            log_miss_prob = (
                math.log1p(-(similarity**rows)) if similarity < 1 else -math.inf
            )
            bands = max(math.ceil(math.log1p(-recall) / log_miss_prob), 1)
            if bands * rows <= max_size:
                return cls(bands, rows)
        raise ValueError(
            f"{max_size} symbols cannot give a recall of {recall} at {similarity}"
        )

    @property
    def size(self) -> int:
        """Number of symbols per signature."""
        return self.bands * self.rows

    @property
    def key_count(self) -> int:
        """Number of bucket keys per signature."""
        return self.bands

    def key(self, signature: Column, key_index: Column) -> Column:
        """Return the bucket key for band ``key_index`` of the signature."""
        return xxhash64(
            key_index, _slice_signature(signature, key_index * self.rows, self.rows)
        )

    def collide(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures matches in at least one band."""
        return (
            (left == right).reshape(-1, self.bands, self.rows).all(axis=2).any(axis=1)
        )


@dataclass(frozen=True)
class MultiIndex:
    """Hamming index: finds every pair of signatures that differ in at most ``radius`` symbols.

    By the pigeonhole principle such a pair has a chunk with at most one mismatch (Norouzi, Punjani
    and Fleet, "Multi-index hashing", 2012). Each chunk is therefore indexed once per possible
    mismatch position, with the symbol at that position omitted.

    With the defaults, sets with Jaccard similarity 0.75 are within the radius with probability
    0.9998, and the odds of a miss fall about twentyfold for each additional 0.03 of similarity.
    """

    chunks: int = 24
    chunk_symbols: int = 5

    @property
    def size(self) -> int:
        """Number of symbols per signature."""
        return self.chunks * self.chunk_symbols

    @property
    def key_count(self) -> int:
        """Number of bucket keys per signature."""
        return self.size

    @property
    def radius(self) -> int:
        """Largest Hamming distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.chunks - 1

    def key(self, signature: Column, key_index: Column) -> Column:
        """Return the bucket key for the chunk containing symbol ``key_index``, minus that symbol."""
        chunk_offset = key_index % self.chunk_symbols
        prefix = _slice_signature(signature, key_index - chunk_offset, chunk_offset)
        suffix = _slice_signature(
            signature, key_index + 1, self.chunk_symbols - 1 - chunk_offset
        )
        return xxhash64(key_index, prefix, suffix)

    def collide(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures is within Hamming distance ``radius``."""
        return np.count_nonzero(left != right, axis=1) <= self.radius


def _slice_signature(signature: Column, start: Column, length: Column | int) -> Column:
    return substring(
        signature, start * SYMBOL_DTYPE.itemsize + 1, length * SYMBOL_DTYPE.itemsize
    )
