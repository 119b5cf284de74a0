"""Random indexing word vectors and pooled document vectors.

Each word has a fixed, sparse *index vector* with a few +1 and -1 entries derived from its hash.
Its *context vector* is the sum of its neighbours' index vectors across the corpus, so words that
occur in similar contexts have high cosine similarity (Kanerva, Kristoferson and Holst, 2000).

Words are hashed into a fixed number of rows (the hashing trick), so every word is counted
regardless of corpus size and the table stays small enough to broadcast. Case and punctuation are
preserved because they are strong signals of text quality.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantledger.llm.arrays import chunks, mix64, parent_indices, run_offsets
from plantledger.llm.tables import to_utf8_bytes, map_batches
from plantledger.llm.words import Words, split_on_whitespace

ROWS, DIMENSIONS = 1 << 16, 64

# Relative positions in a word's context window. Each offset has its own index vectors.
_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_INDEX_ENTRIES = (1, -1, 1, -1)

# Each task splits its partial sums into this many row slices so they can be merged in parallel.
_NUM_SLICES = 256


@dataclass(frozen=True)
class WordVectors:
    """A table with one unit-length context vector per hash bucket, or zeros for unused buckets."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The dimensionality of a pooled document vector."""
        return 2 * self.table.shape[1] + 2

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return the mean and standard deviation of each binary text's word vectors, one row each.

        Two extra features follow: the log word count and the fraction of distinct vectors. A text
        without words maps to all zeros. Repeated words are aggregated first, so the number of
        vectors gathered per text is bounded by the table size, regardless of text length.
        """
        words = split_on_whitespace(texts, fold_case=False)
        n_buckets = len(self.table)
        lengths = np.diff(words.offsets)
        text_bucket_keys = np.sort(
            parent_indices(lengths) * n_buckets + _hash_to_rows(words, n_buckets)
        )
        key_offsets = run_offsets(text_bucket_keys)
        text_indices, buckets = np.divmod(text_bucket_keys[key_offsets[:-1]], n_buckets)
        offsets = np.searchsorted(text_indices, np.arange(len(lengths) + 1))

        term_freqs = (np.diff(key_offsets) / lengths[text_indices]).astype(np.float32)
        mean, mean_squares = np.zeros(
            (2, len(lengths), self.table.shape[1]), np.float32
        )
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            vectors = self.table.take(buckets[start:end], axis=0)
            mean[i] = term_freqs[start:end] @ vectors
            mean_squares[i] = term_freqs[start:end] @ np.square(vectors, out=vectors)
        std = np.sqrt(np.maximum(mean_squares - mean * mean, 0))
        count_features = np.column_stack(
            [np.log1p(lengths), np.diff(offsets) / np.maximum(lengths, 1)]
        )
        return np.hstack([mean, std, count_features], dtype=np.float32)


def fit_word_vectors(
    docs: DataFrame, rows: int = ROWS, dimensions: int = DIMENSIONS
) -> WordVectors:
    """Fit word vectors by summing the context of every word in ``text``. No labels are used.

    Null text is treated as empty, context windows never cross texts, and duplicate texts are each
    counted. Sums are integers, so the result does not depend on partitioning. Each task shuffles
    one table of partial sums regardless of its input size, and the driver collects only the merged
    table.
    """
    schema = "slice long, sums binary"
    texts = docs.select(to_utf8_bytes().alias("text"))
    partial_sums = map_batches(
        texts, partial(_sum_context_vectors, rows, dimensions), schema
    )
    table = np.zeros((rows, dimensions))
    for slice_id, sums in map_batches(
        partial_sums.repartition("slice"), _merge_slices, schema
    ).collect():
        table[slice_id::_NUM_SLICES] = _decompress_sums(sums).reshape(-1, dimensions)
    norms = np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors((table / norms).astype(np.float32))


def index_vectors(
    hashes: np.ndarray, offset: int, dimensions: int
) -> list[tuple[np.ndarray, int]]:
    """Return the words' sparse index vectors at a context offset, as (indices, value) per entry."""
    dim_indices = (
        mix64(hashes + np.uint64(_CONTEXT_OFFSETS.index(offset))).view(np.uint16)
        % dimensions
    )
    n_entries = len(_INDEX_ENTRIES)
    return [
        (dim_indices[i::n_entries], value) for i, value in enumerate(_INDEX_ENTRIES)
    ]


def _sum_context_vectors(
    rows: int, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(rows * dimensions, np.int64)
    for chunk in chunks(batches):
        words = split_on_whitespace(chunk["text"], fold_case=False)
        row_starts = _hash_to_rows(words, rows) * dimensions
        text_indices = parent_indices(np.diff(words.offsets))
        for offset in _CONTEXT_OFFSETS:
            distance = abs(offset)
            left = np.flatnonzero(text_indices[:-distance] == text_indices[distance:])
            targets, neighbours = (
                (left, left + distance) if offset > 0 else (left + distance, left)
            )
            target_starts = row_starts[targets]
            for dim_indices, value in index_vectors(
                words.hashes[neighbours], offset, dimensions
            ):
                np.add.at(sums, target_starts + dim_indices, value)
    table = sums.reshape(rows, dimensions)
    yield from _slices_to_batches(
        (slice_id, table[slice_id::_NUM_SLICES]) for slice_id in range(_NUM_SLICES)
    )


def _merge_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, sums in zip(*batch.to_pydict().values(), strict=True):
            totals[slice_id] = totals.get(slice_id, 0) + _decompress_sums(sums)
    yield from _slices_to_batches(totals.items())


def _slices_to_batches(
    slices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    if compressed := {
        slice_id: _compress_sums(sums) for slice_id, sums in slices if sums.any()
    }:
        yield pa.record_batch(
            {"slice": list(compressed), "sums": list(compressed.values())}
        )


def _compress_sums(sums: np.ndarray) -> bytes:
    """Downcast to the smallest integer type that fits, compress, and prepend an item-size byte."""
    downcast = sums.astype(np.min_scalar_type(-np.abs(sums).max() - 1))
    return bytes([downcast.itemsize]) + zlib.compress(downcast.tobytes(), 1)


def _decompress_sums(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed[1:]), f"i{compressed[0]}").astype(
        np.int64
    )


def _hash_to_rows(words: Words, rows: int) -> np.ndarray:
    return (words.hashes % np.uint64(rows)).astype(np.int64)
