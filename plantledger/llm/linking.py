"""Verify which candidate texts within a task are similar."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from plantledger.llm.arrays import (
    chunks,
    list_sums,
    parent_indices,
    run_offsets,
    chunk_by_key,
)
from plantledger.llm.minhash import BandIndex, MultiIndex, Shingles
from plantledger.llm.words import split_on_whitespace


@dataclass(frozen=True)
class SimilarityLinker:
    """Links texts that collide in ``index`` and have a Jaccard similarity of at least ``percent``%.

    Similarity is computed over shingles of ``width`` words. A task's unit of work is a *tile*: two
    groups (strips) of texts, each about ``strip_bytes`` in size.
    """

    index: BandIndex | MultiIndex
    width: int = 5
    percent: int = 75
    strip_bytes: int = 1 << 20

    def shingle_sets(self, texts: pa.Array) -> Shingles:
        """Return the distinct shingles of each full text, after ASCII case folding."""
        words = split_on_whitespace(texts)
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        return Shingles.of(words.hashes, starts, ends, self.width).distinct()

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each ``item`` into rows of distinct shingle (``key``) and item (``member``)."""
        for chunk in chunks(batches):
            shingles = self.shingle_sets(chunk["text"])
            item_ids = chunk["item"].take(parent_indices(np.diff(shingles.offsets)))
            yield pa.record_batch(
                {"key": shingles.values.view(np.int64), "member": item_ids}
            )

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map rows of ``tile``, ``label`` and ``text`` to label pairs (``a``, ``b``) to merge."""
        for chunk in chunk_by_key(batches, "tile"):
            edges = np.array(list(self._spanning_links(chunk)), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    def _spanning_links(self, chunk: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield spanning edges, comparing only unconnected pairs that pass the cheap prefilters."""
        shingles = self.shingle_sets(chunk["text"])
        labels = chunk["label"].to_numpy().copy()
        signatures = shingles.signatures(self.index.size)
        sizes = np.diff(shingles.offsets)
        text_shingles = np.split(shingles.values, shingles.offsets[1:-1])
        tile_offsets = run_offsets(chunk["tile"].to_numpy())
        tile_ids = parent_indices(np.diff(tile_offsets))
        # A text's overlap with the rest of its tile is an upper bound on any pairwise overlap.
        tile_keys = shingles.values + np.repeat(tile_ids, sizes).astype(np.uint64)
        max_overlap = list_sums(
            pd.Index(tile_keys).duplicated(keep=False), shingles.offsets
        )
        candidates = np.flatnonzero(100 * max_overlap >= self.percent * sizes)

        for lag in range(1, np.bincount(tile_ids[candidates]).max(initial=0)):
            a, b = candidates[:-lag], candidates[lag:]
            is_eligible = (tile_ids[a] == tile_ids[b]) & (labels[a] != labels[b])
            is_eligible &= self._suffices(
                np.minimum(max_overlap[a], max_overlap[b]), sizes[a] + sizes[b]
            )
            a, b = a[is_eligible], b[is_eligible]
            is_collision = self.index.collide(signatures[a], signatures[b])
            for i, j in zip(a[is_collision].tolist(), b[is_collision].tolist()):
                if labels[i] == labels[j]:
                    continue
                overlap = len(
                    np.intersect1d(
                        text_shingles[i], text_shingles[j], assume_unique=True
                    )
                )
                if self._suffices(overlap, sizes[i] + sizes[j]):
                    yield labels[i], labels[j]
                    tile_labels = labels[
                        tile_offsets[tile_ids[i]] : tile_offsets[tile_ids[i] + 1]
                    ]
                    tile_labels[tile_labels == labels[j]] = labels[i]

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)
