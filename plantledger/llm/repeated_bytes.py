"""Remove long duplicate byte strings from a corpus using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the substring
of a fixed, shorter length with the smallest hash. Equal windows have the same anchor at the same
offset, so the suffix array is bucketed by anchor and offset, and each bucket is sorted separately.
Consecutive windows usually share an anchor and are shuffled together as one *segment* of text. A
window whose anchor occurs once in the corpus is alone in its bucket and is never shuffled.

Periodic text, such as a line of dashes, produces a run of identical segments. Only the first two
are shuffled, and the second stores the number of omitted windows in its ``echo`` column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    octet_length,
    struct,
    transform,
)

from plantledger.llm.arrays import (
    CHUNK_BYTES,
    SpanHasher,
    chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliding_window_argmin,
    find_true_runs,
    chunk_by_key,
)
from plantledger.llm.suffix_sort import deep_shallow_sort
from plantledger.llm.tables import (
    join_lookup,
    to_utf8_bytes,
    digest,
    map_batches,
    filter_duplicate_keys,
)
from plantledger.sources.scratch import materialize, scratch_scope

_OWNER_FIELD = "owner struct<high long, low long>"
_SEGMENTS_SCHEMA = f"{_OWNER_FIELD}, start long, anchor long, anchor_offset long, echo long, text binary"
_RANGES_SCHEMA = f"{_OWNER_FIELD}, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)

_SORT_CHUNK_BYTES = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_bucket_size: int = 4096
) -> DataFrame:
    """Remove from each ``text`` every substring of ``length`` UTF-8 bytes that also occurs elsewhere.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may
    not be valid UTF-8. All occurrences are removed, including overlapping ones within a text, and
    matches never cross document boundaries. Null text is treated as empty. Duplicate rows count as
    repeats of each other, and ids may be null. The result is exact: hashes are only used for
    partitioning, and matches are verified on the bytes. No task sorts more than ``max_bucket_size``
    segments per anchor, however often a passage recurs. Long texts are hashed in slices, so memory
    use is only a few times the text size.
    """
    texts = docs.select(
        digest(to_utf8_bytes()).alias("owner"), to_utf8_bytes().alias("text"), "doc_id"
    )
    processor = _WindowProcessor(length, anchor_length=max(length // 3, 1))
    with scratch_scope() as materialize_result:
        repeats = materialize_result(
            _find_repeated_windows(texts.drop("doc_id"), processor, max_bucket_size)
        )
    joined = join_lookup(texts, repeats, ["owner"]).select(
        col("doc_id").cast("long"), "text", "edges"
    )
    return map_batches(joined, processor.remove, _RESULT_SCHEMA)


def _find_repeated_windows(
    texts: DataFrame, processor: _WindowProcessor, max_bucket_size: int
) -> DataFrame:
    """Return the boundaries (``edges``) of repeated window runs per ``owner``; equal pairs cancel."""
    anchor_input = texts.select(col("owner.low").alias("member"), "text")
    is_skewed = col("size") > max_bucket_size
    duplicate_anchors = materialize(
        filter_duplicate_keys(
            map_batches(anchor_input, processor.anchors, "key long, member long")
        )
        .groupBy("member", is_skewed.alias("is_crowded"))
        .agg(collect_set("key").alias("anchors"))
    )

    def extract_segments(condition: str) -> DataFrame:
        keyed = texts.withColumn("member", col("owner.low"))
        matched = join_lookup(
            keyed, duplicate_anchors.where(condition), ["member"], "inner"
        )
        return map_batches(
            matched.select("owner", "text", "anchors"),
            processor.segments,
            _SEGMENTS_SCHEMA,
        )

    by_anchor = (
        extract_segments("NOT is_crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    runs = map_batches(by_anchor, processor.sort, _RANGES_SCHEMA)
    runs = runs.withColumn("turns", array().cast("array<long>"))
    if not duplicate_anchors.where("is_crowded").isEmpty():
        runs = runs.unionByName(
            _find_skewed_anchor_runs(
                extract_segments("is_crowded"), processor, max_bucket_size
            )
        )
    starts = collect_set("start")
    ends = collect_set("end")
    toggles = flatten(collect_set("turns"))
    boundaries = concat(array_except(starts, ends), array_except(ends, starts), toggles)
    return runs.groupBy("owner").agg(boundaries.alias("edges"))


def _find_skewed_anchor_runs(
    segments: DataFrame, processor: _WindowProcessor, max_bucket_size: int
) -> DataFrame:
    """Return runs and corrections for segments whose anchor is too frequent for one task.

    Most of these segments are exact duplicates, so all their windows are repeated. The distinct
    segments are processed recursively as a small corpus in which each window is its own anchor,
    which splits the bucket by distinct window. A segment that is still skewed there is a single
    window, so counting its duplicates is enough. Only unique segments need the recursive result,
    which is returned in ``turns`` as the offsets where the repeated state toggles.
    """
    length = processor.length
    end = col("start") + octet_length("text") - length + 1 + col("echo")
    segments = materialize(segments.select("owner", "start", end.alias("end"), "text"))
    location = F.min(struct("owner", "start", "end")).alias("place")
    distinct_segments = materialize(
        segments.groupBy("text").agg(location, (F.count("*") > 1).alias("is_copied"))
    )

    singletons = distinct_segments.where("NOT is_copied").select(
        digest("text").alias("key"), "place.*"
    )
    toggles = array("start", "end")
    if processor.anchor_length < length:
        text_copies = explode(array_repeat("text", 1 + col("is_copied").cast("int")))
        corpus = distinct_segments.select(
            digest("text").alias("owner"), text_copies.alias("text")
        )
        repeats = _find_repeated_windows(
            corpus, _WindowProcessor(length, length), max_bucket_size
        )
        singletons = join_lookup(
            singletons, materialize(repeats.toDF("key", "edges")), ["key"]
        )
        inner_toggles = transform("edges", lambda offset: col("start") + offset)
        toggles = concat(toggles, coalesce(inner_toggles, array()))
    corrections = singletons.select("owner", toggles.alias("turns"))
    return segments.drop("text").unionByName(corrections, allowMissingColumns=True)


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side Arrow batch functions for a given window length and anchor length."""

    length: int
    anchor_length: int

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchor of every segment."""
        for chunk in chunks(batches):
            for segments in self._segments_of(chunk["text"].to_pylist()):
                members = chunk["member"].take(segments.row.values)
                yield pa.record_batch(
                    {"key": segments.anchor.values, "member": members}
                )

    def segments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segments whose anchor is listed in the ``anchors`` column."""
        for chunk in chunks(batches):
            texts, target_anchors = (
                chunk["text"].to_pylist(),
                chunk["anchors"].flatten().to_numpy(),
            )
            for segments in self._segments_of(texts):
                segments = segments[segments.anchor.isin(target_anchors)]
                substrings = [
                    texts[row][a:b]
                    for row, a, b in zip(segments.row, segments.start, segments.end)
                ]
                columns = {
                    n: segments[n].values
                    for n in ("start", "anchor", "anchor_offset", "echo")
                }
                owner = chunk["owner"].take(segments.row.values)
                text = pa.array(substrings, pa.binary())
                yield pa.record_batch({"owner": owner, **columns, "text": text})

    def sort(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the runs of windows that equal an adjacent entry in their bucket's suffix array."""
        for chunk in chunk_by_key(batches, "anchor", _SORT_CHUNK_BYTES):
            # Identical segments match in every window, so deduplicate them before sorting.
            encoded = chunk["text"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            distinct = encoded.dictionary.to_pylist()
            _, first_rows, frequencies = np.unique(
                codes, return_index=True, return_counts=True
            )
            offsets = lengths_to_offsets(list(map(len, distinct)))
            window_counts = np.diff(offsets) - self.length + 1

            data = np.frombuffer(b"".join(distinct), np.uint8)
            anchor_ids = parent_indices(
                np.diff(run_offsets(chunk["anchor"].to_numpy()))
            )
            first_buckets = anchor_ids * self.length - chunk["anchor_offset"].to_numpy()
            buckets = concat_ranges(first_buckets[first_rows], window_counts)
            order = np.argsort(buckets, kind="stable")
            suffixes = concat_ranges(offsets[:-1], window_counts)[order]
            bounds = run_offsets(buckets[order])
            suffix_array, is_tied = deep_shallow_sort(
                data, suffixes, bounds, self.length
            )

            is_repeated = np.zeros(len(data), bool)
            is_repeated[suffix_array[is_tied]] = True
            is_repeated[
                concat_ranges(
                    offsets[:-1][frequencies > 1], window_counts[frequencies > 1]
                )
            ] = True
            starts, ends = find_true_runs(is_repeated)
            run_bounds = np.searchsorted(starts, offsets)
            run_counts = np.diff(run_bounds)[codes]
            rows = parent_indices(run_counts)
            runs = concat_ranges(run_bounds[codes], run_counts)
            shift = (chunk["start"].to_numpy() - offsets[codes])[rows]
            omitted_windows = chunk["echo"].to_numpy()[rows]
            ranges = {
                "start": starts[runs] + shift,
                "end": ends[runs] + shift + omitted_windows,
            }
            yield pa.record_batch({"owner": chunk["owner"].take(rows), **ranges})

    def remove(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the bytes covered by repeated windows from each text."""
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        for chunk in chunks(batches):
            texts = chunk["text"].to_pylist()
            span_bounds = [
                self._covered(toggles or []) for toggles in chunk["edges"].to_pylist()
            ]
            cleaned_texts = [
                b"".join(
                    text[a:b]
                    for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
                for text, bounds in zip(texts, span_bounds)
            ]
            spans = pa.array(
                [list(zip(bounds[::2], bounds[1::2])) for bounds in span_bounds],
                spans_type,
            )
            columns = chunk["doc_id"], list(map(len, texts)), spans, cleaned_texts
            yield pa.record_batch(list(columns), ["doc_id", "n_bytes", "spans", "kept"])

    def _covered(self, toggles: list[int]) -> list[int]:
        """Return the merged byte ranges of the repeated windows as alternating starts and ends."""
        toggles = sorted(
            offset for offset, count in Counter(toggles).items() if count % 2
        )
        bounds: list[int] = []
        for start, end in zip(toggles[::2], toggles[1::2]):
            if bounds and start <= bounds[-1]:
                bounds[-1] = end + self.length - 1
            else:
                bounds += start, end + self.length - 1
        return bounds

    def _segments_of(self, texts: list[bytes]) -> Iterator[pd.DataFrame]:
        """Yield the segments of ``texts`` in batches of about ``CHUNK_BYTES`` windows."""
        slice_starts = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text) - self.length + 1, CHUNK_BYTES)
        ]
        rows, shifts = np.array(slice_starts, np.int64).reshape(-1, 2).T
        # Every slice after a text's first starts a new batch.
        for a, b in pairwise(run_offsets(np.cumsum(shifts > 0))):
            slices = [
                texts[r][s : s + CHUNK_BYTES + self.length - 1]
                for r, s in slice_starts[a:b]
            ]
            segments = self._segments_in(slices)
            row, shift = rows[a:b][segments.row], shifts[a:b][segments.row]
            yield segments.assign(
                row=row, start=segments.start + shift, end=segments.end + shift
            )

    def _segments_in(self, slices: list[bytes]) -> pd.DataFrame:
        offsets = lengths_to_offsets(list(map(len, slices)))
        data = b"".join(slices)
        hasher = SpanHasher(np.frombuffer(data, np.uint8))
        ngram_hashes = hasher.windows(self.anchor_length)
        minimizers = sliding_window_argmin(
            ngram_hashes, self.length - self.anchor_length + 1
        )
        windows = concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        runs = run_offsets(minimizers[windows])
        starts = windows[runs[:-1]]
        ends = starts + np.diff(runs) + self.length - 1
        anchor_positions = minimizers[starts]
        rows = np.searchsorted(offsets, starts, "right") - 1

        omitted_windows = np.zeros(len(starts), np.int64)
        keep_mask = np.ones(len(starts), bool)
        hash_runs = run_offsets(hasher.spans(starts, ends) + rows.astype(np.uint64))
        for run_index in np.flatnonzero(np.diff(hash_runs) > 2):
            first = hash_runs[run_index]
            last = hash_runs[run_index + 1] - 1
            if (
                data[starts[first] : ends[last - 1]]
                == data[starts[first + 1] : ends[last]]
            ):
                omitted_windows[first + 1] = ends[last] - ends[first + 1]
                keep_mask[first + 2 : last + 1] = False
        columns = {
            "row": rows,
            "start": starts - offsets[rows],
            "end": ends - offsets[rows],
            "anchor": ngram_hashes[anchor_positions].view(np.int64),
            "anchor_offset": anchor_positions - starts,
            "echo": omitted_windows,
        }
        return pd.DataFrame(
            {name: values[keep_mask] for name, values in columns.items()}
        )
