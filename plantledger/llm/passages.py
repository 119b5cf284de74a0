"""Paragraph- and passage-level deduplication across documents, using MinHash LSH banding.

Paragraphs that collide in a band and pass shingle-set similarity verification are clustered into
connected components. The first paragraph of each component is kept.

Paragraph-level similarity misses passages embedded in otherwise different paragraphs. To find
these, the same approach is applied to a sliding *window* of words: its minimum-hash n-gram, the
*anchor*, acts as a single-row band (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Windows
whose anchors collide are then compared in full. Consecutive windows that share an anchor form a
*segment*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from plantledger.llm.arrays import (
    SpanHasher,
    chunks,
    to_list_array,
    list_sums,
    concat_ranges,
    run_offsets,
    sliding_window_argmin,
    find_true_runs,
)
from plantledger.llm.linking import SimilarityLinker
from plantledger.llm.minhash import BandIndex, Shingles
from plantledger.llm.similar_texts import cluster_similar_texts
from plantledger.llm.tables import join_lookup, select_keyed_bytes, map_batches
from plantledger.llm.words import Words, split_on_whitespace
from plantledger.operators.joins import union_all
from plantledger.sources.scratch import materialize, scratch_scope

PARAGRAPH_LINKER = SimilarityLinker(BandIndex.for_recall(similarity=0.75, recall=0.995))

_OWNER_FIELDS = "document struct<high long, low long>, rank long"
_PARAGRAPHS_SCHEMA = (
    f"{_OWNER_FIELDS}, start long, end long, content binary, signature binary"
)
_WINDOWS_SCHEMA = f"{_OWNER_FIELDS}, passage long"
_SEGMENTS_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed_words long, "
    "spans array<struct<start long, end long>>, text binary"
)
_MAX_RANK = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    paragraph_words: int = 25,
    passage_words: int = 50,
    linker: SimilarityLinker = PARAGRAPH_LINKER,
) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed_words``, the removed byte ``spans`` and the
    remaining ``text``.

    A paragraph is a line of at least ``paragraph_words`` words. It is removed if its cluster has an
    earlier paragraph, ordered by id and then position. A passage of at least ``passage_words``
    words that appears verbatim in an earlier document is removed in full, regardless of position.
    Shorter matches within a paragraph are kept. Matching ignores ASCII case and the whitespace
    between words.

    Null text is treated as empty, and null ids sort last. Rows with the same id count as one
    document, so duplicate rows get the same result and are not deduplicated against each other.
    Other columns are ignored.
    """
    processor = _PassageProcessor(linker, paragraph_words, passage_words)
    ranked_docs = select_keyed_bytes(docs).withColumn(
        "rank", coalesce("doc_id", lit(_MAX_RANK))
    )
    with scratch_scope() as materialize_result:
        duplicates = union_all(
            [
                _find_duplicate_paragraphs(ranked_docs, processor),
                _find_duplicate_passages(ranked_docs, processor),
            ]
        )
        agg_exprs = [
            collect_set(name).alias(f"{name}s") for name in ("paragraph", "passage")
        ]
        duplicates_by_doc = materialize_result(
            duplicates.groupBy("document").agg(*agg_exprs)
        )
    flagged_docs = join_lookup(
        ranked_docs.drop("rank"), duplicates_by_doc, ["document"]
    )
    deduplicated = map_batches(
        flagged_docs.drop("document"), processor.remove, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_duplicate_paragraphs(
    ranked_docs: DataFrame, processor: _PassageProcessor
) -> DataFrame:
    """Return the ``document`` and start offset of each ``paragraph`` but its cluster's first."""
    with scratch_scope() as materialize_result:
        sketches = map_batches(
            ranked_docs.drop("doc_id"), processor.paragraphs, _PARAGRAPHS_SCHEMA
        )
        items = materialize(sketches.withColumn("item", monotonically_increasing_id()))
        clustered = join_lookup(
            items,
            cluster_similar_texts(items, ranked_docs, processor.linker),
            ["item"],
            "inner",
        )
        sort_key = struct("rank", "start")
        first_per_cluster = materialize(
            clustered.groupBy("label").agg(F.min(sort_key).alias("first"))
        )
        duplicates = join_lookup(
            clustered, first_per_cluster, ["label"], "inner"
        ).where(sort_key != col("first"))
        return materialize_result(
            duplicates.select("document", col("start").alias("paragraph"))
        )


def _find_duplicate_passages(
    ranked_docs: DataFrame, processor: _PassageProcessor
) -> DataFrame:
    """Return the ``document`` and ``passage`` hash of each duplicate segment or window.

    A segment found in an earlier document is a duplicate in its entirety. Any other segment can
    only share windows with a different segment that has the same anchor, so only those segments
    are expanded into windows.
    """
    with scratch_scope() as materialize_result:
        segments = _find_colliding_segments(ranked_docs, processor)
        grouped_candidates = segments.where("has_rival AND NOT is_copy").groupBy(
            "document"
        )
        candidates = materialize(
            grouped_candidates.agg(collect_set("passage").alias("wanted"))
        )
        candidate_docs = join_lookup(
            ranked_docs.drop("doc_id"), candidates, ["document"], "inner"
        )
        windows = materialize(
            map_batches(candidate_docs, processor.windows, _WINDOWS_SCHEMA)
        )
        shared_windows = join_lookup(
            windows, _firsts(windows, "passage"), ["passage"], "inner"
        )
        duplicates = union_all(
            [segments.where("is_copy"), shared_windows.where("first < rank")]
        )
        return materialize_result(duplicates.select("document", "passage"))


def _find_colliding_segments(
    ranked_docs: DataFrame, processor: _PassageProcessor
) -> DataFrame:
    """Materialize the segments whose anchor appears in multiple documents.

    ``is_copy`` is true if an earlier document contains the segment, and ``has_rival`` is true if a
    different segment shares its anchor. When ``has_rival`` is false, the first document with the
    anchor is also the first with the segment.
    """
    with scratch_scope() as materialize_result:
        segments = materialize(
            map_batches(
                ranked_docs.drop("doc_id"), processor.segments, _SEGMENTS_SCHEMA
            )
        )
        has_conflict = (F.min("passage") != F.max("passage")).alias("has_rival")
        colliding = join_lookup(
            segments, _firsts(segments, "anchor", has_conflict), ["anchor"], "inner"
        )
        colliding = materialize(
            colliding.where("has_rival OR first < rank").drop("anchor")
        )
        conflicting = colliding.where("has_rival").drop("first")
        conflicting = join_lookup(
            conflicting, _firsts(conflicting, "passage"), ["passage"]
        )
        with_first_rank = colliding.where("NOT has_rival").unionByName(conflicting)
        is_copy = expr("(first < rank) IS TRUE").alias("is_copy")
        return materialize_result(
            with_first_rank.select("document", "passage", "has_rival", is_copy)
        )


def _firsts(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Materialize the keys shared by multiple documents, with their minimum rank as ``first``."""
    rank_bounds = F.min("rank").alias("first"), F.max("rank").alias("last")
    return materialize(
        df.groupBy(key)
        .agg(*rank_bounds, *extra_aggs)
        .where("first < last")
        .drop("last")
    )


@dataclass(frozen=True)
class _Segments:
    """Sliding windows over a batch of texts, grouped into segments by ``offsets``.

    Per window, ``starts`` holds the first word's index and ``windows`` holds the hash. Per segment,
    ``rows`` holds the text's index, ``anchors`` the anchor and ``hashes`` the hash of all its words.
    """

    starts: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> _Segments:
        """Build segments from windows of ``width`` words, using anchors of half that length."""
        hasher = SpanHasher(words.hashes)
        anchor_words = (width + 1) // 2
        ngram_hashes = hasher.windows(anchor_words)
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - width + 1, 0)
        )
        anchor_indices = sliding_window_argmin(ngram_hashes, width - anchor_words + 1)[
            starts
        ]
        offsets = run_offsets(anchor_indices)
        segment_starts = starts[offsets[:-1]]
        return cls(
            starts=starts,
            windows=hasher.windows(width)[starts].view(np.int64),
            offsets=offsets,
            rows=words.texts_of(segment_starts),
            anchors=ngram_hashes[anchor_indices[offsets[:-1]]].view(np.int64),
            hashes=hasher.spans(
                segment_starts, segment_starts + np.diff(offsets) + width - 1
            ).view(np.int64),
        )


@dataclass(frozen=True)
class _PassageProcessor:
    """Arrow batch transformations that run on the executors."""

    linker: SimilarityLinker
    paragraph_words: int
    passage_words: int

    def paragraphs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the byte range and MinHash sketch of each paragraph."""
        for chunk in chunks(batches):
            words = split_on_whitespace(chunk["text"])
            starts, ends = self._paragraph_bounds(words)
            rows = words.texts_of(starts)
            shingles = Shingles.of(words.hashes, starts, ends, self.linker.width)
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(rows),
                    "rank": chunk["rank"].take(rows),
                    "start": words.starts[starts] - words.origins[rows],
                    "end": words.ends[ends - 1] - words.origins[rows],
                    **shingles.sketches(self.linker.index.size),
                }
            )

    def segments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and anchor of each segment."""
        for chunk in chunks(batches):
            segments = _Segments.of(
                split_on_whitespace(chunk["text"]), self.passage_words
            )
            doc_columns = {
                name: chunk[name].take(segments.rows) for name in ("document", "rank")
            }
            yield pa.record_batch(
                {**doc_columns, "passage": segments.hashes, "anchor": segments.anchors}
            )

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash of each window in the segments listed in the row's ``wanted`` column."""
        for chunk in chunks(batches):
            segments = _Segments.of(
                split_on_whitespace(chunk["text"]), self.passage_words
            )
            window_counts = np.diff(segments.offsets)
            is_candidate = np.repeat(
                _is_in_row_list(chunk["wanted"], segments.rows, segments.hashes),
                window_counts,
            )
            rows = np.repeat(segments.rows, window_counts)[is_candidate]
            doc_columns = {
                name: chunk[name].take(rows) for name in ("document", "rank")
            }
            yield pa.record_batch(
                {**doc_columns, "passage": segments.windows[is_candidate]}
            )

    def remove(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the words flagged as duplicates, and their trailing whitespace, from each text."""
        for chunk in chunks(batches):
            words, texts = split_on_whitespace(chunk["text"]), chunk["text"].to_pylist()
            is_duplicate = self._marked_words(chunk, words)
            removed_counts = list_sums(is_duplicate, words.offsets)
            spans = [np.empty((0, 2), np.int64)] * len(texts)
            for row in np.flatnonzero(removed_counts):
                word_slice = slice(*words.offsets[row : row + 2])
                byte_offsets = np.append(
                    words.starts[word_slice] - words.origins[row], len(texts[row])
                )
                spans[row] = byte_offsets[
                    np.column_stack(find_true_runs(is_duplicate[word_slice]))
                ]
                retained_spans = np.concatenate(
                    [[0], spans[row].ravel(), byte_offsets[-1:]]
                ).reshape(-1, 2)
                texts[row] = b"".join(
                    texts[row][start:end] for start, end in retained_spans
                )
            flat_spans = pa.StructArray.from_arrays(
                np.concatenate(spans).T, ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_removed_words": removed_counts,
                    "spans": to_list_array(
                        flat_spans, np.cumsum([0, *map(len, spans)])
                    ),
                    "text": texts,
                }
            )

    def _marked_words(self, chunk: pa.RecordBatch, words: Words) -> np.ndarray:
        in_duplicate_paragraph = np.zeros(len(words.hashes), bool)
        starts, ends = self._paragraph_bounds(words)
        rows = words.texts_of(starts)
        is_duplicate = _is_in_row_list(
            chunk["paragraphs"], rows, words.starts[starts] - words.origins[rows]
        )
        in_duplicate_paragraph[
            concat_ranges(starts[is_duplicate], (ends - starts)[is_duplicate])
        ] = True
        return in_duplicate_paragraph | self._in_passages(chunk["passages"], words)

    def _in_passages(self, passages: pa.ListArray, words: Words) -> np.ndarray:
        """Return a mask of the words covered by a window or segment listed in ``passages``."""
        segments = _Segments.of(words, self.passage_words)
        window_counts = np.diff(segments.offsets)
        is_segment_match = np.repeat(
            _is_in_row_list(passages, segments.rows, segments.hashes), window_counts
        )
        is_window_match = _is_in_row_list(
            passages, np.repeat(segments.rows, window_counts), segments.windows
        )
        starts = segments.starts[is_segment_match | is_window_match]
        coverage_deltas = np.zeros(len(words.hashes) + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.passage_words] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _paragraph_bounds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        line_offsets = words.line_offsets()
        is_paragraph = np.diff(line_offsets) >= self.paragraph_words
        return line_offsets[:-1][is_paragraph], line_offsets[1:][is_paragraph]


def _is_in_row_list(
    lists: pa.ListArray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a mask of whether each ``values[i]`` is in ``lists[rows[i]]``."""
    element_rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return pd.Index(values + (rows << 32)).isin(
        lists.flatten().to_numpy() + (element_rows << 32)
    )
