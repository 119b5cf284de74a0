"""Finding benchmark items in training texts by spaced seeds, even with some words replaced.

Both sides are hashed under fixed masks that ignore some word positions (Ma, Tromp and Li,
"PatternHunter", 2002), and the hashes, or *seeds*, are joined. At each hit the item is laid along
the text and compared word by word.

The corpus is hashed once, whatever the size of the benchmark. A Bloom filter of the benchmark's
seeds, of bounded size, turns nearly all of a text's seeds away. Only the others reach the join,
each with the *piece* of 64 words that it is in or next to.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from plantledger.llm.arrays import (
    GOLDEN_RATIO_64,
    chunks,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from plantledger.llm.tables import (
    join_lookup,
    broadcast_model,
    to_utf8_bytes,
    select_keyed_bytes,
    map_batches,
    join_document_results,
)
from plantledger.llm.words import Words, is_unspaced, split_by_char_class
from plantledger.operators.joins import lookup, tiled_join
from plantledger.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# An overlap is this many consecutive words of an item (or the whole item, if shorter), with at most
# ``allowed_substitutions`` words replaced.
OVERLAP_WORDS = 15

# Only words at the "1" positions are hashed. For any allowed set of substitutions, at least one mask
# avoids them all. Items shorter than every mask are hashed whole.
SEED_MASKS = ("1110111", "110011011", "11010000111")

# Each piece has a margin on both sides, wide enough to hold any overlap that crosses its boundary.
_PIECE_WORDS, _MARGIN = 64, OVERLAP_WORDS - 1
_PIECE_SPAN_WORDS = _PIECE_WORDS + 2 * _MARGIN
_WORD_HASH_DTYPE = np.dtype(np.uint32)

# Min and max log2 of the number of 64-bit slots in the Bloom filter: 512 KB to 32 MB.
_BLOOM_LOG2_SIZES = 16, 22

_SEEDS_FIELD = "seeds array<struct<seed long, place long>>"
_ITEMS_SCHEMA = f"item long, item_words long, theirs binary, {_SEEDS_FIELD}"
_DOCUMENT_FIELD = "document struct<high long, low long>"
_PIECES_SCHEMA = (
    f"{_DOCUMENT_FIELD}, piece long, ours binary, bounds binary, {_SEEDS_FIELD}"
)
_MATCHES_SCHEMA = (
    f"{_DOCUMENT_FIELD}, item long, shift long, start int, end int, matched_words long"
)


def allowed_substitutions(window_size: np.ndarray | int) -> np.ndarray | int:
    """Return how many words of an overlap may differ: 3 for 15 words, 2 for 12-14, 1 for 9-11."""
    return np.maximum(window_size - 6, 0) // 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_item_words: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the benchmark ``overlaps`` for each row.

    The benchmark has ``item_id`` and ``text`` columns. Words are lowercased alphanumeric runs, or
    single characters in scripts written without spaces. Items of up to 8 words must match exactly.
    Items shorter than ``min_item_words`` (by default, only those with no words) are skipped, and
    their count is logged as a warning.

    For each item found in a text, the overlap with the most ``matched_words`` is reported, with its
    ``start`` and ``end`` in code points. Ties go to the earliest overlap. Null and empty texts match
    nothing. Duplicate rows get the same result, duplicate items count once, and ids may be null.
    Hashing a text takes about 35 times its size in memory.
    """
    overlaps = coalesce("overlaps", array()).alias("overlaps")
    joined_df = join_document_results(
        docs.select("doc_id", "text"), _find_overlaps(docs, benchmark, min_item_words)
    )
    return joined_df.select(
        "row.doc_id", (size(overlaps) > 0).alias("contaminated"), overlaps
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_item_words: int = 1
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, and return the rest unchanged."""
    contaminated_df = _find_overlaps(docs, benchmark, min_item_words).select("document")
    return join_document_results(docs, contaminated_df, "left_anti").select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_item_words: int
) -> DataFrame:
    keyed_df = benchmark.select("item_id", to_utf8_bytes().alias("text")).distinct()
    keyed_df = keyed_df.withColumn("item", xxhash64("item_id", "text"))
    with scratch_scope() as materialize_result:
        hashed_df = map_batches(
            keyed_df.select("item", "text"), _hash_items, _ITEMS_SCHEMA
        )
        items_df = materialize(hashed_df.join(keyed_df.drop("text"), "item"))
        has_min_words = col("item_words") >= max(min_item_words, 1)
        if skipped_count := items_df.filter(~has_min_words).count():
            log.warning(
                "%d benchmark items have too few words and are not looked for",
                skipped_count,
            )
        items_df = items_df.filter(has_min_words)

        matches_df = _match_pieces(_find_candidate_pieces(docs, items_df), items_df)
        alignments_df = matches_df.groupBy("document", "item", "shift").agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            F.sum("matched_words").alias("matched_words"),
        )
        best_match = expr(
            "min_by(struct(start, end, matched_words), struct(-matched_words, shift))"
        )
        best_df = alignments_df.groupBy("document", "item").agg(
            best_match.alias("best")
        )
        best_df = lookup(
            best_df, items_df.select("item", "item_id", "item_words"), ["item"], "inner"
        )
        overlaps = sort_array(collect_set(struct("item_id", "best.*", "item_words")))
        return materialize_result(
            best_df.groupBy("document").agg(overlaps.alias("overlaps"))
        )


def _find_candidate_pieces(docs: DataFrame, items_df: DataFrame) -> DataFrame:
    """Scan the corpus once and return the distinct pieces with a seed that passes the Bloom filter."""
    short_length = when(
        col("item_words") < min(map(len, SEED_MASKS)), col("item_words")
    )
    seed_count, short_lengths = items_df.agg(
        F.sum(size("seeds")), collect_set(short_length)
    ).first()
    power = int(np.clip((seed_count or 0).bit_length(), *_BLOOM_LOG2_SIZES))
    seeds_df = items_df.select(explode("seeds.seed").alias("seed"))
    entries_df = map_batches(
        seeds_df, partial(_compute_bloom_entries, power), "slot long, bits long"
    )
    slot_bits = entries_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    seed_filter = np.zeros(1 << power, np.int64)
    seed_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()

    masks = [*SEED_MASKS, *("1" * length for length in short_lengths)]
    extract_pieces = partial(
        _extract_candidate_pieces,
        masks,
        power,
        broadcast_model(docs.sparkSession, seed_filter),
    )
    pieces_df = map_batches(select_keyed_bytes(docs), extract_pieces, _PIECES_SCHEMA)
    return materialize(pieces_df.dropDuplicates(["document", "piece"]))


def _match_pieces(pieces_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the matched words per piece, ``item`` and ``shift`` (the item's offset in the text)."""
    doc_seeds_df = pieces_df.select("document", "piece", inline("seeds"))
    item_seeds_df = items_df.select("item", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    hits_df = tiled_join(doc_seeds_df, item_seeds_df, ["seed"])
    alignments_df = hits_df.selectExpr(
        "document", "piece", "item", "place - item_place AS shift"
    )
    aligned_df = lookup(
        alignments_df.distinct(),
        pieces_df.drop("seeds"),
        ["document", "piece"],
        "inner",
    )
    span_start = (
        _PIECE_SPAN_WORDS + col("piece") * _PIECE_WORDS - _MARGIN - col("shift")
    )
    item_span = substring(
        "theirs",
        (span_start * _WORD_HASH_DTYPE.itemsize + 1).cast("int"),
        _PIECE_SPAN_WORDS * _WORD_HASH_DTYPE.itemsize,
    )
    candidates_df = join_lookup(
        aligned_df, items_df.select("item", "item_words", "theirs"), ["item"], "inner"
    )
    return map_batches(
        candidates_df.withColumn("theirs", item_span), _verify_matches, _MATCHES_SCHEMA
    )


def _hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each item's seeds and its word hashes, zero-padded by one piece span on each side."""
    min_mask_length = min(map(len, SEED_MASKS))
    for chunk in chunks(batches):
        words, seed_arrays = _split_words(chunk), []
        lengths = np.diff(words.offsets)
        for mask in [
            *SEED_MASKS,
            *("1" * length for length in range(1, min_mask_length)),
        ]:
            window_counts = np.maximum(lengths - len(mask) + 1, 0)
            seed_counts = window_counts * (mask in SEED_MASKS or lengths == len(mask))
            positions = concat_ranges(words.offsets[:-1], seed_counts)
            rows = parent_indices(seed_counts)
            seed_arrays.append(
                [
                    rows,
                    _compute_seed_hashes(words.hashes, mask)[positions],
                    positions - words.offsets[rows],
                ]
            )
        rows, seeds, positions = np.hstack(seed_arrays)
        item_hashes = np.split(_truncate_hashes(words.hashes), words.offsets[1:-1])
        columns = {
            "item": chunk["item"],
            "item_words": lengths,
            "theirs": [
                np.pad(hashes, _PIECE_SPAN_WORDS).tobytes() for hashes in item_hashes
            ],
            "seeds": _build_seed_lists(rows, seeds, positions, len(lengths)),
        }
        yield pa.record_batch(columns)


def _compute_bloom_entries(
    power: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        yield pa.record_batch(
            {"slot": _bloom_slots(seeds, power), "bits": _bloom_bits(seeds)}
        )


def _extract_candidate_pieces(
    masks: Sequence[str],
    power: int,
    seed_filter: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words, candidates = _split_words(chunk), []
        for mask in masks:
            seeds = _compute_seed_hashes(words.hashes, mask)
            bits = _bloom_bits(seeds)
            positions = np.flatnonzero(
                seed_filter.value[_bloom_slots(seeds, power)] & bits == bits
            )
            candidates.append([seeds[positions], positions])
        seeds, positions = np.hstack(candidates)
        if len(seeds):
            yield _build_pieces_for_seeds(chunk["document"], words, seeds, positions)


def _build_pieces_for_seeds(
    document_keys: pa.Array, words: Words, seeds: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Build the one or two pieces whose span, including margins, contains each seed's position."""
    rows = words.texts_of(positions)
    positions, last_positions = (
        positions - words.offsets[rows],
        np.diff(words.offsets)[rows] - 1,
    )
    nearby_pieces = [
        np.clip(positions + delta, 0, last_positions) // _PIECE_WORDS
        for delta in (-_MARGIN, _MARGIN)
    ]
    entries = np.unique(
        np.hstack([[rows, piece, seeds, positions] for piece in nearby_pieces]), axis=1
    )
    piece_offsets = run_offsets(words.offsets[entries[0]] + entries[1] * _PIECE_WORDS)
    rows, pieces = entries[:2, piece_offsets[:-1]]

    doc_start = words.offsets[rows, None]
    doc_end = words.offsets[rows + 1, None]
    span_indices = (
        doc_start
        + pieces[:, None] * _PIECE_WORDS
        + np.arange(-_MARGIN, _PIECE_SPAN_WORDS - _MARGIN)
    )
    clipped_indices = np.clip(span_indices, doc_start, doc_end - 1)
    doc_hashes = _truncate_hashes(words.hashes[clipped_indices]) * (
        span_indices == clipped_indices
    )
    bounds = np.stack(
        [words.starts[clipped_indices], words.ends[clipped_indices]], axis=1
    )
    bounds = (bounds - words.origins[rows, None, None] - 1).astype(np.int32)
    columns = {
        "document": document_keys.take(rows),
        "piece": pieces.copy(),
        "ours": [span.tobytes() for span in doc_hashes],
        "bounds": [span.tobytes() for span in bounds],
        "seeds": _build_seed_lists(
            parent_indices(np.diff(piece_offsets)), *entries[2:], len(rows)
        ),
    }
    return pa.record_batch(columns)


def _verify_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bounds and count of each piece's matching words in windows within the substitution limit."""
    positions = np.arange(_PIECE_SPAN_WORDS)
    for chunk in chunks(batches, "ours"):
        doc_hashes, item_hashes = (
            _unpack_matrix(chunk[column], _WORD_HASH_DTYPE)
            for column in ("ours", "theirs")
        )
        window_size = np.minimum(chunk["item_words"].to_numpy(), OVERLAP_WORDS)[:, None]
        is_equal = (doc_hashes == item_hashes) & (item_hashes > 0)
        min_matches = window_size - allowed_substitutions(window_size)
        is_valid_window = (
            _count_flags_in_ranges(is_equal, positions, positions + window_size)
            >= min_matches
        )
        is_valid_window &= (
            _count_flags_in_ranges(item_hashes > 0, positions, positions + window_size)
            == window_size
        )
        matched = is_equal & (
            _count_flags_in_ranges(
                is_valid_window, positions + 1 - window_size, positions + 1
            )
            > 0
        )
        matched[:, :_MARGIN] = matched[:, -_MARGIN:] = False

        starts, ends = np.split(_unpack_matrix(chunk["bounds"], np.int32), 2, axis=1)
        match_stats = {
            "start": starts.min(axis=1, where=matched, initial=np.iinfo(np.int32).max),
            "end": ends.max(axis=1, where=matched, initial=0),
            "matched_words": matched.sum(axis=1),
        }
        keys = {name: chunk[name] for name in ("document", "item", "shift")}
        yield pa.record_batch(keys | match_stats).filter(matched.any(axis=1))


def _count_flags_in_ranges(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the true flags in each ``[start, end)`` range, for each row."""
    prefix_sums = np.pad(flags.cumsum(axis=1), [(0, 0), (1, 0)])
    rows = np.arange(len(flags))[:, None]
    return (
        prefix_sums[rows, np.minimum(ends, flags.shape[1])]
        - prefix_sums[rows, np.maximum(starts, 0)]
    )


def _unpack_matrix(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def _split_words(chunk: pa.RecordBatch) -> Words:
    return split_by_char_class(chunk["text"], str.isalnum, stands_alone=is_unspaced)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to nonzero 32-bit values for comparison. 0 is reserved for padding."""
    return hashes.astype(_WORD_HASH_DTYPE) | 1


def _compute_seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by the mask at every possible start position."""
    num_windows = max(len(hashes) - len(mask) + 1, 0)
    seeds = np.full(num_windows, int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds += hashes[offset : offset + num_windows]
        seeds *= GOLDEN_RATIO_64
    return seeds.view(np.int64)


def _build_seed_lists(
    rows: np.ndarray, seeds: np.ndarray, positions: np.ndarray, num_rows: int
) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    pairs = pa.record_batch(
        {"seed": seeds[order], "place": positions[order]}
    ).to_struct_array()
    return to_list_array(pairs, np.searchsorted(rows[order], np.arange(num_rows + 1)))


def _bloom_slots(seeds: np.ndarray, power: int) -> np.ndarray:
    return (seeds.view(np.uint64) >> (64 - power)).view(np.int64)


def _bloom_bits(seeds: np.ndarray) -> np.ndarray:
    """Return a 64-bit Bloom filter mask for each seed, with up to four bits set."""
    mixed = mix64(seeds.view(np.uint64))
    one = np.uint64(1)
    return reduce(np.bitwise_or, (one << (mixed >> 6 * n & 63) for n in range(4))).view(
        np.int64
    )
