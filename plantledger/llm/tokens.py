"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from plantledger.llm.arrays import (
    chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from plantledger.llm.tables import broadcast_model, map_batches, text_or_empty
from plantledger.llm.words import Words, is_between, is_whitespace, concat_text_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 20
_MAX_CACHED_IDS = 6_000_000
_FIRST_ACCENT_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]
_PROBE_TEXT = "Two  Words,\tand THEN it's\r\nover... Ünï 42x (end)!".encode()


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once and keeps the ids in a bounded cache.

    Per-word encoding is exact if the tokenizer drops whitespace, folds case and splits at
    punctuation, which is checked on a probe sentence. Other tokenizers encode whole texts instead.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._forget()
        self._is_wordwise = np.array_equal(
            self._by_word([_PROBE_TEXT])[0], self._whole([_PROBE_TEXT])[0]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets for UTF-8 texts, adding no special tokens."""
        lowercased = b" ".join(texts).lower()
        no_special_tokens = not any(token in lowercased for token in self._special)
        return (
            self._by_word(texts)
            if self._is_wordwise and no_special_tokens
            else self._whole(texts)
        )

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_id_lists([self._ids_of_text(text) for text in texts])

    def _ids_of_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _ids_of_word(self, word: bytes) -> list[int]:
        """Encode a word, skipping the costly normalisation and pre-tokenization if it is all a-z."""
        if word.isalpha() and word.islower():
            return [token.id for token in self._tokenizer.model.tokenize(word.decode())]
        return self._ids_of_text(word)

    def _by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = _pre_tokenize(texts)
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        self._learn(words, unique_indices)
        starts, ends = (
            self._spans[np.searchsorted(self._hashes, unique_hashes)]
            .take(codes, axis=0)
            .T
        )
        return (
            self._ids[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts)[words.offsets],
        )

    def _learn(self, words: Words, unique_indices: np.ndarray) -> None:
        """Encode and cache any uncached words. ``unique_indices`` must be in hash order."""
        positions = np.searchsorted(self._hashes, words.hashes[unique_indices])
        is_new = self._hashes[positions] != words.hashes[unique_indices]
        new_indices = unique_indices[is_new]
        text_bytes = words.symbols.tobytes()
        bounds = zip(
            words.starts[new_indices].tolist(), words.ends[new_indices].tolist()
        )
        ids, offsets = _flatten_id_lists(
            [self._ids_of_word(text_bytes[start:end]) for start, end in bounds]
        )
        spans = np.column_stack([offsets[:-1], offsets[1:]]) + len(self._ids)
        self._hashes = np.insert(
            self._hashes, positions[is_new], words.hashes[new_indices]
        )
        self._spans = np.insert(self._spans, positions[is_new], spans, axis=0)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        # The maximum hash is a sentinel, so searchsorted always returns a valid index.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._spans = np.zeros((1, 2), np.int32)
        self._ids = np.empty(0, TOKEN_ID_DTYPE)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of at most ``max_length``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Returns ``doc_id``, ``piece``
    (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    32-bit integers). Texts are not truncated, and only a document's last piece can be shorter. A
    null or empty text yields just the end id. Duplicate rows and rows with a null id are kept.
    """
    broadcast_encoder = broadcast_model(
        docs.sparkSession, CachingEncoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"].to_pylist())
            ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, np.cumsum(lengths[:-1]))
                    ],
                }
            )

    text = make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        chain.from_iterable(id_lists), TOKEN_ID_DTYPE
    ), lengths_to_offsets(list(map(len, id_lists)))


def _pre_tokenize(texts: Sequence[bytes]) -> Words:
    """Split texts on whitespace, and also where sentence punctuation follows a letter a-z.

    A-Z are lowercased, except before a possible combining accent, as composition depends on case.
    """
    symbols, text_offsets = concat_text_bytes(texts, fold_case=False)
    should_lowercase = is_between(symbols, "A", "Z") & (
        np.roll(symbols, -1) < _FIRST_ACCENT_BYTE
    )
    symbols = symbols + should_lowercase * np.uint8(ord("a") - ord("A"))
    is_punctuation = (
        (symbols == ord(".")) | (symbols == ord(",")) | is_between(symbols, "!", "&")
    )
    in_word = ~is_whitespace(symbols)
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[1:] |= is_between(symbols[:-1], "a", "z") & is_punctuation[1:]
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries])
    return Words.at(
        symbols, text_offsets, boundaries[start_indices], boundaries[start_indices + 1]
    )
