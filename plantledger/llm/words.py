"""Split a chunk of texts into hashed words without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from plantledger.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    run_offsets,
    find_true_runs,
)

NEWLINE, SPACE = ord("\n"), ord(" ")

# Unicode character name prefixes of the scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")

# Some highly regular strings of a thousand symbols or more collide under any polynomial hash.
_MAX_POLYNOMIAL_HASH_LENGTH = 256


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts concatenated in ``symbols``.

    ``starts``, ``ends`` and ``hashes`` have one value per word. ``origins`` holds each text's
    offset into ``symbols``, and ``offsets`` its offset into the per-word arrays.
    """

    symbols: np.ndarray
    hasher: SpanHasher
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def at(
        cls,
        symbols: np.ndarray,
        origins: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Words:
        """Build an instance by hashing the words at the given start and end offsets."""
        hasher = SpanHasher(symbols)
        hashes = hasher.spans(starts, ends)
        for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_HASH_LENGTH):
            hashes[i] = xxhash.xxh3_64_intdigest(symbols[starts[i] : ends[i]])
        return cls(
            symbols,
            hasher,
            origins,
            np.searchsorted(starts, origins),
            starts,
            ends,
            hashes,
        )

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def line_offsets(self) -> np.ndarray:
        """Return the word offset of each line that contains at least one word."""
        bounds = np.append(
            0, np.searchsorted(self.starts, np.flatnonzero(self.symbols == NEWLINE))
        )
        return bounds[run_offsets(bounds)[:-1]]


def concat_text_bytes(
    texts: Sequence[bytes], fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one newline-terminated sequence, and their offsets. Only A-Z are folded."""
    joined = b"\n".join([*texts, b""])
    symbols = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
    return symbols, lengths_to_offsets([len(text) + 1 for text in texts])


def is_whitespace(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (symbols == SPACE) | is_between(symbols, "\t", "\r")


def is_between(symbols: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the symbols within an inclusive character range."""
    return (symbols >= ord(first)) & (symbols <= ord(last))


def split_on_whitespace(texts: pa.Array, fold_case: bool = True) -> Words:
    """Split texts into words on ASCII whitespace."""
    symbols, text_offsets = concat_text_bytes(texts.to_pylist(), fold_case)
    return Words.at(symbols, text_offsets, *find_true_runs(~is_whitespace(symbols)))


def is_unspaced(character: str) -> bool:
    """Return whether a character belongs to a script written without spaces between words."""
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)


def split_by_char_class(
    texts: pa.Array,
    is_word_char: Callable[[str], bool],
    stands_alone: Callable[[str], bool] = lambda character: False,
) -> Words:
    """Split texts into runs of characters matching ``is_word_char``, as lowercase code points.

    All other characters become spaces, and every run has a space on either side. A word character
    matching ``stands_alone`` forms a single-character word. A null text has no words.
    """
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = to_code_points(" ".join(["", *decoded, ""]))
    counts = np.bincount(code_points)
    lowercase_map = np.full(len(counts), SPACE, np.uint32)
    is_standalone = np.zeros(len(counts), bool)
    for character in filter(is_word_char, map(chr, np.flatnonzero(counts))):
        lowercase_map[ord(character)] = ord(character.lower()[0])
        is_standalone[ord(character)] = stands_alone(character)
    symbols = lowercase_map.take(code_points)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in decoded])
    if not is_standalone.any():
        return Words.at(symbols, text_offsets, *find_true_runs(symbols != SPACE))
    standalone_starts = np.flatnonzero(is_standalone.take(code_points))
    starts, ends = find_true_runs((symbols != SPACE) & ~is_standalone.take(code_points))
    return Words.at(
        symbols,
        text_offsets,
        np.union1d(starts, standalone_starts),
        np.union1d(ends, standalone_starts + 1),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
