"""A Bloom filter stored as a small table, which lets most unmatched rows skip a join's shuffle.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is built and probed using only column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from plantledger.sources.scratch import materialize

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BLOCK_BYTES_IN_MEMORY = 8 * _BLOCK_WORDS + 80

# Target and minimum bits per key, with false positive rates of about 1% and 50% respectively.
_AMPLE_BITS, _SCANT_BITS = 16, 2

# Offsets in a key's hash of the six-bit indices that select which bits to set.
_BIT_INDEX_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over the columns ``on``, stored as one ``_words`` array per ``_block``."""

    blocks: DataFrame
    block_count: int
    on: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame, key_count: int, max_bytes: int) -> BloomFilter | None:
        """Build a filter of at most ``max_bytes``, or return None if it would be too saturated."""
        target_blocks = key_count * _AMPLE_BITS // _BLOCK_BITS + 1
        block_count = min(target_blocks, max_bytes // _BLOCK_BYTES_IN_MEMORY)
        if block_count * _BLOCK_BITS <= key_count * _SCANT_BITS:
            return None
        block, word, mask = _place(keys.columns, block_count)
        words = keys.groupBy(block.alias("_block"), word.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        sparse_words = map_from_entries(collect_list(struct("word", "bits"))).alias(
            "used"
        )
        word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
        dense_words = transform(word_indices, lambda i: col("used")[i]).alias("_words")
        blocks = materialize(
            words.groupBy("_block").agg(sparse_words).select("_block", dense_words)
        )
        return cls(blocks, block_count, keys.columns)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        block, word, mask = _place(self.on, self.block_count)
        probed = df.withColumn("_block", block).join(
            broadcast(self.blocks), "_block", "left"
        )
        might_match = get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)


def _place(on: Sequence[str], block_count: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, its word index within that block, and its bit mask."""
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    bit_indices = (
        shiftright(key_hash, shift).bitwiseAND(63) for shift in _BIT_INDEX_SHIFTS
    )
    bits = (call_function("shiftleft", one, index.cast("int")) for index in bit_indices)
    word = pmod(key_hash, lit(block_count * _BLOCK_WORDS))
    return (
        floor(word / _BLOCK_WORDS),
        (word % _BLOCK_WORDS).cast("int"),
        reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
    )
