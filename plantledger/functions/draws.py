"""Deterministic random values derived from a seed and the row key.

``rand(seed)`` changes with the partitioning and when a task is retried on reordered input. Hashing
the seed, a label and the key gives the same value on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    element_at,
    floor,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from plantledger.functions.money import from_cents
from plantledger.schema import QUANTITY

_BASE_26_DIGITS = (digits + ascii_uppercase)[:26]


def random_bits(seed: int | Column, label: str, *key_cols: Column | str) -> Column:
    """Return 64 random bits per key. Different labels give independent values."""
    return xxhash64(lit(seed).cast("long"), lit(label), *key_cols)


def uniform_int(bits: Column, low: int, high: int) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return pmod(bits, lit(high - low + 1)) + low


def rounded_uniform_int(bits: Column, low: int, high: int) -> Column:
    """Round a uniform real between the bounds to an integer, so both endpoints have half weight."""
    fraction = shiftrightunsigned(bits, 11) / float(2**53)
    return floor(fraction * (high - low) + 0.5) + low


def quantity(bits: Column, max_cents: int) -> Column:
    """Return a random price or amount from 0.01 to ``max_cents / 100``."""
    return from_cents(rounded_uniform_int(bits, 1, max_cents)).cast(QUANTITY)


def word(bits: Column, words: Sequence[str]) -> Column:
    """Pick a random element of ``words``. The first and last have half weight."""
    return element_at(
        lit(list(words)), rounded_uniform_int(bits, 1, len(words)).cast("int")
    )


def unique_random_string(seed: int, ordinal: Column) -> Column:
    """Return 16 random uppercase letters, unique for each ordinal below 26 ** 10.

    The last ten encode the ordinal, offset by a hash of the first six. The encoding is reversible,
    so values never collide and need no deduplication.
    """
    prefix = pmod(random_bits(seed, "letters", ordinal), lit(26**6))
    offset = pmod(random_bits(seed, "letter shift", prefix), lit(26**10))
    return concat(
        _encode_base26(prefix, 6), _encode_base26((ordinal + offset) % 26**10, 10)
    )


def _encode_base26(number: Column, length: int) -> Column:
    base_26 = lpad(conv(number.cast("string"), 10, 26), length, "0")
    return translate(base_26, _BASE_26_DIGITS, ascii_uppercase)
