"""Helpers for operators implemented entirely with column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def one_based_indices(count: Column) -> Column:
    """Return the array 1, 2, ... ``count``, or an empty array if ``count`` is below 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, which doubles the stride at each step. This takes O(n log n), whereas
    appending to an accumulator array would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step - 1).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        steps = one_based_indices(ceil(log2(size(values) + 1)).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind_once(numbers.cast("array<long>"), scan)
