"""Exact decimal arithmetic for weights in kilograms and money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def to_money(value: Column) -> Column:
    """Round to cents, half away from zero."""
    return value.cast(MONEY)


def to_cents_half_up(value: Column) -> Column:
    """Convert to integer cents, rounding ties toward +infinity: 1.285 -> 129, -1.285 -> -128."""
    return floor(value * 100 + lit(Decimal("0.5"))).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY`` decimal."""
    return to_money(cents * lit(Decimal("0.01")))


def divide_money(dividend: Column, divisor: Column) -> Column:
    """Divide exactly and round once to cents, half away from zero. A zero divisor gives null.

    Decimal ``/`` rounds its own result first, which can turn 1.2849999... into a tie. Truncating to
    three decimal places avoids this double rounding.
    """
    thousandths = call_function("div", dividend * 1000, when(divisor != 0, divisor))
    return to_money(thousandths * lit(Decimal("0.001")))


def sum_kilos(amount: Column | str = "amount") -> Column:
    """Sum amounts at precision 18, the widest decimal that Spark still aggregates as a long."""
    column = col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(DecimalType(8, 2)))


def sum_money(value: Column) -> Column:
    """Round each value to cents, then sum. Integer cents aggregate faster than wide decimals."""
    return from_cents(F.sum((value * 100).cast(DecimalType(18, 0)).cast("long")))
