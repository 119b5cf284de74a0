"""Parse manually entered dates and numbers, and format numbers. Invalid input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from plantledger.schema import QUANTITY

# Accepted formats: yyyy-MM-dd or dd.MM.yyyy with an optional HH:mm:ss, and 12, 12.5 or .5.
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_ISO_DATE_PATTERN = rf"\A({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}){_TIME_PATTERN}\z"
_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
_NUMBER_PATTERN = r"\A-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\z"

_FIVE_INTEGER_DIGITS_PATTERN = r"\A-?0*[1-9][0-9]{4}"
_EXTRA_DECIMALS_PATTERN = r"(?<=\.[0-9]{3})[0-9]+"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a date, discarding any time component. Return null if the date is invalid."""
    iso_text = regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return regexp_extract(iso_text, _ISO_DATE_PATTERN, 1).try_cast("date")


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number of any length."""
    return text.rlike(_NUMBER_PATTERN)


def parse_quantity(text: Column) -> Column:
    """Parse a number, rounding half away from zero to 2 places. Null if invalid or out of range."""
    # Digits after the third decimal place cannot affect the rounding.
    truncated = regexp_replace(text, _EXTRA_DECIMALS_PATTERN, "")
    return when(
        is_number(text) & ~text.rlike(_FIVE_INTEGER_DIGITS_PATTERN),
        truncated.try_cast(QUANTITY),
    )


def format_compact_decimal(value: Column) -> Column:
    """Format a decimal of nonzero scale without extra zeros: 10.50 -> 10.5, 0.50 -> .5, 0.00 -> 0."""
    trimmed = regexp_replace(value.cast("string"), r"\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")
    return regexp_replace(trimmed, r"\A(-?)0\.", "$1.")
