"""Tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, split

from plantledger.functions import draws, money, text


def evaluate_expression(spark, expression, inputs):
    """Apply a column expression to each input string and return an input-to-result dict."""
    df = spark.range(1).select(explode(lit(list(inputs))).alias("text"))
    return dict(map(tuple, df.select("text", expression(col("text"))).collect()))


def to_decimal_cases(cases):
    return {value: expected and Decimal(expected) for value, expected in cases.items()}


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_accepts_only_valid_well_formed_dates(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    # Synthetic malformed dates.
    invalid_dates = [
        "2017-02-29",
        "2017-4-1",
        " 2017-04-01",
        "2017-04-01\n",
        "2017-04-01 24:00:00",
    ]
    cases = {
        "2017-04-01": date(2017, 4, 1),
        "29.02.2016 23:59:59": date(2016, 2, 29),
        **dict.fromkeys([*invalid_dates, "01.04.2017 10:00", "0000-01-01", ""]),
    }
    assert evaluate_expression(spark, text.parse_date, cases) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_quantity_handles_any_length_without_double_rounding(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    cases = {
        "0.005": "0.01",
        "-.005": "-0.01",
        "0.004" + "9" * 80: "0.00",
        "0" * 80 + "12": "12.00",
        "9999.994": "9999.99",
        # Synthetic malformed and out-of-range numbers.
        **dict.fromkeys(["9999.995", "9" * 80, "1e2", "1,5", "1.", "+1", " 1", "NaN"]),
    }
    assert evaluate_expression(spark, text.parse_quantity, cases) == to_decimal_cases(
        cases
    )


def test_format_compact_decimal_strips_only_insignificant_zeros(spark):
    cases = {
        "10.50": "10.5",
        "100.00": "100",
        "0.50": ".5",
        "-0.05": "-.05",
        "0.00": "0",
    }
    assert (
        evaluate_expression(
            spark, lambda v: text.format_compact_decimal(v.cast("decimal(6,2)")), cases
        )
        == cases
    )


def test_divide_money_avoids_double_rounding_just_below_half_cent(spark):
    def parse_and_divide(fraction_col):
        dividend, divisor = (
            split(fraction_col, "/")[i].cast("decimal(30,4)") for i in (0, 1)
        )
        return money.divide_money(dividend, divisor)

    cases = {
        "1284999999999.9999/1000000000000": "1.28",
        "2.57/2": "1.29",
        "2.57/-2": "-1.29",
        "1/0": None,
    }
    assert evaluate_expression(spark, parse_and_divide, cases) == to_decimal_cases(
        cases
    )


def test_to_cents_half_up_rounds_ties_toward_positive_infinity(spark):
    cases = {"1.285": 129, "-1.285": -128, "-1.2851": -129}
    assert (
        evaluate_expression(
            spark, lambda v: money.to_cents_half_up(v.cast("decimal(20,4)")), cases
        )
        == cases
    )


def test_rounded_uniform_int_gives_endpoints_half_probability(spark):
    number_col = draws.rounded_uniform_int(
        draws.random_bits(1, "test", "id"), 1, 3
    ).alias("number")
    counts = dict(map(tuple, spark.range(40_000).groupBy(number_col).count().collect()))
    assert counts == pytest.approx({1: 10_000, 2: 20_000, 3: 10_000}, rel=0.04)
