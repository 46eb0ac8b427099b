from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fundlake.functions.money import from_usd, line_value

SPARK_CONFIGS = [
    {},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.decimalOperations.allowPrecisionLoss": "false"},
]
FACTOR_TYPES = [pa.decimal128(20, 6), pa.decimal128(18, 6), pa.decimal128(18, 8)]
QUOTIENT_TYPES = [pa.decimal128(38, 2), pa.decimal128(18, 8)]


def evaluate_in_spark(spark, function, types, rows):
    columns = {
        f"c{n}": pa.array([value and Decimal(value) for value in values], dtype)
        for n, (values, dtype) in enumerate(
            zip(zip(*rows, strict=True), types, strict=True)
        )
    }
    result = spark.createDataFrame(pa.table(columns)).select(function(*columns))
    return [value for (value,) in result.collect()]


def compute_expected_amounts(compute, rows):
    with localcontext(prec=100, rounding=ROUND_HALF_UP):
        return [compute(*row).quantize(Decimal("0.01")) for row in rows]


def decimal_strategy(precision, scale):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda n: Decimal(n).scaleb(-scale)
    )


@pytest.mark.parametrize("mode", SPARK_CONFIGS)
def test_line_values_are_rounded_once(spark, configure, mode):
    configure(mode)
    cases = {
        ("1", "1", "1.00499999"): Decimal("1.00"),
        ("1", "1.005", "1"): Decimal("1.01"),
        ("-1", "1.005", "1"): Decimal("-1.01"),
        ("0.999999", "1.000001", "0.005"): Decimal("0.00"),
        ("99999999999999.999999", "9999.999999", "1"): Decimal("999999999899999999.99"),
        (None, "1", "1"): None,
        ("1", None, "1"): None,
    }
    assert evaluate_in_spark(spark, line_value, FACTOR_TYPES, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("mode", SPARK_CONFIGS)
def test_line_value_raises_on_overflow(spark, configure, mode):
    configure(mode)
    with pytest.raises(PySparkException):
        evaluate_in_spark(
            spark, line_value, FACTOR_TYPES, [("10000000000000", "100000", "1")]
        )


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            decimal_strategy(15, 6), decimal_strategy(12, 6), decimal_strategy(11, 8)
        ),
        min_size=30,
    )
)
def test_line_values_match_exact_arithmetic(spark, rows):
    expected = compute_expected_amounts(
        lambda quantity, price, rate: quantity * price * rate, rows
    )
    assert evaluate_in_spark(spark, line_value, FACTOR_TYPES, rows) == expected


def test_line_value_rounding_near_half_cent_across_magnitudes(spark):
    rng, rows = Random(0), []
    for _ in range(20_000):
        midpoint = Decimal(rng.randrange(10 ** rng.randint(1, 15)) * 10 + 5).scaleb(-3)
        price = Decimal(rng.randrange(10**6, 10 ** rng.randint(7, 10))).scaleb(-6)
        rate = Decimal(rng.choice([10**8, rng.randrange(10**8, 2 * 10**8)])).scaleb(-8)
        rows.append(
            (round(midpoint / price / rate, 6) * rng.choice([1, -1]), price, rate)
        )
        rows.append((midpoint, Decimal(1), Decimal(1)))
    expected = compute_expected_amounts(
        lambda quantity, price, rate: quantity * price * rate, rows
    )
    assert evaluate_in_spark(spark, line_value, FACTOR_TYPES, rows) == expected


@pytest.mark.parametrize("mode", SPARK_CONFIGS)
def test_conversions_are_rounded_once_and_require_positive_rate(spark, configure, mode):
    configure(mode)
    cases = {
        ("0.01", "2"): Decimal("0.01"),
        ("-0.01", "2"): Decimal("-0.01"),
        ("0.01", "2.00000001"): Decimal("0.00"),
        ("100", "3"): Decimal("33.33"),
        ("1", "0"): None,
        ("1", "-1"): None,
        ("1", None): None,
    }
    assert evaluate_in_spark(spark, from_usd, QUOTIENT_TYPES, cases) == list(
        cases.values()
    )


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            decimal_strategy(22, 2), decimal_strategy(18, 8).map(abs).filter(bool)
        ),
        min_size=30,
    )
)
def test_conversions_match_exact_arithmetic(spark, rows):
    assert evaluate_in_spark(
        spark, from_usd, QUOTIENT_TYPES, rows
    ) == compute_expected_amounts(lambda a, b: a / b, rows)


def test_conversion_rounding_near_half_cent_across_magnitudes(spark):
    rng, rows = Random(0), []
    for _ in range(10_000):
        # Make amount / rate as close as possible to a half-cent boundary without an exact tie.
        rate_units = rng.randrange(10**7, 10**9) * 10 + 1
        cents = (
            (rate_units + rng.choice([1, -1]))
            // 2
            * pow(10**8, -1, rate_units)
            % rate_units
        )
        cents += rate_units * rng.randrange(10 ** rng.randint(0, 9))
        rows.append(
            (
                Decimal(cents * rng.choice([1, -1])).scaleb(-2),
                Decimal(rate_units).scaleb(-8),
            )
        )
    assert evaluate_in_spark(
        spark, from_usd, QUOTIENT_TYPES, rows
    ) == compute_expected_amounts(lambda a, b: a / b, rows)
