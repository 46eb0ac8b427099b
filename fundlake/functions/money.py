"""Exact decimal arithmetic: every amount is rounded once, using HALF_UP (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, rint, try_divide, when

from fundlake.functions import ColumnOrName, as_column

USD = "USD"
LINE_AMOUNT = "decimal(20,2)"
TOTAL_AMOUNT = "decimal(38,2)"

_CENT = Decimal("0.01")
# Ten times the worst-case accumulated relative rounding error of a floating-point estimate.
_ESTIMATE_ERROR = 1e-14


def _round_to_cents(estimate: Column, exact: Column) -> Column:
    """Round a floating-point ``estimate`` to cents, falling back to the slower ``exact``.

    The fallback is only needed when the estimate is within its error bound of a half-cent tie.
    """
    cents = estimate * 100
    rounded = rint(cents)
    is_safe = F.abs(cents - rounded) < 0.5 - F.abs(cents) * _ESTIMATE_ERROR
    return when(
        is_safe, rounded.cast("bigint").cast("decimal(15,0)") * _CENT
    ).otherwise(exact)


def line_value(
    quantity: ColumnOrName, price: ColumnOrName, rate: ColumnOrName
) -> Column:
    """Return ``quantity * price * rate`` rounded once to cents.

    The exact product has scale 20, but Spark reduces a product of this precision to scale 6.
    Rounding that to cents would double-round, turning 1.00499999 into 1.01. Scaling down by
    10,000 puts cents in the sixth decimal place, so Spark's rounding is the only one applied.

    Returns null if any input is null. Values of 10^18 or more raise, regardless of ANSI mode.
    """
    quantity, price, rate = map(as_column, (quantity, price, rate))
    scaled_rate = (rate * lit(Decimal("0.0001"))).cast("decimal(18,12)")
    scaled_value = (quantity * (price * scaled_rate)).cast("decimal(20,6)")
    overflow_error = when(
        quantity.isNotNull() & price.isNotNull() & rate.isNotNull(),
        raise_error(f"A line value does not fit {LINE_AMOUNT}"),
    )
    exact = coalesce((scaled_value * 10_000).cast(LINE_AMOUNT), overflow_error)
    return _round_to_cents(quantity.cast("double") * price * rate, exact)


def from_usd(amount: ColumnOrName, rate_to_usd: ColumnOrName) -> Column:
    """Return ``amount / rate_to_usd`` rounded once to cents; null unless the rate is positive.

    Spark rounds the quotient to 6 decimal places, which can turn a value just below a half into
    a tie. Multiplying back with integer arithmetic detects this double rounding.
    """
    amount = as_column(amount)
    rate = when(as_column(rate_to_usd) > 0, as_column(rate_to_usd))
    dividend = (F.abs(amount).cast("decimal(27,2)") * 10**10).cast("decimal(35,0)")
    divisor = to_scaled_integer(rate, 8)
    rounded = (dividend / divisor).cast("decimal(32,0)")
    cents = rounded - ((rounded * 2 - 1) * divisor > dividend * 2).cast("int")
    exact = (cents * when(amount < 0, -_CENT).otherwise(_CENT)).cast(TOTAL_AMOUNT)
    return _round_to_cents(amount.cast("double") / rate, exact)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_AMOUNT)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_scaled_integer(value: ColumnOrName, scale: int) -> Column:
    """Convert a decimal with up to ``scale`` decimal places to the integer ``value * 10**scale``.

    Spark never rounds integer products. Doubles also represent these integers exactly, so
    proportional values have bit-identical ratios and a constant series has exactly zero variance.
    """
    return (as_column(value) * 10**scale).cast("decimal(20,0)")
