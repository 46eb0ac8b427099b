"""Daily returns of prices and index levels.

Each series has one row per key and day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    least,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from fundlake.functions.money import USD, to_scaled_integer
from fundlake.schema import PRICES
from fundlake.valuation.lines import attach_fx

DAYS_PER_YEAR = 365
RETURN_CLIP = 0.1
# Closes have 6 decimal places and rates have 8, so their product is an integer in these units.
USD_PRICE_UNIT = 1e-14


def with_previous_day(
    df: DataFrame, key_col: str, date_col: str, *columns: str
) -> DataFrame:
    """Add lagged ``<column>_before`` values, keeping rows whose key has the prior calendar day."""
    window = Window.partitionBy(key_col).orderBy(date_col)
    lagged = df.withColumns(
        {f"{name}_before": lag(name).over(window) for name in (date_col, *columns)}
    )
    return lagged.where(datediff(date_col, f"{date_col}_before") == 1)


def instrument_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` where consecutive days have positive closes in the same currency."""
    level = to_scaled_integer("close_price", 6).cast("double").alias("level")
    levels = prices.where("close_price > 0").select(*PRICES.unique, "currency", level)
    return (
        with_previous_day(levels, "instrument_id", "price_date", "currency", "level")
        .where("currency = currency_before")
        .selectExpr(
            "instrument_id", "price_date", "level / level_before - 1 AS daily_return"
        )
    )


def clipped_returns(prices: DataFrame) -> DataFrame:
    """Compute instrument returns clipped to +/-10%, so one bad close cannot dominate a model."""
    clipped = greatest(least("daily_return", lit(RETURN_CLIP)), lit(-RETURN_CLIP))
    return instrument_returns(prices).withColumn("daily_return", clipped)


def benchmark_returns(benchmark_values: DataFrame) -> DataFrame:
    """Compute ``benchmark_return`` per code and ``return_date`` from positive index levels."""
    levels = benchmark_values.where("index_value > 0").select(
        "benchmark_code",
        col("value_date").alias("return_date"),
        to_scaled_integer("index_value", 4).cast("double").alias("level"),
    )
    return with_previous_day(
        levels, "benchmark_code", "return_date", "level"
    ).selectExpr(
        "benchmark_code", "return_date", "level / level_before - 1 AS benchmark_return"
    )


def usd_prices(prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute the exact ``usd_price`` per instrument and ``position_date``, in ``USD_PRICE_UNIT``s.

    Unlike the valuation, this requires a positive close and a positive rate with no fallback, so
    that a missing rate cannot cause a spurious jump in returns.
    """
    rate = when(col("price_currency") == USD, lit(1)).otherwise(col("usd_rate"))
    price = to_scaled_integer("close_price", 6) * to_scaled_integer(rate, 8)
    return (
        attach_fx(prices.where("close_price > 0"), fx_rates)
        .where(rate > 0)
        .select("instrument_id", "position_date", price.alias("usd_price"))
    )


def consecutive_usd_prices(prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return each USD price with the previous day's price, where both exist."""
    prices_in_usd = usd_prices(prices, fx_rates)
    return with_previous_day(
        prices_in_usd, "instrument_id", "position_date", "usd_price"
    )


def rolling_volatility(
    prices: DataFrame, window_days: int = 30, min_returns: int = 20
) -> DataFrame:
    """Compute the annualised standard deviation of instrument returns over a trailing window."""
    window = (
        Window.partitionBy("instrument_id")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return_count = count("*").over(window)
    volatility = stddev_samp("daily_return").over(window) * DAYS_PER_YEAR**0.5
    return (
        instrument_returns(prices)
        .withColumn("day_number", unix_date("price_date"))
        .select(
            "instrument_id",
            "price_date",
            return_count.alias("return_count"),
            when(return_count >= min_returns, volatility).alias("volatility"),
        )
    )
