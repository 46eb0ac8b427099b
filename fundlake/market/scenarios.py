"""Simulate daily prices, FX rates and index levels around their latest values.

Each base row is expanded to one row per day within its partition. The daily random draw depends
only on the seed and the date, so all rows share it without a join. Shocks don't compound.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, max_by, when

from fundlake.functions.draws import keyed_uniform
from fundlake.functions.money import USD
from fundlake.market.prices import CASH
from fundlake.operators.ids import expand_daily

# Bounds of the daily random draw.
PRICE_SHOCK = ("-0.015", "0.015")
RATE_SHIFT = ("-0.005", "0.005")
INDEX_SHOCK = ("-0.01", "0.01")

# Bounds of an instrument's sensitivity to the daily price shock.
USD_SENSITIVITY = ("0.5", "1.5")
OTHER_SENSITIVITY = ("0.3", "1.0")
BOND_SENSITIVITY = ("0.1", "0.3")

# Sensitivity of credit and deposit indices to the daily index shock; other indices use 1.
CREDIT_FACTOR = Decimal("0.3")
DEPOSIT_FACTOR = Decimal("0.05")


def price_series(
    instruments: DataFrame, prices: DataFrame, end_date: date, days: int, seed: int
) -> DataFrame:
    """Apply the daily shock to each priced instrument's latest close; cash stays at 1."""
    base_prices = (
        prices.groupBy("instrument_id")
        .agg(max_by("close_price", "price_date").alias("base_price"))
        .join(
            instruments.select("instrument_id", "asset_class", "currency"),
            "instrument_id",
        )
        .where(isnotnull("currency"))
    )

    def draw_sensitivity(bounds: tuple[str, str]) -> Column:
        return keyed_uniform(
            seed, "sensitivity", ["price_date", "instrument_id"], bounds
        )

    is_cash = col("asset_class") == CASH
    draws = {
        "shock": keyed_uniform(seed, "price shock", ["price_date"], PRICE_SHOCK),
        "sensitivity": when(is_cash, lit(Decimal(0)))
        .when(col("asset_class") == "BOND", draw_sensitivity(BOND_SENSITIVITY))
        .when(col("currency") == USD, draw_sensitivity(USD_SENSITIVITY))
        .otherwise(draw_sensitivity(OTHER_SENSITIVITY)),
    }
    shocked_price = expr("round(base_price * (1 + shock * sensitivity), 4)")
    return (
        expand_daily(
            base_prices, "price_id", ["instrument_id"], "price_date", end_date, days
        )
        .withColumns(draws)
        .withColumn(
            "close_price",
            when(is_cash, 1).otherwise(shocked_price).cast("decimal(18,6)"),
        )
    )


def fx_series(fx_rates: DataFrame, end_date: date, days: int, seed: int) -> DataFrame:
    """Add the daily shift to each currency's latest rate to USD; USD itself stays at 1."""
    base_rates = (
        fx_rates.where(col("to_currency") == USD)
        .groupBy("from_currency", "to_currency")
        .agg(max_by("rate", "rate_date").alias("base_rate"))
    )
    rate = when(col("from_currency") == USD, 1).otherwise(
        expr("round(base_rate + shift, 6)")
    )
    return (
        expand_daily(
            base_rates, "fx_rate_id", ["from_currency"], "rate_date", end_date, days
        )
        .withColumn(
            "shift", keyed_uniform(seed, "rate shift", ["rate_date"], RATE_SHIFT)
        )
        .withColumn("rate", rate.cast("decimal(18,8)"))
    )


def benchmark_series(
    benchmark_values: DataFrame, end_date: date, days: int, seed: int
) -> DataFrame:
    """Apply the daily shock, scaled by index type, to each index's latest level."""
    code = col("benchmark_code")
    is_deposit = code.endswith("DEPOSIT")
    factor = when(is_deposit, DEPOSIT_FACTOR).when(
        code.endswith("CREDIT"), CREDIT_FACTOR
    )
    base_levels = (
        benchmark_values.groupBy("benchmark_code")
        .agg(max_by("index_value", "value_date").alias("base_value"))
        .withColumn("factor", factor.otherwise(1).cast("decimal(3,2)"))
    )
    shocked_level = expr("base_value * (1 + shock * factor)")
    level = when(is_deposit, F.round(shocked_level, 4)).otherwise(
        F.round(shocked_level, 2)
    )
    return (
        expand_daily(
            base_levels,
            "benchmark_id",
            ["benchmark_code"],
            "value_date",
            end_date,
            days,
        )
        .withColumn(
            "shock", keyed_uniform(seed, "index shock", ["value_date"], INDEX_SHOCK)
        )
        .withColumn("index_value", level.cast("decimal(18,4)"))
    )
