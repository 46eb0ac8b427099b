"""Market data jobs that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.defaults import ROLLING_DAYS, SEED, TODAY
from fundlake.market import estimates, fx_chains, returns, scenarios
from fundlake.schema import BENCHMARK_VALUES, FX_RATES, PRICES
from fundlake.sources.loading import apply_defaults
from fundlake.sources.tables import Store, Tables


def price_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: date = TODAY,
    days: int = ROLLING_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Write simulated daily closes as a prices table and return them with their random draws."""
    tables = Tables(spark, data_dir)
    series = scenarios.price_series(
        tables.instruments, tables.prices, end_date, days, seed
    )
    Store(spark, out_dir).table(PRICES).replace(apply_defaults(series, PRICES))
    return series.select(
        "instrument_id",
        "price_date",
        "base_price",
        "shock",
        "sensitivity",
        "close_price",
        "currency",
    )


def fx_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: date = TODAY,
    days: int = ROLLING_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Write simulated daily USD rates as a rates table and return them with their random draws."""
    series = scenarios.fx_series(Tables(spark, data_dir).fx_rates, end_date, days, seed)
    Store(spark, out_dir).table(FX_RATES).replace(series)
    return series.select(
        "rate_date", "from_currency", "to_currency", "base_rate", "shift", "rate"
    )


def benchmark_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: date = TODAY,
    days: int = ROLLING_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Write simulated daily index levels as a table and return them with their random draws."""
    levels = Tables(spark, data_dir).benchmark_values
    series = scenarios.benchmark_series(levels, end_date, days, seed)
    Store(spark, out_dir).table(BENCHMARK_VALUES).replace(series)
    return series.select(
        "benchmark_code", "value_date", "base_value", "factor", "shock", "index_value"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's trailing 30-day volatility."""
    return returns.rolling_volatility(Tables(spark, data_dir).prices)


def fx_rate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices that have no direct USD rate using same-day cross rates."""
    tables = Tables(spark, data_dir)
    return fx_chains.fx_rate_chains(tables.prices, tables.fx_rates)


def missing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing closes from each instrument's beta to its peer group."""
    tables = Tables(spark, data_dir)
    return estimates.missing_price_estimate(tables.prices, tables.instruments)
