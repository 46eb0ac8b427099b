"""Performance and risk jobs that read their tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.risk import contribution, limits, performance, scenarios
from fundlake.sources.tables import Tables
from fundlake.valuation.lines import ValuationInputs


def _get_fund_returns(tables: Tables) -> DataFrame:
    return performance.fund_returns(tables.positions, tables.prices, tables.fx_rates)


def fund_returns_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fund returns, excluding trades and cash flows, with benchmark returns."""
    tables = Tables(spark, data_dir)
    return performance.join_benchmark_returns(
        _get_fund_returns(tables), tables.funds, tables.benchmark_values
    )


def fund_benchmark_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's volatility, tracking error and beta against its benchmark."""
    return performance.compute_benchmark_risk(
        fund_returns_vs_benchmark(spark, data_dir)
    )


def fund_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly growth and its rank among funds of the same type."""
    tables = Tables(spark, data_dir)
    return performance.rank_monthly_returns(_get_fund_returns(tables), tables.funds)


def return_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fund's monthly return into additive contributions per holding."""
    return contribution.return_contribution(ValuationInputs.read(spark, data_dir))


def fund_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compounded growth and maximum drawdown."""
    return performance.compute_drawdown(_get_fund_returns(Tables(spark, data_dir)))


def value_at_risk(spark: SparkSession, data_dir: str, percent: int = 95) -> DataFrame:
    """Compute one-day value at risk and expected shortfall for each fund's latest holdings."""
    tables = Tables(spark, data_dir)
    return scenarios.value_at_risk(
        tables.positions, tables.prices, tables.fx_rates, percent
    )


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each fund's latest holdings under a grid of price shocks and FX rate shifts."""
    return scenarios.stress_test(ValuationInputs.read(spark, data_dir))


def concentration_breaches(
    spark: SparkSession, data_dir: str, percent: int = 25
) -> DataFrame:
    """Find periods in which a security's weight in a fund exceeds the concentration limit."""
    return limits.concentration_breaches(ValuationInputs.read(spark, data_dir), percent)
