"""Valuation jobs that read their tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.market.fx_chains import chains_to_usd
from fundlake.sources.tables import Tables
from fundlake.valuation import exposure, lines
from fundlake.valuation.lines import ValuationInputs

EURO_DEFENSIVE_SLEEVE = """
    SELECT fund_code, position_date, ticker, asset_class, nav_usd, 'EUR_DEFENSIVE' AS sleeve
    FROM v_daily_nav
    WHERE price_currency = 'EUR' AND asset_class IN ('BOND', 'CASH')
"""


def daily_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's daily USD value and register the result as v_daily_nav."""
    return lines.register_nav_view(ValuationInputs.read(spark, data_dir))


def nav_view_sql(
    spark: SparkSession, data_dir: str, sql: str = EURO_DEFENSIVE_SLEEVE
) -> DataFrame:
    """Run SQL on the stored tables and v_daily_nav; selects EUR bond and cash lines by default."""
    lines.register_views(Tables(spark, data_dir))
    return spark.sql(sql)


def attach_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closing price with its quoted USD rate and the rate used for valuation."""
    tables = Tables(spark, data_dir)
    return lines.attach_fx(tables.prices, tables.fx_rates)


def asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily value, pivoted by asset class."""
    return exposure.asset_allocation(ValuationInputs.read(spark, data_dir))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily long, short and net exposure by pricing currency."""
    return exposure.currency_exposure(ValuationInputs.read(spark, data_dir))


def instrument_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily exposure to each instrument across all funds, with its largest holder."""
    return exposure.instrument_exposure(ValuationInputs.read(spark, data_dir))


def assets_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up assets under administration by date, fund type and asset class, with subtotals."""
    return exposure.assets_rollup(ValuationInputs.read(spark, data_dir))


def top_holdings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each fund's largest month-end holdings and their weights."""
    return exposure.top_holdings(ValuationInputs.read(spark, data_dir), count)
