"""Entry points for portfolio jobs that read tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.defaults import ROLLING_DAYS, TODAY
from fundlake.portfolio import fund_of_funds, history, reconciliation, trading
from fundlake.schema import POSITIONS
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.lines import ValuationInputs


def position_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date = TODAY,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """Build the positions table by expanding custodian holdings over the rolling window."""
    tables = Tables(spark, data_dir)
    valid_holdings = history.get_valid_holdings(
        tables.holdings, tables.funds, tables.instruments
    )
    positions = Store(spark, out_dir).table(POSITIONS)
    positions.replace(history.build_position_snapshots(valid_holdings, last_day, days))
    return positions.rows()


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fund and instrument attributes to positions, including unpriced positions."""
    tables = Tables(spark, data_dir)
    return reconciliation.enrich_positions(
        tables.positions, tables.funds, tables.instruments
    )


def position_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily snapshots into validity intervals."""
    return history.position_intervals(Tables(spark, data_dir).positions)


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a fund cannot be valued because its entire snapshot is missing."""
    return history.find_missing_snapshots(Tables(spark, data_dir).positions)


def implied_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each fund's trades from the changes between its snapshots."""
    return history.implied_trades(Tables(spark, data_dir).positions)


def holding_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to purchases in FIFO order and compute realised or unrealised gain per lot."""
    return trading.compute_holding_lots(ValuationInputs.read(spark, data_dir))


def fund_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly purchases, sales and turnover ratio."""
    return trading.compute_fund_turnover(ValuationInputs.read(spark, data_dir))


def holdings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reconciliation breaks between custodian holdings and the latest book positions."""
    tables = Tables(spark, data_dir)
    return reconciliation.holdings_reconciliation(
        tables.holdings, tables.positions, tables.funds, tables.instruments
    )


def fund_holding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's direct and indirect fund holdings, flagging circular holdings."""
    tables = Tables(spark, data_dir)
    return fund_of_funds.fund_holding_chains(
        tables.positions, tables.instruments, tables.funds
    )


def look_through_allocation(
    spark: SparkSession, data_dir: str, levels: int = 5
) -> DataFrame:
    """Compute each fund's asset allocation, looking through its holdings in other funds."""
    return fund_of_funds.look_through_allocation(
        ValuationInputs.read(spark, data_dir), levels
    )
