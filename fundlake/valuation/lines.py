"""Position valuation in USD, using the same-day price and FX rate.

A *line* is a position whose fund and instrument exist and whose instrument has a price on
the position's date. Positions without a price are dropped, and a missing rate defaults to 1.

Positions are the largest table, so prices, instruments and rates are joined first, and the
result is joined to positions once, on instrument and date.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fundlake.functions.money import USD, line_value
from fundlake.operators.joins import is_broadcastable, lookup_join, parent_join
from fundlake.operators.pruning import DayFilter
from fundlake.operators.sizing import spread, tasks_for_sources
from fundlake.schema import STORED
from fundlake.sources.tables import Tables

NAV_VIEW = "v_daily_nav"
FUND_DAY_KEY = ["fund_id", "position_date"]
INSTRUMENT_DAY_KEY = ["instrument_id", "position_date"]


@dataclass(frozen=True)
class ValuationInputs:
    """The five input tables for a valuation."""

    positions: DataFrame
    funds: DataFrame
    instruments: DataFrame
    prices: DataFrame
    fx_rates: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> ValuationInputs:
        return cls(
            tables.positions,
            tables.funds,
            tables.instruments,
            tables.prices,
            tables.fx_rates,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ValuationInputs:
        return cls.of(Tables(spark, data_dir))

    def dated(self, date_filter: DayFilter) -> ValuationInputs:
        """Apply ``date_filter`` to the positions, prices and FX rates scans."""
        return replace(
            self,
            positions=self.positions.where(date_filter("position_date")),
            prices=self.prices.where(date_filter("price_date")),
            fx_rates=self.fx_rates.where(date_filter("rate_date")),
        )

    def on(self, as_of_date: date | Column) -> ValuationInputs:
        return self.dated(lambda column: col(column) == as_of_date)

    def latest(self) -> ValuationInputs:
        return self.on(latest_position_date(self.positions))


def latest_position_date(positions: DataFrame) -> Column:
    """Return the latest position date as a scalar subquery that Spark pushes into Parquet scans."""
    return positions.agg(F.max("position_date")).scalar()


def get_latest_positions(positions: DataFrame) -> DataFrame:
    return positions.where(col("position_date") == latest_position_date(positions))


def usd_rates(
    fx_rates: DataFrame, currency_col: str, date_col: str, rate_col: str = "usd_rate"
) -> DataFrame:
    """Return direct FX rates to USD, with columns renamed to match the caller's join keys."""
    direct_rates = fx_rates.where(col("to_currency") == USD)
    return direct_rates.select("from_currency", "rate_date", "rate").toDF(
        currency_col, date_col, rate_col
    )


def attach_fx(prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Join each price to the same-day FX rate from its currency to USD.

    ``usd_rate`` is the quoted rate or null, and ``fx_to_usd`` defaults to 1. The date column is
    renamed to ``position_date`` for the join to positions.
    """
    close_prices = prices.select(
        "instrument_id", "price_date", "close_price", "currency"
    ).toDF(*INSTRUMENT_DAY_KEY, "close_price", "price_currency")
    join_keys = ["price_currency", "position_date"]
    return close_prices.join(usd_rates(fx_rates, *join_keys), join_keys, "left").select(
        *close_prices.columns,
        "usd_rate",
        coalesce("usd_rate", lit(1)).alias("fx_to_usd"),
    )


def build_quotes(book: ValuationInputs) -> DataFrame:
    """Return the price, FX rate and attributes of each known instrument per price date."""
    instruments = book.instruments.select(
        "instrument_id", "ticker", "instrument_name", "asset_class"
    )
    return attach_fx(book.prices, book.fx_rates).join(instruments, "instrument_id")


def attach_prices(
    book: ValuationInputs, quotes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join positions to ``quotes``, which must have at most one row per price."""
    return lookup_join(
        book.positions, quotes, INSTRUMENT_DAY_KEY, how, sized_like=[book.prices]
    )


def value_positions(book: ValuationInputs, how: str = "inner") -> DataFrame:
    """Add quote columns and ``nav_usd`` to positions; a left join keeps unmatched positions.

    Funds are not joined here, so per-fund queries can defer that join until after aggregation.
    """
    nav_usd = line_value("quantity", "close_price", "fx_to_usd")
    return attach_prices(book, build_quotes(book), how).withColumn("nav_usd", nav_usd)


def by_fund_day(rows: DataFrame, book: ValuationInputs) -> DataFrame:
    """Partition ``rows`` (one per position in ``book``) for aggregation by fund and date.

    A fund's lines are distributed by instrument, so on large inputs a partial aggregation before
    the shuffle would hold nearly as many groups as there are lines.
    """
    return spread(rows, tasks_for_sources(book.positions), *FUND_DAY_KEY)


def of_known_funds(rows: DataFrame, funds: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with a matching fund and add the given fund columns."""
    return parent_join(rows, funds.select("fund_id", *columns), "fund_id")


def lines(book: ValuationInputs, *fund_columns: str) -> DataFrame:
    """Return all valuation lines with their IDs, quote columns and ``nav_usd``.

    If the funds table is too large to broadcast, it is joined first, while rows are narrow, so
    the output keeps the evenly sized partitions of the valuation step.
    """
    funds = book.funds.select("fund_id", *fund_columns)
    if is_broadcastable(funds):
        return of_known_funds(value_positions(book), funds, *fund_columns)
    return value_positions(
        replace(book, positions=parent_join(book.positions, funds, "fund_id"))
    )


def compute_daily_nav(book: ValuationInputs) -> DataFrame:
    """Return the daily NAV view: all valuation lines, with business codes and names."""
    return lines(book, "fund_code", "fund_name").select(
        "fund_code",
        "fund_name",
        "position_date",
        "ticker",
        "instrument_name",
        "asset_class",
        "quantity",
        "close_price",
        "price_currency",
        "fx_to_usd",
        "nav_usd",
    )


def register_nav_view(book: ValuationInputs) -> DataFrame:
    """Create or replace the ``v_daily_nav`` temp view and return its DataFrame."""
    nav_df = compute_daily_nav(book)
    nav_df.createOrReplaceTempView(NAV_VIEW)
    return nav_df


def register_views(tables: Tables) -> DataFrame:
    """Register the nine stored tables and the daily NAV as temp views; return the daily NAV."""
    for spec in STORED:
        tables.read(spec).createOrReplaceTempView(spec.name)
    return register_nav_view(ValuationInputs.of(tables))
