"""Build daily position snapshots and derive validity intervals and trades from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    stack,
    when,
)

from fundlake.operators.gaps import find_series_gaps
from fundlake.operators.ids import assign_ids, expand_daily_from_ids
from fundlake.schema import POSITIONS
from fundlake.valuation.lines import FUND_DAY_KEY, latest_position_date

HOLDING_KEY = ["fund_id", "instrument_id"]


def get_valid_holdings(
    holdings: DataFrame, funds: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Deduplicate holdings to one row per known fund and instrument.

    Keeps the first quantity, by ``holding_id``, that can be cast to the position quantity type.
    """
    quantity = col("quantity").try_cast(POSITIONS.field("quantity").type)
    return (
        holdings.where(quantity.isNotNull())
        .groupBy("fund_code", "ticker")
        .agg(min_by(quantity, "holding_id").alias("quantity"))
        .join(funds.select("fund_code", "fund_id"), "fund_code")
        .join(instruments.select("ticker", "instrument_id"), "ticker")
        .select(*HOLDING_KEY, "quantity")
    )


def build_position_snapshots(
    valid_holdings: DataFrame, last_day: date, days: int
) -> DataFrame:
    """Expand each valid holding into one position per calendar day of the rolling window."""
    return on_every_day(assign_position_ids(valid_holdings), last_day, days)


def assign_position_ids(valid_holdings: DataFrame) -> DataFrame:
    return assign_ids(valid_holdings, "position_id", HOLDING_KEY)


def on_every_day(numbered: DataFrame, last_day: date, days: int) -> DataFrame:
    daily_positions = expand_daily_from_ids(
        numbered, "position_id", "position_date", last_day, days
    )
    return daily_positions.select(*POSITIONS.columns)


def find_missing_snapshots(positions: DataFrame) -> DataFrame:
    """Find ranges of position dates on which a fund with earlier positions has no snapshot."""
    return find_series_gaps(positions.select(*FUND_DAY_KEY).distinct(), *FUND_DAY_KEY)


def _find_interval_boundaries(positions: DataFrame) -> DataFrame:
    """Return positions that start or end a run of consecutive days with the same quantity."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("position_date")

    def is_boundary(offset: int) -> Column:
        adjacent_date, adjacent_quantity = (
            lag(c, offset).over(holding_window) for c in ("position_date", "quantity")
        )
        same_interval = (datediff("position_date", adjacent_date) == offset) & (
            col("quantity") == adjacent_quantity
        )
        return ~same_interval.eqNullSafe(True)

    flagged = positions.withColumns(
        {"opens": is_boundary(1), "closes": is_boundary(-1)}
    )
    return flagged.where("opens OR closes")


def position_intervals(positions: DataFrame) -> DataFrame:
    """Collapse each holding's consecutive days with the same quantity into validity intervals."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("position_date")
    next_boundary_date = lead("position_date").over(holding_window)
    valid_to = when(col("closes"), col("position_date")).otherwise(next_boundary_date)
    return (
        _find_interval_boundaries(positions)
        .withColumn("valid_to", valid_to)
        .where("opens")
        .select(
            *HOLDING_KEY,
            col("position_date").alias("valid_from"),
            "valid_to",
            "quantity",
            (col("valid_to") == latest_position_date(positions)).alias("is_current"),
        )
    )


def compute_quantity_changes(positions: DataFrame) -> DataFrame:
    """Compute quantity changes between each fund's consecutive snapshots.

    ``previous_date`` is null for a fund's first snapshot. Quantity is constant within an interval,
    so only the boundaries are needed: a start gives ``quantity_after`` on its own date, and an
    end gives ``quantity_before`` on the fund's next snapshot date.
    """
    fund_window = Window.partitionBy("fund_id").orderBy("position_date")
    snapshots = (
        positions.select(*FUND_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "earlier": lag("position_date").over(fund_window),
                "later": lead("position_date").over(fund_window),
            }
        )
    )
    position_date = col("position_date")
    quantity = col("quantity")
    zero = lit(0).cast("decimal(20,6)")
    boundary_events = stack(
        lit(2),
        *(col("opens"), col("earlier"), position_date, zero, quantity),
        *(col("closes"), position_date, col("later"), quantity, zero),
    ).alias("applies", "previous_date", "trade_date", "before", "after")
    return (
        _find_interval_boundaries(positions)
        .join(snapshots, FUND_DAY_KEY)
        .select(*HOLDING_KEY, boundary_events)
        .where("applies AND trade_date IS NOT NULL")
        .groupBy(*HOLDING_KEY, "trade_date", "previous_date")
        .agg(
            F.sum("before").cast("decimal(20,6)").alias("quantity_before"),
            F.sum("after").cast("decimal(20,6)").alias("quantity_after"),
        )
        .where("quantity_before <> quantity_after")
    )


def implied_trades(positions: DataFrame) -> DataFrame:
    """Derive and classify trades from the changes between each fund's consecutive snapshots."""
    before = col("quantity_before")
    after = col("quantity_after")
    trade_type = (
        when(before == 0, "OPEN")
        .when(after == 0, "CLOSE")
        .when(after > before, "BUY")
        .otherwise("SELL")
    )
    trades = compute_quantity_changes(positions).where(isnotnull("previous_date"))
    return trades.withColumn("trade_type", trade_type)
