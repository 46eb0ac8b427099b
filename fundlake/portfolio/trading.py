"""Compute per-lot gains and fund turnover from implied trades.

Snapshots don't record execution prices, so trades are valued like positions: at the close price
and FX rate of the date they appear on. Cash is excluded because it only settles trades.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    stack,
    when,
)

from fundlake.functions.money import line_value, share, sum_or_zero
from fundlake.functions.times import month_start
from fundlake.market.prices import securities
from fundlake.operators.fifo import match_fifo_lots
from fundlake.operators.joins import splittable
from fundlake.portfolio.history import (
    HOLDING_KEY,
    implied_trades,
    compute_quantity_changes,
)
from fundlake.schema import POSITIONS
from fundlake.session import checkpoint
from fundlake.valuation.lines import (
    INSTRUMENT_DAY_KEY,
    ValuationInputs,
    latest_position_date,
    of_known_funds,
    value_positions,
)
from fundlake.valuation.nav import last_known_quotes


def compute_holding_lots(inputs: ValuationInputs) -> DataFrame:
    """Split each fund's securities into FIFO lots with their cost, value and gain in USD.

    A fund's first snapshot opens its initial lots. Short lots have a negative quantity, and a trade
    from long to short closes one side and opens the other. Open lots (null ``closed_date``) are
    valued on the latest position date. Missing prices and FX rates are forward-filled.
    """

    def compute_side_delta(sign: int) -> Column:
        after, before = (
            col(f"quantity_{suffix}") * sign for suffix in ("after", "before")
        )
        return greatest(after, lit(0)) - greatest(before, lit(0))

    side_deltas = stack(
        lit(2), lit(1), compute_side_delta(1), lit(-1), compute_side_delta(-1)
    ).alias("sign", "units")
    quantity_changes = (
        compute_quantity_changes(inputs.positions)
        .join(securities(inputs.instruments), "instrument_id", "semi")
        .transform(of_known_funds, inputs.funds)
        .transform(splittable)
        .select(*HOLDING_KEY, "trade_date", side_deltas)
    )
    lots = checkpoint(
        match_fifo_lots(
            quantity_changes, [*HOLDING_KEY, "sign"], "trade_date", "units"
        ).select(
            *HOLDING_KEY,
            col("entered").alias("opened_date"),
            col("left").alias("closed_date"),
            expr("sign * units")
            .cast(POSITIONS.field("quantity").type)
            .alias("quantity"),
            coalesce("left", latest_position_date(inputs.positions)).alias(
                "valued_date"
            ),
        )
    )
    quote_dates = explode(array("opened_date", "valued_date")).alias("position_date")
    quotes = last_known_quotes(
        lots.select("instrument_id", quote_dates), inputs.prices, inputs.fx_rates
    )

    def add_usd_value(df: DataFrame, date_column: str, output_column: str) -> DataFrame:
        return (
            df.withColumn("position_date", col(date_column))
            .join(quotes, INSTRUMENT_DAY_KEY, "left")
            .select(
                *df.columns,
                line_value("quantity", "close_price", "fx_to_usd").alias(output_column),
            )
        )

    return (
        lots.transform(add_usd_value, "opened_date", "cost_usd")
        .transform(add_usd_value, "valued_date", "value_usd")
        .withColumn("gain_usd", expr("value_usd - cost_usd"))
        .drop("valued_date")
    )


def compute_fund_turnover(inputs: ValuationInputs) -> DataFrame:
    """Aggregate purchases and sales of securities for each fund and month that has a NAV.

    ``turnover`` is the lesser of the two divided by average daily NAV, which excludes trading
    driven by inflows or redemptions. It is null unless the average NAV is positive.
    """
    month = month_start("position_date").alias("month_start")
    value = col("nav_usd")
    trades = (
        implied_trades(inputs.positions)
        .join(securities(inputs.instruments), "instrument_id", "semi")
        .selectExpr(
            *HOLDING_KEY,
            "trade_date AS position_date",
            "quantity_after - quantity_before AS quantity",
        )
    )
    monthly_trades = (
        value_positions(replace(inputs, positions=trades), "left")
        .groupBy("fund_id", month)
        .agg(
            count("*").alias("trade_count"),
            count_if(value.isNull()).alias("unpriced_trades"),
            sum_or_zero(when(col("quantity") > 0, value)).alias("bought_usd"),
            sum_or_zero(when(col("quantity") < 0, -value)).alias("sold_usd"),
        )
    )
    # Count distinct days with a bitmask (one bit per day of the month) to avoid a shuffle by day.
    day_count = expr("bit_count(bit_or(shiftleft(1L, day(position_date))))")
    monthly_nav = (
        value_positions(inputs)
        .groupBy("fund_id", month)
        .agg(share(F.sum(value), day_count).alias("average_nav_usd"))
        .transform(of_known_funds, inputs.funds)
    )
    turnover = share(least("bought_usd", "sold_usd"), "average_nav_usd")
    return (
        monthly_nav.join(monthly_trades, ["fund_id", "month_start"], "left")
        .fillna(0)
        .withColumn("turnover", when(col("average_nav_usd") > 0, turnover))
    )
