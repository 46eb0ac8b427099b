"""Investment limit monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, isnull, lead, row_number

from fundlake.functions.money import share
from fundlake.market.prices import CASH
from fundlake.operators.ranking import get_top_n_per_group
from fundlake.portfolio.history import HOLDING_KEY
from fundlake.session import checkpoint
from fundlake.valuation.lines import (
    FUND_DAY_KEY,
    ValuationInputs,
    of_known_funds,
    value_positions,
)


def concentration_breaches(inputs: ValuationInputs, percent: int) -> DataFrame:
    """Find periods in which a security exceeds ``percent`` of its fund's long exposure.

    Cash is included in the fund total but is never in breach. Only days on which the fund has
    long positions are considered, so a missing snapshot does not end a breach period. A period is
    ``still_open`` if it includes the fund's last such day.

    At most 100 / ``percent`` positions per fund and day can be in breach, so only that many of
    the largest are shuffled for the join with the fund totals, regardless of fund size.
    """
    if percent <= 0:
        raise ValueError("The limit must be a positive percentage")
    is_cash = col("asset_class").eqNullSafe(CASH).alias("is_cash")
    valued_positions = value_positions(inputs).select(
        *FUND_DAY_KEY, "instrument_id", "nav_usd", is_cash
    )
    long_positions = checkpoint(valued_positions.where("nav_usd > 0"))
    fund_window = Window.partitionBy("fund_id").orderBy("position_date")
    daily_totals = (
        long_positions.groupBy(*FUND_DAY_KEY)
        .agg(F.sum("nav_usd").alias("long_usd"))
        .withColumn("day_number", row_number().over(fund_window))
        .withColumn("is_last", isnull(lead("position_date").over(fund_window)))
    )
    # Gaps and islands: the difference between the row numbers is constant within a breach period.
    breach_number = row_number().over(
        Window.partitionBy(*HOLDING_KEY).orderBy("position_date")
    )
    return (
        get_top_n_per_group(
            long_positions.where("NOT is_cash"),
            FUND_DAY_KEY,
            [desc("nav_usd")],
            100 // percent,
        )
        .join(daily_totals, FUND_DAY_KEY)
        .where(col("nav_usd") * 100 > col("long_usd") * percent)
        .withColumn("weight", share("nav_usd", "long_usd"))
        .withColumn("spell", col("day_number") - breach_number)
        .groupBy(*HOLDING_KEY, "spell")
        .agg(
            F.min("position_date").alias("first_date"),
            F.max("position_date").alias("last_date"),
            count("*").alias("breach_days"),
            F.max("weight").alias("peak_weight"),
            bool_or("is_last").alias("still_open"),
        )
        .drop("spell")
        .transform(of_known_funds, inputs.funds)
    )
