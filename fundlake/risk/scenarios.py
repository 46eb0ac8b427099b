"""Scenario analysis of each fund's latest holdings: stress tests and value at risk."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from fundlake.functions.money import USD, share
from fundlake.market.prices import CASH
from fundlake.market.returns import USD_PRICE_UNIT, consecutive_usd_prices, usd_prices
from fundlake.operators.joins import lookup_join, salted_join
from fundlake.session import checkpoint
from fundlake.valuation.lines import (
    INSTRUMENT_DAY_KEY,
    ValuationInputs,
    attach_prices,
    latest_position_date,
    get_latest_positions,
    of_known_funds,
    build_quotes,
)

PRICE_SHOCKS = ("-0.015", "0", "0.015")
RATE_SHIFTS = ("-0.005", "0", "0.005")
BOND_SENSITIVITY = 0.3


def stress_test(
    inputs: ValuationInputs,
    price_shocks: Sequence[str] = PRICE_SHOCKS,
    rate_shifts: Sequence[str] = RATE_SHIFTS,
) -> DataFrame:
    """Compute each fund's NAV under every combination of price shock and FX rate shift.

    The stressed NAV is linear in the shock and in the shift, so four sums per fund cover all
    scenarios, and positions are read once regardless of the grid size.
    """

    def explode_scenarios(values: Sequence[str]) -> Column:
        return explode(
            lit([Decimal(value) for value in values]).cast("array<decimal(4,3)>")
        )

    inputs = inputs.latest()
    asset_class = col("asset_class")
    sensitivity = (
        when(asset_class == CASH, 0.0)
        .when(asset_class == "BOND", BOND_SENSITIVITY)
        .otherwise(1)
    )
    local_value = col("quantity").cast("double") * col("close_price")
    usd_value = local_value * col("fx_to_usd")
    fx_exposure = when(col("price_currency") == USD, 0.0).otherwise(local_value)
    fund_totals = (
        attach_prices(inputs, build_quotes(inputs))
        .groupBy("fund_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(usd_value).alias("unstressed"),
            F.sum(usd_value * sensitivity).alias("per_shock"),
            F.sum(fx_exposure).alias("per_shift"),
            F.sum(fx_exposure * sensitivity).alias("per_both"),
        )
    )
    stressed_nav = expr(
        "unstressed + price_shock * per_shock + fx_shift * (per_shift + price_shock * per_both)"
    )
    return (
        of_known_funds(fund_totals, inputs.funds)
        .withColumn("price_shock", explode_scenarios(price_shocks))
        .withColumn("fx_shift", explode_scenarios(rate_shifts))
        .select(
            "fund_id",
            "price_shock",
            "fx_shift",
            "line_count",
            stressed_nav.alias("nav_usd"),
        )
    )


def value_at_risk(
    positions: DataFrame, prices: DataFrame, fx_rates: DataFrame, percent: int = 95
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall by historical simulation.

    Losses are aggregated by fund and day first, so only one value per day is sorted for each
    fund, regardless of its size. Days on which none of its prices changed count as zero loss.
    """
    latest_prices = prices.where(col("price_date") == latest_position_date(positions))
    exposure = col("quantity") * (col("usd_price") * USD_PRICE_UNIT)
    exposures = checkpoint(
        lookup_join(
            get_latest_positions(positions),
            usd_prices(latest_prices, fx_rates),
            INSTRUMENT_DAY_KEY,
            sized_like=[prices],
        ).select("fund_id", "instrument_id", exposure.alias("exposure"))
    )
    daily_returns = checkpoint(
        consecutive_usd_prices(prices, fx_rates).select(
            *INSTRUMENT_DAY_KEY,
            (share("usd_price", "usd_price_before") - 1).alias("move"),
        )
    )
    losses = (
        salted_join(
            exposures,
            daily_returns.where("move <> 0"),
            "instrument_id",
            spread_by="fund_id",
        )
        .groupBy("fund_id", "position_date")
        .agg(expr("-sum(exposure * move)").alias("loss"))
        .groupBy("fund_id")
        .agg(collect_list("loss").alias("losses"))
    )
    day_count = col("days")
    daily_losses = coalesce("losses", array())
    sorted_losses = sort_array(
        concat(daily_losses, array_repeat(lit(0.0), day_count - size(daily_losses)))
    )
    var_rank = ceil(day_count * percent / 100).cast("int")
    return (
        exposures.groupBy("fund_id")
        .agg(F.sum("exposure").alias("exposure_usd"))
        .join(losses, "fund_id", "left")
        .withColumn(
            "days",
            daily_returns.agg(count_distinct("position_date").cast("int")).scalar(),
        )
        .withColumn(
            "worst", when(day_count > 0, F.slice(sorted_losses, var_rank, day_count))
        )
        .selectExpr(
            "fund_id",
            "exposure_usd",
            "worst[0] AS var_usd",
            "aggregate(worst, 0D, (sum, loss) -> sum + loss) / size(worst) AS shortfall_usd",
        )
    )
