"""Exposure by asset class, currency, instrument and holding.

Valuation lines are aggregated incrementally within each task, or limited to the top N before the
shuffle by fund, so a task holds only a few rows in memory even for a very large fund.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, expr, grouping, struct, when

from fundlake.functions.money import share, total, sum_or_zero
from fundlake.functions.times import month_start
from fundlake.operators.joins import splittable
from fundlake.operators.pruning import build_exact_day_filter
from fundlake.operators.ranking import get_top_n_per_group
from fundlake.schema import INSTRUMENTS
from fundlake.session import checkpoint, written
from fundlake.valuation.lines import (
    FUND_DAY_KEY,
    INSTRUMENT_DAY_KEY,
    ValuationInputs,
    by_fund_day,
    lines,
    of_known_funds,
    value_positions,
)


def asset_allocation(inputs: ValuationInputs) -> DataFrame:
    """Pivot each fund's daily NAV by asset class, grouping undeclared classes in ``other_usd``."""
    classes = INSTRUMENTS.field("asset_class").listed
    asset_class = col("asset_class")
    nav = col("nav_usd")
    by_class = (
        value_positions(inputs)
        .transform(by_fund_day, inputs)
        .groupBy(
            *FUND_DAY_KEY,
            when(asset_class.isin(*classes), asset_class).alias("asset_class"),
        )
        .agg(F.sum("nav_usd").alias("nav_usd"))
    )
    daily_allocation = by_class.groupBy(*FUND_DAY_KEY).agg(
        *(
            sum_or_zero(when(asset_class == name, nav)).alias(f"{name.lower()}_usd")
            for name in classes
        ),
        sum_or_zero(when(asset_class.isNull(), nav)).alias("other_usd"),
        total("nav_usd").alias("nav_usd"),
    )
    return of_known_funds(daily_allocation, inputs.funds).withColumns(
        {
            "equity_weight": share("equity_usd", "nav_usd"),
            "cash_weight": share("cash_usd", "nav_usd"),
        }
    )


def currency_exposure(inputs: ValuationInputs) -> DataFrame:
    """Compute long, short and net exposure per fund, day and pricing currency."""
    nav = col("nav_usd")
    by_currency = (
        value_positions(inputs)
        .transform(by_fund_day, inputs)
        .groupBy(*FUND_DAY_KEY, "price_currency")
        .agg(
            sum_or_zero(when(nav > 0, nav)).alias("long_usd"),
            sum_or_zero(when(nav < 0, nav)).alias("short_usd"),
        )
    )
    gross = expr("long_usd - short_usd")
    exposures = by_currency.withColumns(
        {
            "net_usd": expr("long_usd + short_usd"),
            "gross_share": share(
                gross, F.sum(gross).over(Window.partitionBy(*FUND_DAY_KEY))
            ),
        }
    )
    return of_known_funds(exposures, inputs.funds)


def instrument_exposure(inputs: ValuationInputs) -> DataFrame:
    """Compute daily exposure to each instrument across all funds and find its largest holder."""
    abs_nav = F.abs("nav_usd")
    return (
        lines(inputs)
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(
            count("*").alias("fund_count"),
            F.sum("quantity").cast("decimal(38,6)").alias("net_quantity"),
            total("nav_usd").alias("net_usd"),
            total(abs_nav).alias("gross_usd"),
            F.min(struct(-abs_nav, "fund_id"))["fund_id"].alias("largest_fund_id"),
        )
    )


def assets_rollup(inputs: ValuationInputs) -> DataFrame:
    """Aggregate daily assets by fund type and asset class, with subtotals and a grand total.

    Asset classes are rolled up per fund first. Each fund then has one row in every group it
    belongs to, which avoids a distinct count of funds over the valuation lines.
    """
    by_class = (
        value_positions(inputs)
        .transform(by_fund_day, inputs)
        .groupBy(*FUND_DAY_KEY, "asset_class")
        .agg(count("*").alias("line_count"), F.sum("nav_usd").alias("nav_usd"))
    )
    sums = F.sum("line_count").alias("line_count"), total("nav_usd").alias("nav_usd")
    class_keys = [*FUND_DAY_KEY, "asset_class"]
    by_fund = by_class.groupingSets([class_keys, FUND_DAY_KEY], *class_keys).agg(
        (grouping("asset_class") == 0).alias("by_class"), *sums
    )
    base_keys = ["position_date", "by_class", "asset_class"]
    fund_type_keys = [*base_keys, "fund_type"]
    group_level = (
        when(col("by_type") & col("by_class"), "BOTH")
        .when(col("by_type"), "TYPE")
        .when(col("by_class"), "CLASS")
        .otherwise("TOTAL")
    )
    return (
        of_known_funds(by_fund, inputs.funds, "fund_type")
        .groupingSets([fund_type_keys, base_keys], *fund_type_keys)
        .agg(
            (grouping("fund_type") == 0).alias("by_type"),
            count("*").alias("fund_count"),
            *sums,
        )
        .select(
            "position_date",
            group_level.alias("group_level"),
            "fund_type",
            "asset_class",
            "line_count",
            "fund_count",
            "nav_usd",
        )
    )


def _get_month_end_lines(inputs: ValuationInputs) -> DataFrame:
    """Return positive valuation lines from the latest date that has any, per fund and month.

    For most funds this is the month's last position date, so those dates are valued first.
    The full month is valued only as a fallback, for funds with no positive lines on that date.
    """
    month = month_start("position_date")
    max_date = F.max("position_date").alias("position_date")
    keys = ["fund_id", "month"]
    inputs = replace(
        inputs,
        positions=inputs.positions.where("quantity <> 0").withColumn("month", month),
    )

    def get_positive_lines(subset: ValuationInputs) -> DataFrame:
        positive_lines = value_positions(subset).where("nav_usd > 0")
        return checkpoint(
            positive_lines.select(*FUND_DAY_KEY, "month", "instrument_id", "nav_usd")
        )

    fund_months = written(inputs.positions.groupBy(*keys).agg(max_date))
    month_ends = [
        day for _, day in fund_months.groupBy("month").agg(max_date).collect()
    ]
    month_end_df = get_positive_lines(inputs.dated(build_exact_day_filter(month_ends)))
    matched_keys = month_end_df.select(*keys).distinct()
    unmatched_keys = written(fund_months.select(*keys).join(matched_keys, keys, "anti"))
    fallback_df = get_positive_lines(
        replace(inputs, positions=inputs.positions.join(unmatched_keys, keys, "semi"))
    )
    last_dates = fallback_df.groupBy(*keys).agg(max_date).select(*FUND_DAY_KEY)
    return month_end_df.unionByName(
        fallback_df.join(splittable(last_dates), FUND_DAY_KEY, "semi")
    )


def top_holdings(inputs: ValuationInputs, top_n: int = 10) -> DataFrame:
    """Return each fund's ``top_n`` positive holdings on the last date in each month it has any."""
    nav = col("nav_usd")
    holdings = _get_month_end_lines(inputs)
    totals = holdings.groupBy(*FUND_DAY_KEY).agg(F.sum(nav).alias("day_total"))
    running_total = F.sum(nav).over(
        Window.partitionBy(*FUND_DAY_KEY).orderBy("holding_rank")
    )
    return (
        get_top_n_per_group(
            holdings,
            FUND_DAY_KEY,
            [nav.desc(), asc("instrument_id")],
            top_n,
            "holding_rank",
        )
        .join(of_known_funds(totals, inputs.funds), FUND_DAY_KEY)
        .select(
            *FUND_DAY_KEY,
            "holding_rank",
            "instrument_id",
            nav,
            share(nav, "day_total").alias("weight"),
            share(running_total, "day_total").alias("cumulative_weight"),
        )
    )
