"""Fund returns excluding the effect of trades and cash flows, and related performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    date_add,
    greatest,
    isnotnull,
    lit,
    max_by,
    product,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
)

from fundlake.functions.money import to_scaled_integer, share
from fundlake.functions.times import month_start
from fundlake.market.returns import (
    DAYS_PER_YEAR,
    benchmark_returns,
    consecutive_usd_prices,
)
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import running_total
from fundlake.session import checkpoint
from fundlake.valuation.lines import FUND_DAY_KEY, INSTRUMENT_DAY_KEY, of_known_funds


def fund_returns(
    positions: DataFrame, prices: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute the next-day return of each day's positions, as ``fund_return`` on ``return_date``.

    Only instruments with a USD price on both days are included, and the fund's market value must
    be positive on both. Market values are summed exactly: in floating point, offsetting long and
    short positions could leave a tiny residual and produce an extreme return.
    """
    price_pairs = consecutive_usd_prices(prices, fx_rates).select(
        "instrument_id",
        col("position_date_before").alias("position_date"),
        col("usd_price_before").alias("opening"),
        col("usd_price").alias("closing"),
    )
    scaled_quantity = to_scaled_integer("quantity", 6)
    return (
        lookup_join(positions, price_pairs, INSTRUMENT_DAY_KEY, sized_like=[prices])
        .groupBy(*FUND_DAY_KEY)
        .agg(
            count("*").alias("instrument_count"),
            F.sum(scaled_quantity * col("opening")).alias("opening"),
            F.sum(scaled_quantity * col("closing")).alias("closing"),
        )
        .where("opening > 0 AND closing > 0")
        .select(
            "fund_id",
            date_add("position_date", 1).alias("return_date"),
            "instrument_count",
            (share("closing", "opening") - 1).alias("fund_return"),
        )
    )


def join_benchmark_returns(
    returns: DataFrame, funds: DataFrame, benchmark_values: DataFrame
) -> DataFrame:
    """Left join benchmark returns to the returns of known funds and add the excess return."""
    return (
        of_known_funds(returns, funds, "benchmark_code")
        .join(
            benchmark_returns(benchmark_values),
            ["benchmark_code", "return_date"],
            "left",
        )
        .selectExpr(
            *returns.columns,
            "benchmark_return",
            "fund_return - benchmark_return AS excess_return",
        )
    )


def compute_benchmark_risk(
    returns_with_benchmark: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute annualised volatility and tracking error, and beta, over days with both returns."""
    annualisation_factor = DAYS_PER_YEAR**0.5
    covariance = covar_samp("fund_return", "benchmark_return")
    return (
        returns_with_benchmark.where(isnotnull("benchmark_return"))
        .groupBy("fund_id")
        .agg(
            count("*").alias("day_count"),
            (stddev_samp("fund_return") * annualisation_factor).alias("volatility"),
            (stddev_samp("excess_return") * annualisation_factor).alias(
                "tracking_error"
            ),
            try_divide(covariance, var_samp("benchmark_return")).alias("beta"),
        )
        .where(col("day_count") >= min_days)
    )


def compute_drawdown(returns: DataFrame) -> DataFrame:
    """Compute each fund's final and peak cumulative return index, and its maximum drawdown."""
    cumulative_window = (
        Window.partitionBy("fund_id")
        .orderBy("return_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        returns.withColumn(
            "index", product(col("fund_return") + 1).over(cumulative_window)
        )
        .withColumn("peak", greatest(F.max("index").over(cumulative_window), lit(1.0)))
        .groupBy("fund_id")
        .agg(
            count("*").alias("return_days"),
            max_by("index", "return_date").alias("final_index"),
            F.max("peak").alias("peak_index"),
            F.min(col("index") / col("peak")).alias("worst_ratio"),
        )
    )


def rank_monthly_returns(
    returns: DataFrame, funds: DataFrame, min_days: int = 15
) -> DataFrame:
    """Rank known funds by compounded monthly growth within each fund type.

    Fund types can be heavily skewed, so ranks come from a running count over the distinct
    growth values instead of sorting each type's funds in a single task.
    """
    monthly_growth = (
        returns.groupBy("fund_id", month_start("return_date").alias("month_start"))
        .agg(
            count("*").alias("return_days"),
            product(col("fund_return") + 1).alias("growth"),
        )
        .where(col("return_days") >= min_days)
    )
    # Use a struct as the join key so that the join is null-safe on fund_type.
    rank_key = struct("month_start", "fund_type", (-F.round("growth", 8)).alias("lag"))
    keyed_growth = checkpoint(
        of_known_funds(monthly_growth, funds, "fund_type").withColumn("place", rank_key)
    )
    tie_counts = (
        keyed_growth.groupBy("place")
        .agg(count("*").alias("tied"))
        .select("*", "place.*")
    )
    ranks = running_total(
        tie_counts, ["month_start", "fund_type"], "lag", "tied", block=F.round("lag", 4)
    ).selectExpr(
        "place",
        "int(running_total - tied + 1) AS peer_rank",
        "group_total AS peer_count",
    )
    return keyed_growth.join(ranks, "place").select(
        "fund_id",
        "month_start",
        "fund_type",
        "return_days",
        "growth",
        "peer_rank",
        "peer_count",
    )
