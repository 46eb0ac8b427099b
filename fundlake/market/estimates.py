"""Impute closing prices for days on which an instrument has no price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, date_add, expr, isnotnull, struct

from fundlake.market.returns import clipped_returns
from fundlake.operators.joins import splittable
from fundlake.session import checkpoint


def missing_price_estimate(
    prices: DataFrame, instruments: DataFrame, min_returns: int = 20
) -> DataFrame:
    """Estimate a missing close from the previous day's close and the beta-scaled peer return.

    Peers share an asset class and exchange. Their returns are averaged, avoiding a pairwise join.
    """
    peer_groups = instruments.select(
        "instrument_id", struct("asset_class", "exchange").alias("peers")
    )
    returns = checkpoint(clipped_returns(prices).join(peer_groups, "instrument_id"))
    join_keys = ["peers", "price_date"]
    peer_returns = splittable(
        returns.groupBy(*join_keys).agg(avg("daily_return").alias("move"))
    )
    betas = (
        returns.join(peer_returns, join_keys)
        .groupBy("instrument_id", "peers")
        .agg(
            count("*").alias("days"),
            expr("try_divide(sum(daily_return * move), sum(move * move))").alias(
                "beta"
            ),
        )
        .where((col("days") >= min_returns) & isnotnull("beta"))
    )
    missing_prices = (
        prices.where("close_price > 0")
        .withColumn("price_date", date_add("price_date", 1))
        .join(prices, ["instrument_id", "price_date"], "anti")
    )
    return (
        missing_prices.join(betas, "instrument_id")
        .join(peer_returns, join_keys)
        .selectExpr(
            "instrument_id",
            "price_date",
            "beta",
            "close_price * (1 + beta * move) AS estimated_close",
            "currency",
        )
    )
