"""Cross rates to USD for currencies that have no direct quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, min_by, struct

from fundlake.functions.money import USD
from fundlake.operators.joins import splittable
from fundlake.session import checkpoint
from fundlake.valuation.lines import usd_rates

_CURRENCY_DAY = ["currency", "price_date"]


def _build_rate_edges(fx_rates: DataFrame) -> DataFrame:
    """Return the daily rate from ``currency`` to ``via``, falling back to the inverse quote."""
    quotes = fx_rates.where("rate > 0 AND from_currency <> to_currency")
    columns = [*_CURRENCY_DAY, "via", "step_rate", "inverted"]
    rate = col("rate").cast("double")
    direct_edges = quotes.select(
        "from_currency", "rate_date", "to_currency", rate, lit(False)
    )
    inverse_edges = quotes.select(
        "to_currency", "rate_date", "from_currency", 1 / rate, lit(True)
    )
    return (
        direct_edges.union(inverse_edges)
        .toDF(*columns)
        .where(col("currency") != USD)
        .groupBy(*_CURRENCY_DAY, "via")
        .agg(min_by("step_rate", "inverted").alias("step_rate"))
    )


def chains_to_usd(fx_rates: DataFrame) -> DataFrame:
    """Find the shortest chain of same-day quotes from each currency to USD.

    Runs a breadth-first search from USD, one hop per iteration, for all days at once. Each currency
    extends the chain of its frontier neighbour with the lowest code, so ties between shortest
    chains are broken lexicographically.
    """
    edges = checkpoint(_build_rate_edges(fx_rates))
    frontier = edges.where(col("via") == USD).select(
        *_CURRENCY_DAY,
        lit(1).alias("hops"),
        concat_ws(">", "currency", "via").alias("chain"),
        col("step_rate").alias("fx_to_usd"),
    )
    chains = recently_visited = frontier
    while not frontier.isEmpty():
        extended_chain = struct(
            (col("hops") + 1).alias("hops"),
            concat_ws(">", "currency", "chain").alias("chain"),
            (col("step_rate") * col("fx_to_usd")).alias("fx_to_usd"),
        )
        # Edges are bidirectional, so any visited neighbour is in one of the last two frontiers.
        next_frontier = checkpoint(
            edges.join(
                frontier.withColumnRenamed("currency", "via"), ["via", "price_date"]
            )
            .join(recently_visited, _CURRENCY_DAY, "anti")
            .groupBy(*_CURRENCY_DAY)
            .agg(min_by(extended_chain, "via").alias("best"))
            .select(*_CURRENCY_DAY, "best.*")
        )
        chains = chains.union(next_frontier)
        recently_visited = frontier.union(next_frontier)
        frontier = next_frontier
    return chains


def fx_rate_chains(prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert prices that lack a positive direct rate to USD using the shortest chain."""
    direct_rates = usd_rates(fx_rates.where("rate > 0"), *_CURRENCY_DAY)
    return (
        prices.where(col("currency") != USD)
        .join(direct_rates, _CURRENCY_DAY, "anti")
        .transform(splittable)
        .join(chains_to_usd(fx_rates), _CURRENCY_DAY, "left")
        .selectExpr(
            "price_id",
            "hops",
            "chain",
            "fx_to_usd",
            "close_price * fx_to_usd close_usd",
        )
    )
