"""Fund-of-funds holdings and look-through allocation, including circular holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from fundlake.functions.money import share
from fundlake.operators import union_all
from fundlake.operators.graph import compute_shortest_path_lengths
from fundlake.operators.joins import splittable
from fundlake.session import written
from fundlake.valuation.lines import (
    ValuationInputs,
    get_latest_positions,
    of_known_funds,
    value_positions,
)


def find_fund_instruments(instruments: DataFrame, funds: DataFrame) -> DataFrame:
    """Match instruments to funds by ISIN, returning the matched fund as ``held_fund_id``."""
    issuers = funds.groupBy("isin").agg(F.min("fund_id").alias("held_fund_id"))
    return instruments.join(splittable(issuers), "isin").select(
        "instrument_id", "held_fund_id"
    )


def fund_holding_chains(
    positions: DataFrame, instruments: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return each fund's direct and indirect fund holdings on the latest position date."""
    long_positions = get_latest_positions(positions).where("quantity > 0")
    edges = of_known_funds(
        long_positions.join(find_fund_instruments(instruments, funds), "instrument_id"),
        funds,
    )
    edge_key = ["fund_id", "held_fund_id"]
    paths = compute_shortest_path_lengths(
        edges.select(*edge_key).toDF("source", "target")
    ).toDF(*edge_key, "depth")
    reverse_paths = paths.select("held_fund_id", "fund_id", "depth").toDF(
        *edge_key, "depth_back"
    )
    return paths.join(reverse_paths, edge_key, "left").select(
        *edge_key, "depth", isnotnull("depth_back").alias("circular")
    )


def look_through_allocation(inputs: ValuationInputs, levels: int = 5) -> DataFrame:
    """Compute each fund's asset allocation on the latest date, expanding held funds recursively.

    Expansion stops at a depth of ``levels``, so it terminates even with circular holdings. Fund
    units that remain after the last level are allocated to their own asset class.
    """
    exposures = written(
        value_positions(inputs.latest())
        .where("nav_usd > 0")
        .join(
            find_fund_instruments(inputs.instruments, inputs.funds),
            "instrument_id",
            "left",
        )
        .groupBy("fund_id", "asset_class", "held_fund_id")
        .agg(F.sum("nav_usd").alias("value"))
        .transform(of_known_funds, inputs.funds)
    )
    totals = splittable(exposures.groupBy("fund_id").agg(F.sum("value").alias("total")))
    weights = written(
        exposures.join(totals, "fund_id")
        .join(totals.toDF("held_fund_id", "held_total"), "held_fund_id", "left")
        .withColumn("weight", share("value", "total"))
    )
    is_expandable = isnotnull("held_total")
    fund_weights = weights.where(is_expandable).drop("asset_class")
    leaf_weights = weights.where(~is_expandable)

    def sum_by_asset_class(*dfs: DataFrame) -> DataFrame:
        combined = union_all(
            df.select("fund_id", "asset_class", "weight") for df in dfs
        )
        return combined.groupBy("fund_id", "asset_class").agg(
            F.sum("weight").alias("weight")
        )

    allocation = sum_by_asset_class(weights)
    for _ in range(levels):
        held_allocation = allocation.toDF("held_fund_id", "asset_class", "inner_weight")
        expanded_weights = fund_weights.join(
            held_allocation, "held_fund_id"
        ).withColumn("weight", expr("weight * inner_weight"))
        allocation = sum_by_asset_class(leaf_weights, expanded_weights)
    return allocation.where("weight > 0")
