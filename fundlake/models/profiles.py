"""Return profiles: each instrument's daily returns as an L2-normalised vector."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from fundlake.functions import ColumnOrName
from fundlake.market.returns import clipped_returns
from fundlake.session import checkpoint


@dataclass(frozen=True)
class Profiles:
    """``count`` rows of ``(instrument_id, return_count, profile)``, one profile element per day."""

    rows: DataFrame
    days: list[date]
    count: int


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def build_return_profiles(prices: DataFrame, min_returns: int = 30) -> Profiles:
    """Build profiles for instruments with enough returns, not all zero; zero-fill missing days."""
    days = sorted(day for (day,) in prices.select("price_date").distinct().collect())
    calendar = prices.sparkSession.createDataFrame(
        enumerate(days, 1), "place int, price_date date"
    )
    entry = struct("place", col("daily_return").alias("value"))
    sparse_returns = (
        clipped_returns(prices)
        .join(broadcast(calendar), "price_date")
        .select("instrument_id", entry.alias("entry"))
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("return_count"),
            expr("sqrt(sum(entry.value * entry.value))").alias("length"),
            sort_array(collect_list("entry")).alias("entries"),
        )
        .where((col("return_count") >= min_returns) & (col("length") > 0))
    )

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def pad_and_normalise(entry: Column, index: Column) -> Column:
        previous_position = coalesce(get("entries", index - 1)["place"], lit(0))
        gap = entry["place"] - previous_position - 1
        return array_append(zeros(gap), entry["value"] / col("length"))

    profile = concat(
        flatten(transform("entries", pad_and_normalise)),
        zeros(len(days) - element_at("entries", -1)["place"]),
    )
    dense_profiles = checkpoint(
        sparse_returns.select("instrument_id", "return_count", profile.alias("profile"))
    )
    return Profiles(dense_profiles, days, dense_profiles.count())
