"""Approximate data profiling. Each task emits fixed-size sketches, so data skew adds no cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from fundlake.functions.money import LINE_AMOUNT
from fundlake.functions.times import month_start
from fundlake.session import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The count error is at most 3.5 / 4096 of the total row count.
_TRACKED_ITEMS = 3000
# The rank error is at most 1 / 2000 of the group size.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# Doubles preserve cent precision below this amount.
_MAX_EXACT_IN_DOUBLE = 1e13


def estimate_distinct_holdings(positions: DataFrame) -> DataFrame:
    """Estimate distinct fund, instrument and holding counts per day, month and year.

    Daily HyperLogLog sketches are built once, then merged for the monthly and yearly estimates.
    """
    keys_by_metric = {
        "fund_count": col("fund_id"),
        "instrument_count": col("instrument_id"),
        "holding_count": xxhash64("fund_id", "instrument_id"),
    }
    daily_sketches = (
        positions.where("quantity <> 0")
        .groupBy("position_date")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, _HLL_BITS).alias(name)
                for name, key in keys_by_metric.items()
            ),
        )
    )
    periods = expr(
        "stack(3, 'DAY', position_date, 'MONTH', trunc(position_date, 'month'), "
        "'YEAR', trunc(position_date, 'year')) AS (period, period_start)"
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Find the values in each of ``columns`` that occur in about 1% or more of the rows.

    The 0.9% threshold leaves a margin wider than the sketch's error bound, so no value with a
    frequency of at least 1% is missed.
    """
    top_k_entries = ", ".join(
        f"'{table_name}.{name}', approx_top_k(`{name}`, 200, {_TRACKED_ITEMS})"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS table_rows", f"map({top_k_entries}) AS frequent")
        .selectExpr("explode(frequent) AS (key_column, items)", "table_rows")
        .selectExpr(
            "key_column", "inline(items) AS (key_value, estimated_rows)", "table_rows"
        )
        .where("estimated_rows >= 0.009 * table_rows")
    )


def estimate_line_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line values per month and asset class.

    Each estimate is an actual value from its group. The sketch stores doubles, which can lose cent
    precision from ten trillion up, so exact values are looked up only if an estimate is that large.
    """
    group_key = struct(month_start("position_date").alias("month_start"), "asset_class")
    line_values = lines.select(
        group_key.alias("group"), "nav_usd", expr("double(nav_usd) AS inexact")
    )
    quantiles = percentile_approx(
        "inexact", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    group_quantiles = checkpoint(
        line_values.groupBy("group").agg(
            count("*").alias("line_count"), quantiles.alias("estimates")
        )
    )
    estimates = {name: col("estimates")[index] for index, name in enumerate(_QUANTILES)}
    if group_quantiles.where(
        exists("estimates", lambda x: F.abs(x) >= _MAX_EXACT_IN_DOUBLE)
    ).isEmpty():
        decimal_quantiles = group_quantiles.withColumns(
            {n: x.cast(LINE_AMOUNT) for n, x in estimates.items()}
        )
    else:
        matching_values = {
            name: when(col("inexact") == estimate, col("nav_usd"))
            for name, estimate in estimates.items()
        }
        decimal_quantiles = (
            line_values.join(group_quantiles, "group")
            .groupBy("group", "line_count")
            .agg(*(F.min(value).alias(name) for name, value in matching_values.items()))
        )
    return decimal_quantiles.select("group.*", "line_count", *_QUANTILES)
