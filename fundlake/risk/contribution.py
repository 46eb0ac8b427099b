"""Attribution of each fund's monthly return to its holdings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    product,
    when,
)

from fundlake.functions.money import to_scaled_integer, share
from fundlake.functions.times import month_start
from fundlake.market.returns import consecutive_usd_prices
from fundlake.operators.joins import lookup_join
from fundlake.operators.ranking import get_first_per_group
from fundlake.operators.sizing import repartition_skewed_keys
from fundlake.schema import FX_RATES, PRICES, TableSpec
from fundlake.session import written
from fundlake.valuation.lines import INSTRUMENT_DAY_KEY, ValuationInputs, of_known_funds

_FUND_MONTH_KEY = ["fund_id", "month_start"]
# A segment (``piece``) is a date range in a fund's month; the whole month unless the fund is large.
_SEGMENT_KEY = [*_FUND_MONTH_KEY, "piece"]


def _get_latest_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    return get_first_per_group(df, list(spec.unique), [desc(spec.id_column)])


def _compound_growth(factor_column: str, window: WindowSpec) -> Column:
    return coalesce(product(factor_column).over(window), lit(1.0))


def _compute_position_gains(positions: DataFrame, price_pairs: DataFrame) -> DataFrame:
    """Compute each position's opening value (``worth``) and ``gain`` for the following ``day``."""
    return_date = date_add("position_date", 1)
    date_columns = {
        "month_start": month_start(return_date),
        "day": dayofmonth(return_date),
    }
    positions = positions.where(isnotnull("fund_id"))
    priced_positions = lookup_join(
        positions, price_pairs, INSTRUMENT_DAY_KEY, sized_like=[price_pairs]
    ).withColumns(date_columns)
    segment_index = expr("(day - 1) * pieces div 31")
    priced_positions = repartition_skewed_keys(
        priced_positions,
        _FUND_MONTH_KEY,
        segment_index,
        sized_like=positions.withColumns(date_columns),
    )
    # Multiply after the shuffle: repeated prices compress well, but the products do not.
    scaled_quantity = to_scaled_integer("quantity", 6)
    return priced_positions.select(
        *_SEGMENT_KEY,
        "day",
        "instrument_id",
        (scaled_quantity * col("usd_price_before")).alias("worth"),
        (scaled_quantity * (col("usd_price") - col("usd_price_before"))).alias("gain"),
    )


def _compute_segment_contributions(position_gains: DataFrame) -> DataFrame:
    """Compute each holding's ``days`` bitmask and contribution, plus fund growth, per segment."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("day")
    current_day_window = segment_window.rangeBetween(0, 0)
    prior_days_window = segment_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_daily_totals = position_gains.withColumns(
        {
            "fund_worth": F.sum("worth").over(current_day_window),
            "fund_gain": F.sum("gain").over(current_day_window),
            "starts_day": ~col("day").eqNullSafe(lag("day").over(segment_window)),
        }
    )
    # Set fund-level values only on the first row of each valid day, so each day compounds once.
    opening = col("fund_worth")
    closing = col("fund_worth") + col("fund_gain")
    is_valid_day_start = col("starts_day") & (opening > 0) & (closing > 0)
    fund_columns = {
        "opening": when(is_valid_day_start, opening.cast("double")),
        "factor": when(is_valid_day_start, share(closing, opening)),
    }
    weight = share(
        _compound_growth("factor", prior_days_window),
        F.max("opening").over(current_day_window),
    )
    return (
        with_daily_totals.withColumns(fund_columns)
        .withColumns(
            {"weight": weight, "piece_growth": _compound_growth("factor", full_window)}
        )
        .where(isnotnull("weight"))
        .groupBy(*_SEGMENT_KEY, "instrument_id")
        .agg(
            # A day-of-month bitmask counts each day once, even with duplicate positions.
            bit_or(expr("shiftleft(1L, day)")).alias("days"),
            F.sum(col("gain").cast("double") * col("weight")).alias("contribution"),
            F.max("piece_growth").alias("piece_growth"),
        )
    )


def return_contribution(inputs: ValuationInputs) -> DataFrame:
    """Compute per-holding contributions that sum to each fund's compounded monthly return.

    A holding's daily gain is the previous day's quantity times its USD price change. The gain is
    divided by the fund's opening value and scaled by its month-to-date growth. Days are excluded
    unless the fund's opening and closing values are both positive. Prices and FX rates are
    deduplicated by keeping the latest record, and duplicate positions are summed.

    Each fund-month is computed within one task. To limit skew, a large fund's month is split into
    date segments, and each segment is scaled by the fund's growth over the preceding segments.
    """
    prices = _get_latest_records(inputs.prices, PRICES)
    rates = _get_latest_records(inputs.fx_rates, FX_RATES)
    price_pairs = consecutive_usd_prices(prices, rates)
    price_pairs = written(
        price_pairs.withColumn("position_date", date_sub("position_date", 1))
    )
    contributions = written(
        _compute_segment_contributions(
            _compute_position_gains(inputs.positions, price_pairs)
        )
    )

    prior_segments_window = Window.partitionBy(*_FUND_MONTH_KEY).orderBy("piece")
    prior_segments_window = prior_segments_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_weights = (
        contributions.groupBy(*_SEGMENT_KEY)
        .agg(F.max("piece_growth").alias("piece_growth"))
        .transform(of_known_funds, inputs.funds.select("fund_id").distinct())
        .select(
            *_SEGMENT_KEY,
            _compound_growth("piece_growth", prior_segments_window).alias("weight"),
        )
    )
    return (
        contributions.join(segment_weights, _SEGMENT_KEY)
        .groupBy(*_FUND_MONTH_KEY, "instrument_id")
        .agg(
            bit_count(bit_or("days")).cast("bigint").alias("day_count"),
            F.sum(col("contribution") * col("weight")).alias("contribution"),
        )
    )
