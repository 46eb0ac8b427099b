"""First-in, first-out (FIFO) matching of an account's outflows to its inflows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, lit, when


def match_fifo_lots(
    movements: DataFrame, keys: list[str], date_column: str, amount_column: str
) -> DataFrame:
    """Split each account into FIFO lots, each with an amount and ``entered`` and ``left`` dates.

    ``movements`` must have at most one row per account and day. Inflows are positive, outflows are
    negative, and the balance must never fall below zero. ``left`` is null for open lots.

    Units leave in the order in which they enter, so the cumulative inflows and outflows mark the
    lot boundaries. Each lot is matched to the first movement in each direction whose running
    total covers it. A movement is only ever paired with the lots it is part of.
    """
    account_window = Window.partitionBy(*keys)
    running_window = account_window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_inflow = col(amount_column) > 0
    abs_amount = F.abs(amount_column)
    running_total = when(
        is_inflow, F.sum(when(is_inflow, abs_amount)).over(running_window)
    ).otherwise(F.sum(when(~is_inflow, abs_amount)).over(running_window))
    descending_window = account_window.orderBy(desc("_reached"))

    def get_first_date(direction: Column) -> Column:
        return F.min(when(direction, col(date_column))).over(descending_window)

    lot_size = col("_reached") - coalesce(
        lead("_reached").over(descending_window), lit(0)
    )
    return (
        movements.where(abs_amount > 0)
        .withColumn("_reached", running_total)
        .select(
            *keys,
            get_first_date(is_inflow).alias("entered"),
            get_first_date(~is_inflow).alias("left"),
            lot_size.cast(movements.schema[amount_column].dataType).alias(
                amount_column
            ),
        )
        .where(col(amount_column) > 0)
    )
