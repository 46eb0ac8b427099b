"""Advance the rolling window of positions by one day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from fundlake.operators import union_all
from fundlake.operators.ids import assign_ids
from fundlake.portfolio.history import HOLDING_KEY
from fundlake.session import run_in_parallel
from fundlake.sources.tables import DeclaredTable

ARCHIVE = "positions_archive"
_ONE_DAY = timedelta(days=1)


def get_next_position_date(positions_df: DataFrame) -> date | None:
    """Return the day after the latest position date, or None if there are no positions."""
    (latest_date,) = positions_df.agg(F.max("position_date")).first()
    return latest_date and latest_date + _ONE_DAY


def roll_forward(
    current: DeclaredTable, archive: DeclaredTable, new_day: date, window_days: int
) -> None:
    """Carry the latest non-zero positions forward to ``new_day`` and archive expired rows.

    Expired rows are committed to the archive before being removed from the current table. Both
    writes record the day in a commit marker, so the job is idempotent and safe to rerun after an
    interruption. Days still inside the window are not rewritten.
    """
    markers = {"rolled_to": new_day.toordinal()}
    if current.reached(markers):
        return
    if (expected_day := get_next_position_date(current.rows())) != new_day:
        raise ValueError(
            f"Positions can only be rolled to {expected_day}, not to {new_day}"
        )

    carried_forward_df = (
        current.between(new_day - _ONE_DAY, new_day - _ONE_DAY)
        .where("quantity <> 0")
        .select(*HOLDING_KEY, lit(new_day).alias("position_date"), "quantity")
    )

    def assign_new_ids() -> DataFrame:
        max_id = max(current.highest_id(), archive.highest_id())
        return assign_ids(carried_forward_df, "position_id", HOLDING_KEY, max_id)

    cutoff_date = new_day - window_days * _ONE_DAY
    is_expired = col("position_date") <= cutoff_date
    affected_partitions = current.days(last=cutoff_date)
    affected_df = current.rows(affected_partitions)
    new_df, _ = run_in_parallel(
        current.spark,
        assign_new_ids,
        lambda: archive.append(affected_df.where(is_expired), markers),
    )
    current.replace(
        affected_df.where(~is_expired).unionByName(new_df), affected_partitions, markers
    )


def summarize_days_by_store(
    current: DeclaredTable, archive: DeclaredTable
) -> DataFrame:
    """Return daily control totals for the current table and the archive."""
    tables = {"current": current, "archive": archive}
    return (
        union_all(
            table.rows().withColumn("store", lit(name))
            for name, table in tables.items()
        )
        .groupBy("position_date", "store")
        .agg(
            count("*").alias("row_count"),
            count_distinct("fund_id").alias("fund_count"),
            F.sum("quantity").cast("decimal(38,6)").alias("quantity_sum"),
        )
    )
