"""Dense, deterministic surrogate keys and exact distinct counts of ids."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from fundlake.functions.times import rolling_days
from fundlake.session import checkpoint, estimate_task_count

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def assign_ids(
    batch: DataFrame, id_column: str, order_by: list[str], after: int = 0
) -> DataFrame:
    """Add ids ``after + 1``, ``after + 2``, ... in ascending order of ``order_by``.

    A global ``row_number`` would sort the batch in one task. Instead, range partitions are
    sorted and numbered in parallel, then offset by the row counts of the preceding partitions.
    Range boundaries are sampled, so the partitions are checkpointed before they are counted.
    The ids are deterministic if ``order_by`` has no ties.
    """
    if id_column.lower() in (name.lower() for name in batch.columns):
        raise ValueError(f"{id_column} is generated and must not be supplied")
    indexed_df = checkpoint(
        batch.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    start_ids = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    start_id = expr(f"array({', '.join(f'{first_id}L' for first_id in start_ids)})")[
        partition_id
    ]
    new_id = start_id + col("_place") % (1 << _ROW_OFFSET_BITS)
    return indexed_df.select(new_id.alias(id_column), *batch.columns)


def expand_daily(
    df: DataFrame,
    id_column: str,
    order_by: list[str],
    date_column: str,
    last_day: date,
    num_days: int,
) -> DataFrame:
    """Repeat each row for the ``num_days`` days ending on ``last_day``, with dense ids from 1."""
    return expand_daily_from_ids(
        assign_ids(df, id_column, order_by), id_column, date_column, last_day, num_days
    )


def expand_daily_from_ids(
    df: DataFrame, id_column: str, date_column: str, last_day: date, num_days: int
) -> DataFrame:
    """Repeat each row from :func:`assign_ids` once per day, deriving the new ids arithmetically.

    The input is repartitioned beforehand, based on the expanded row count.
    """
    return (
        df.repartition(
            estimate_task_count(df.sparkSession, df.count() * num_days), id_column
        )
        .select(
            "*",
            posexplode(rolling_days(last_day, num_days)).alias("_offset", date_column),
        )
        .withColumn(id_column, (col(id_column) - 1) * num_days + col("_offset") + 1)
        .drop("_offset")
    )


def id_bitmap_bucket(id_column: str) -> Column:
    """Return each id's bitmap bucket number. A bucket covers 64 consecutive ids.

    Grouping by bucket instead of by id shuffles up to 64 times fewer rows, and never more.
    """
    return shiftright(id_column, 6)


def count_distinct_in_bucket(id_column: str) -> Column:
    """Count a group's distinct ids with a bitmap. All of them must be in the same bucket."""
    return expr(
        f"coalesce(bit_count(bit_or(shiftleft(1L, int(`{id_column}` & 63)))), 0)"
    )
