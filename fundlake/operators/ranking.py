"""Ranking and other order-dependent operations for groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, pmod, size, sort_array, struct

from fundlake.functions import ColumnOrName, as_column
from fundlake.session import checkpoint

_SALT_BUCKETS = 256


def get_top_n_per_group(
    df: DataFrame,
    keys: list[ColumnOrName],
    order_by: list[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def get_first_per_group(
    df: DataFrame, keys: list[ColumnOrName], order_by: list[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def lower_median(values: ColumnOrName) -> Column:
    """Return an array's median (the lower middle value for even lengths), or null if it is empty."""
    values = as_column(values)
    return get(sort_array(values), floor((size(values) - 1) / 2).cast("int"))


def find_duplicate_row_ids(df: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """Return the ids of rows that duplicate the key of a row with a lower id.

    Rows are salted into buckets, and only the buckets' minimum ids are compared with each other,
    so no single task has to process all rows of a hot key. Null keys never match.
    """
    salted_df = df.select(
        *keys, id_column, pmod(F.hash(id_column), lit(_SALT_BUCKETS)).alias("_salt")
    )
    key_window = Window.partitionBy(*keys)
    duplicate_buckets = (
        salted_df.groupBy(*keys, "_salt")
        .agg(F.min(id_column).alias("_low"), F.max(id_column).alias("_high"))
        .withColumn("_first", F.min("_low").over(key_window))
        .where(col("_high") > col("_first"))
    )
    return (
        salted_df.join(duplicate_buckets, [*keys, "_salt"])
        .where(col(id_column) > col("_first"))
        .select(id_column)
    )


def running_total(
    df: DataFrame, keys: list[str], order_by: str, amount_column: str, block: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount_column`` per group, and ``group_total``.

    ``df`` must have one row per key and value of ``order_by``. ``block`` is a coarser value that is
    non-decreasing in ``order_by``, such as a timestamp truncated to the minute. Sums are computed
    within each block and then across block totals, so no task sorts a whole group. Null keys form
    their own group.
    """
    blocked_df = checkpoint(df).withColumn(
        "_block", struct(*keys, block.alias("_place"))
    )
    group_window = Window.partitionBy(*(col("_block")[key] for key in keys))
    block_offsets = (
        blocked_df.groupBy("_block")
        .agg(F.sum(amount_column).alias("_sum"))
        .select(
            "_block",
            (
                F.sum("_sum").over(group_window.orderBy("_block._place")) - col("_sum")
            ).alias("_before"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(amount_column).over(
        Window.partitionBy("_block").orderBy(order_by)
    )
    return blocked_df.join(block_offsets, "_block").select(
        *df.columns,
        (col("_before") + block_running_total).alias("running_total"),
        "group_total",
    )
