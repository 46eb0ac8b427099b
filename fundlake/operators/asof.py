"""As-of lookups in daily histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_sort, col, collect_list, last, lit, struct


def distinct_days(df: DataFrame, date_column: str) -> Column:
    """Return the distinct dates in ``df`` as a sorted array, bounded in size by the date range."""
    return (
        df.select(date_column)
        .distinct()
        .agg(array_sort(collect_list(date_column)))
        .scalar()
    )


def latest_on_or_before(
    requests: DataFrame,
    history: DataFrame,
    keys: list[str],
    as_of_column: str,
    history_date_column: str,
) -> DataFrame:
    """Return the latest ``history`` row as of each distinct key and date in ``requests``.

    The result has the keys, ``as_of_column`` and the other columns of ``history``, which are null
    if no row exists on or before that date. ``history`` must have one row per key and day.

    The requests and the history are unioned and forward-filled per key in a single window
    pass. Requests are deduplicated first, so a window partition has at most two rows per day
    however often its key is requested.
    """
    value_columns = [name for name in history.columns if name not in keys]
    packed_history = history.select(
        *keys,
        col(history_date_column).alias(as_of_column),
        lit(False).alias("_asked"),
        struct(*value_columns).alias("_known"),
    )
    distinct_requests = (
        requests.select(*keys, as_of_column).distinct().withColumn("_asked", lit(True))
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        packed_history.unionByName(distinct_requests, allowMissingColumns=True)
        .withColumn("_known", last("_known", ignorenulls=True).over(fill_window))
        .where("_asked")
        .select(*keys, as_of_column, "_known.*")
    )
