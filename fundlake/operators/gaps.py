"""Gap detection in daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, lead, posexplode

from fundlake.operators.asof import distinct_days

GAP_COLUMNS = ["gap_start", "gap_end", "missing_days", "still_open"]


def find_series_gaps(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return one row per range of consecutive missing days after each key's first row.

    The calendar contains only dates present in ``df``. These are indexed, so a gap shows as a jump
    in a key's indices and the missing days are never materialised. A gap is ``still_open`` if it
    extends to the last date. ``df`` must have one row per key and day.
    """
    calendar = (
        df.sparkSession.range(1, numPartitions=1)
        .select(distinct_days(df, date_column).alias("days"))
        .select("days", posexplode("days").alias("number", date_column))
        .selectExpr(
            date_column,
            "bigint(number) AS number",
            "get(days, number - 1) AS day_before",
            "get(days, number + 1) AS day_after",
            "size(days) AS day_count",
            "element_at(days, -1) AS last_day",
        )
    )
    key_window = Window.partitionBy(key).orderBy("number")
    next_index = lead("number").over(key_window)
    return (
        df.join(broadcast(calendar), date_column)
        .select(
            key,
            col("day_after").alias("gap_start"),
            coalesce(lead("day_before").over(key_window), "last_day").alias("gap_end"),
            (coalesce(next_index, "day_count") - col("number") - 1).alias(
                "missing_days"
            ),
            next_index.isNull().alias("still_open"),
        )
        .where("missing_days > 0")
    )
