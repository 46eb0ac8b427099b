"""Date filters that prune scans of large history tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day, lit

# Maps the name of a date column to a predicate on that column.
DayFilter = Callable[[str], Column]

_MAX_IN_LIST_DAYS = 5000


def build_exact_day_filter(days: Iterable[date | None]) -> DayFilter:
    """Build a filter for exactly ``days``, using literals to enable Parquet predicate pushdown."""
    days = sorted(filter(None, days))
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    condition = f"{{0}} IN ({date_literals})" if days else "false"
    if any(day.year == 1582 for day in days):
        # Parquet's filter misses dates skipped by the Gregorian cutover, so push down a wider one.
        pushdown_condition = f"{condition} OR {{0}} < DATE '1583-01-01'"
        condition = (
            f"({pushdown_condition}) AND array_contains(array({date_literals}), {{0}})"
        )
    return lambda column: expr(condition.format(column))


def build_covering_day_filter(days_df: DataFrame) -> DayFilter:
    """Build a filter for the dates in a one-column DataFrame, or their range if too many to list.

    Intended for pruning the input of a join on the date, which then does the exact matching.
    """
    days = [day for (day,) in days_df.distinct().take(_MAX_IN_LIST_DAYS + 1)]
    if len(days) <= _MAX_IN_LIST_DAYS:
        return build_exact_day_filter(days)
    min_date, max_date = days_df.agg(F.min(days_df[0]), F.max(days_df[0])).first()
    # Widen to whole months, whose boundaries exist in both the Julian and Gregorian calendars.
    return lambda column: col(column).between(
        min_date.replace(day=1), last_day(lit(max_date))
    )
