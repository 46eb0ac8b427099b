"""Helpers for dates and timezone-naive timestamps (``timestamp_ntz``).

Several Spark time functions convert naive timestamps through the session time zone, which shifts
values that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, sequence, timestamp_add, trunc

from fundlake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)


@cache
def zone_names() -> list[str]:
    """Return the sorted IANA time zone names (a few hundred entries)."""
    # Some systems also list "localtime", a link to the host's time zone.
    return sorted(available_timezones() - {"localtime"})


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def rolling_days(end_date: date, days: int) -> Column:
    """Return an array of ``days`` consecutive dates ending on ``end_date``, in ascending order."""
    if days < 1:
        raise ValueError(f"A window needs at least one day, not {days}")
    return sequence(lit(end_date - timedelta(days=days - 1)), lit(end_date))


def iso_date(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(date_col).cast("string")


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(as_column(date_col).cast("date"), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp_col: ColumnOrName) -> Column:
    return micros_between(timestamp(_EPOCH), timestamp_col)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", as_column(micros), timestamp(_EPOCH))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(as_column(value), lit(step))
