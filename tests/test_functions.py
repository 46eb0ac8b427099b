"""Tests for string and datetime column expressions. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from fundlake.functions import text, times


def apply_to_values(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


def test_parse_decimal_accepts_only_plain_in_range_values(spark):
    cases = {
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        "1.0000004" + "9" * 80: Decimal(1),
        "0" * 5000 + "7": Decimal(7),
        "999999999999.9999994": Decimal("999999999999.999999"),
    }
    invalid_values = [
        "999999999999.9999995",
        "9" * 5000,
        "1e3",
        "1,5",
        " 1",
        "1\n",
        "+1",
        "1.",
        "١",
        "",
    ]
    cases |= dict.fromkeys([*invalid_values, None])
    assert (
        apply_to_values(
            spark, lambda value: text.parse_decimal(value, "decimal(18,6)"), cases
        )
        == cases
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2025-02-29",
        "2026-2-1",
        "2026-02-01 00:00",
        "2026-02-01\n",
        "0000-01-01",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_values)
    assert apply_to_values(spark, text.parse_date, cases) == cases


def test_as_code_only_trims_spaces_and_uppercases_ascii(spark):
    cases = {" Bond ": "BOND", "\tbond": "\tBOND", "equıty": "EQUıTY", None: None}
    assert apply_to_values(spark, text.as_code, cases) == cases


def test_time_functions_ignore_session_timezone_dst(spark):
    # In the session time zone, daylight saving time skips from 02:00 to 03:00 on this date.
    before_gap = datetime(2025, 3, 9, 1, 30)
    in_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    start = times.timestamp(before_gap)
    end = times.timestamp(in_gap)
    result = spark.range(1).select(
        times.micros_between(start, end),
        times.micros_between(end, start),
        times.from_epoch_micros(times.epoch_micros(end)),
        times.iso_date(times.month_start(end)),
        times.floor_to(lit(-1), 60),
    )
    assert tuple(result.first()) == (
        3_600_000_001,
        -3_600_000_001,
        in_gap,
        "2025-03-01",
        -60,
    )


def test_rolling_window_requires_at_least_one_day():
    with pytest.raises(ValueError, match="at least one day"):
        times.rolling_days(date(2026, 1, 1), 0)
