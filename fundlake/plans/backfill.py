"""Backfill historical NAV by calendar month."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    last_day,
    lit,
    xxhash64,
)

from fundlake.functions.money import total
from fundlake.functions.times import month_start
from fundlake.operators import union_all
from fundlake.operators.sizing import spread, estimate_tasks_for_memory
from fundlake.sources.lake import LakeTable, CommitMarkers
from fundlake.sources.tables import Store
from fundlake.valuation.lines import ValuationInputs, compute_daily_nav

ROWS_PER_WRITE = 20_000_000

# (month, row count, checksum) for each month's positions, prices and FX rates.
MonthlyInputs = list[tuple[date, int, int]]


def nav_history(store: Store) -> LakeTable:
    return store.output("nav_history", partition_by="month")


def backfill(
    valuation_inputs: ValuationInputs,
    history: LakeTable,
    load_run: int,
    before: date = date.max,
    rows_per_write: int = ROWS_PER_WRITE,
    inputs: MonthlyInputs | None = None,
) -> None:
    """Write NAV lines for missing or stale months starting earlier than ``before``, oldest first.

    Each month's data and commit marker are published atomically, so a partial write is never
    visible and is retried on the next run. The marker includes a checksum of the month's
    positions, prices and FX rates, so late-arriving or corrected data also triggers a rewrite.
    Large months are written individually; small ones are batched up to ``rows_per_write``.

    Computing the checksums requires a full scan of ``valuation_inputs``. To backfill the same data
    over several calls, run :func:`compute_monthly_checksums` once and pass the result as ``inputs``.
    """
    if inputs is None:
        inputs = compute_monthly_checksums(valuation_inputs)
    expected_markers = {
        month: f"{month} {row_count} {checksum}"
        for month, row_count, checksum in inputs
    }
    committed_markers = history.marks()
    revision = max(committed_markers.values(), default=0) + 1

    def write_months(months: list[date]) -> None:
        def build_date_filter(date_column: str) -> Column:
            if not months:
                return lit(False)
            in_range = col(date_column).between(months[0], last_day(lit(months[-1])))
            return in_range & month_start(date_column).isin(months)

        nav_df = compute_daily_nav(
            valuation_inputs.dated(build_date_filter)
        ).withColumns(
            {"load_run": lit(load_run), "month": month_start("position_date")}
        )
        history.replace(
            nav_df, months, {expected_markers[month]: revision for month in months}
        )

    latest_markers = _get_latest_month_markers(committed_markers)
    pending_row_counts = {
        month: row_count
        for month, row_count, _ in inputs
        if month < before and latest_markers.get(str(month)) != expected_markers[month]
    }
    for months in _batch_months(pending_row_counts, rows_per_write):
        write_months(months)
    if not history.exists():
        write_months([])


def compute_monthly_checksums(valuation_inputs: ValuationInputs) -> MonthlyInputs:
    """Return the row count and checksum of each month's input data, oldest first."""
    dfs_by_date_column = {
        "position_date": valuation_inputs.positions,
        "price_date": valuation_inputs.prices,
        "rate_date": valuation_inputs.fx_rates,
    }
    return sorted(
        union_all(
            df.select(month_start(date_column), xxhash64("*"))
            for date_column, df in dfs_by_date_column.items()
        )
        .toDF("month", "hash")
        .groupBy("month")
        .agg(count("*"), bit_xor("hash"))
        .collect()
    )


def _get_latest_month_markers(markers: CommitMarkers) -> dict[str, str]:
    """Return the latest commit marker for each month."""
    return {marker.split()[0]: marker for marker in sorted(markers, key=markers.get)}


def _batch_months(row_counts: dict[date, int], max_rows: int) -> Iterator[list[date]]:
    months, batch_row_count = [], 0
    for month, row_count in row_counts.items():
        if months and batch_row_count + row_count > max_rows:
            yield months
            months, batch_row_count = [], 0
        months.append(month)
        batch_row_count += row_count
    if months:
        yield months


def summarize_stored_days(history: LakeTable) -> DataFrame:
    """Return the control totals and load run for each stored day."""
    # The markers' input row counts approximate the NAV line count well enough to size the tasks.
    estimated_rows = sum(
        int(marker.split()[1])
        for marker in _get_latest_month_markers(history.marks()).values()
    )
    return (
        spread(
            history.read(),
            estimate_tasks_for_memory(estimated_rows),
            "position_date",
            "fund_code",
        )
        .groupBy("position_date")
        .agg(
            count("*").alias("line_count"),
            count_distinct("fund_code").alias("fund_count"),
            total("nav_usd").alias("nav_usd"),
            F.max("load_run").alias("load_run"),
        )
    )
