"""Jobs that read a folder of tables and build or maintain a store in ``out_dir``.

Jobs that modify a table seed it from ``data_dir`` on the first run and use the store's own
copy on later runs. If ``out_dir`` is omitted, each call creates a new store in the shared
folder.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fundlake.defaults import NOW, REPORT_DAY, ROLLING_DAYS
from fundlake.operators import union_all
from fundlake.plans import (
    backfill,
    curation,
    master_data,
    publishing,
    rebuild,
    roll_forward,
)
from fundlake.schema import SPECS_BY_NAME, POSITIONS, PRICES, STORED
from fundlake.sources.delimited import read_delimited
from fundlake.sources.files import Folder
from fundlake.sources.loading import validate_and_append, with_actions
from fundlake.sources.ranges import DECLARED_RANGES, DateRanges
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.lines import NAV_VIEW, ValuationInputs, register_views

QUEUE_ALL_REPORTS = """
    SELECT :day AS run_date, client_id, fund_id
    FROM client_fund_subscriptions
    SEMI JOIN fund_clients USING (client_id)
    SEMI JOIN funds USING (fund_id)
    WHERE is_active = 1
"""


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "positions"
) -> DataFrame:
    """Read a table with its declared schema, for example to export it from a store."""
    return Tables(spark, data_dir).read(SPECS_BY_NAME[table])


def append_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "report_runs",
    sql: str = QUEUE_ALL_REPORTS,
    day: date = REPORT_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Append a SQL query's result to a table, filling in ids and defaults and checking constraints.

    The query can reference the stored tables, v_daily_nav and the :day parameter. By default it
    queues the day's report for every active subscription. Returns the inserted rows.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    spec = SPECS_BY_NAME[table]
    register_views(tables)
    for name in {table, *(field.parent for field in spec.fields if field.parent)}:
        store.table(SPECS_BY_NAME[name]).start_from(tables.read(SPECS_BY_NAME[name]))
    return validate_and_append(spark.sql(sql, {"day": day}), store, spec, now)


def load_master_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Load clients, funds and instruments from a subset of columns, with new ids and defaults."""
    store = Store(spark, out_dir)
    master_data.load_master_data(Tables(spark, data_dir), store, now)
    return master_data.union_master_tables(store)


def curate_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the nine tables, quarantining rows that violate a constraint and their dependent rows.

    Returns every row's id and rejection reason (null for valid rows).
    """
    return curation.curate(Tables(spark, data_dir), Store(spark, out_dir).root)


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_names: dict[str, str] | None = None,
    published_names: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the nine tables and the valuation view for other sessions to query by name.

    ``source_names`` and ``published_names`` override table names and are keyed by declared name.
    By default, fund_clients is published as clients. Returns the daily totals read back from the
    published folder in a new session.
    """
    root = Store(spark, out_dir).root
    names = publishing.PUBLISHED_NAMES | (published_names or {})
    publishing.publish(Tables(spark, data_dir, source_names), root, names)
    return publishing.Catalog(spark.newSession(), root).daily_totals()


def extract_file_scan(
    spark: SparkSession, export_dir: str, table: str = "report_runs"
) -> DataFrame:
    """Read a CSV export of a table with its declared schema."""
    return read_delimited(spark, SPECS_BY_NAME[table], export_dir)


def date_range_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2025, 12, 29),
    last_day: date = date(2026, 1, 4),
) -> DataFrame:
    """Read a date range from range-partitioned positions, scanning only overlapping partitions."""
    table = (
        Store(spark, out_dir)
        .table(POSITIONS)
        .start_from(Tables(spark, data_dir).positions)
    )
    return table.between(first_day, last_day)


def positions_roll_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_day: date | None = None,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """Advance the rolling window of positions by one day and archive expired days.

    ``new_day`` defaults to the day after the latest position date in ``data_dir``.
    """
    positions_df = Tables(spark, data_dir).positions
    store = Store(spark, out_dir)
    current = store.table(POSITIONS).opening_with(positions_df)
    archive = store.table(POSITIONS, roll_forward.ARCHIVE)
    if new_day := new_day or roll_forward.get_next_position_date(positions_df):
        roll_forward.roll_forward(current, archive, new_day, days)
    return roll_forward.summarize_days_by_store(current, archive)


def nav_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_from: date = date(2025, 12, 1),
) -> DataFrame:
    """Backfill the full NAV history: older months in load run 1, recent months in load run 2."""
    valuation_inputs = ValuationInputs.read(spark, data_dir)
    history = backfill.nav_history(Store(spark, out_dir))
    monthly_checksums = backfill.compute_monthly_checksums(valuation_inputs)
    backfill.backfill(
        valuation_inputs,
        history,
        load_run=1,
        before=recent_from,
        inputs=monthly_checksums,
    )
    backfill.backfill(valuation_inputs, history, load_run=2, inputs=monthly_checksums)
    return backfill.summarize_stored_days(history)
