"""Entry points for running streaming jobs over a directory of tables.

Each call processes the files that have arrived since the last call with the same ``out_dir``
and returns the updated output table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fundlake.schema import POSITIONS, PRICE_FEED, PRICES
from fundlake.sources.tables import Store, Tables
from fundlake.streaming import feed, positions, run_replica
from fundlake.streaming.deliveries import (
    MAX_FILES_PER_TRIGGER,
    read_file_stream,
    read_table_stream,
)
from fundlake.valuation.lines import ValuationInputs


def stream_feed_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Ingest the raw price feed, storing each message exactly once."""
    store = Store(spark, out_dir)
    stream = read_table_stream(spark, data_dir, PRICE_FEED, files_per_delivery)
    feed.land_feed(stream, store).awaitTermination()
    return store.output(feed.RAW_FEED).read()


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Upsert the latest closing price for each instrument from the feed."""
    store = Store(spark, out_dir)
    stream = read_table_stream(spark, data_dir, PRICE_FEED, files_per_delivery)
    feed.upsert_latest_prices(
        stream, Tables(spark, data_dir).instruments, store
    ).awaitTermination()
    return store.output(feed.LATEST_PRICES).read()


def stream_feed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Count messages per source in sliding windows over publication time."""
    store = Store(spark, out_dir)
    stream = read_table_stream(spark, data_dir, PRICE_FEED, files_per_delivery)
    feed.count_feed_windows(stream, store).awaitTermination()
    return store.output(feed.FEED_WINDOWS).read().drop("window_date")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Raise an alert when an incoming close deviates too far from the last stored close."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    stream = read_table_stream(spark, data_dir, PRICE_FEED, files_per_delivery)
    feed.raise_price_alerts(
        stream, tables.instruments, tables.prices, store
    ).awaitTermination()
    return store.output(feed.PRICE_ALERTS).read()


def stream_fund_nav(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update each fund's daily NAV as positions arrive."""
    store = Store(spark, out_dir)
    stream = read_table_stream(spark, data_dir, POSITIONS, files_per_delivery)
    inputs = replace(ValuationInputs.read(spark, data_dir), positions=stream)
    positions.update_fund_values(inputs, store).awaitTermination()
    return store.output(positions.FUND_VALUES).read()


def stream_position_price_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Match the position and price streams and return reporting readiness per fund and day."""
    store = Store(spark, out_dir)
    position_stream = read_table_stream(spark, data_dir, POSITIONS, files_per_delivery)
    price_stream = read_table_stream(spark, data_dir, PRICES, files_per_delivery)
    positions.match_positions_with_prices(
        position_stream, price_stream, store
    ).awaitTermination()
    return positions.get_fund_day_readiness(store)


def stream_run_changes(
    spark: SparkSession,
    changes_dir: str,
    out_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update the run log replica from a directory of CDC records that may be out of order."""
    store = Store(spark, out_dir)
    changes = read_file_stream(
        spark, changes_dir, run_replica.CHANGE_SCHEMA, files_per_delivery
    )
    run_replica.replicate_runs(changes, store).awaitTermination()
    return run_replica.read_current_runs(store)
