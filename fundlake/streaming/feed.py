"""Streaming jobs for the price feed."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.times import iso_date, month_start
from fundlake.market import feed
from fundlake.market.prices import last_closes_by_month, price_alerts
from fundlake.operators.joins import keyed_lookup
from fundlake.operators.pruning import build_covering_day_filter
from fundlake.operators.ranking import get_first_per_group
from fundlake.plans.price_loads import quarantine
from fundlake.session import checkpoint, written
from fundlake.sources.increments import append_new, by_partition, fold_into, not_yet_in
from fundlake.sources.lake import CommitMarkers
from fundlake.sources.tables import Store
from fundlake.streaming.deliveries import start_foreach_batch

RAW_FEED = "price_feed_raw"
LATEST_PRICES = "latest_prices"
FEED_WINDOWS = "feed_windows"
PRICE_ALERTS = "price_alerts"
_COUNTED_MESSAGES = "feed_windows_counted"


def land_feed(
    stream: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated, unmodified messages to a raw table partitioned by publication date."""
    table = store.output(RAW_FEED, "published_date")

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        append_new(table, feed.with_published_date(batch_df), "feed_id", markers)

    return start_foreach_batch(stream, store, RAW_FEED, process_batch, every)


def upsert_latest_prices(
    stream: DataFrame, instruments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest closing price for each instrument and quarantine invalid messages."""
    table = store.output(LATEST_PRICES)

    def get_latest_closes(closes: DataFrame) -> DataFrame:
        order_by = [desc("price_date"), desc("published_at"), desc("feed_id")]
        return get_first_per_group(closes, ["instrument_id"], order_by)

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        validated = feed.inspect(batch_df, instruments)
        quarantine(store, validated)
        closes = feed.accepted(validated).select(
            *feed.PRICE_KEY, "close_price", "currency", "published_at", "feed_id"
        )
        fold_into(table, closes, get_latest_closes, markers)

    return start_foreach_batch(stream, store, LATEST_PRICES, process_batch, every)


def count_feed_windows(
    stream: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count messages per source in one-hour windows that slide every 30 minutes."""
    windows_table = store.output(FEED_WINDOWS, "window_date")
    seen_ids = store.output(_COUNTED_MESSAGES, "published_date")

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "source", "window_date").agg(
            F.sum("messages").alias("messages"),
            F.sum("same_day_messages").alias("same_day_messages"),
            F.max("last_published_at").alias("last_published_at"),
        )

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        messages = batch_df.select("feed_id", "published_at", "price_date", "source")
        new_df = checkpoint(
            not_yet_in(seen_ids, feed.with_published_date(messages), "feed_id")
        )
        is_same_day = col("price_date").eqNullSafe(iso_date("published_date"))
        window = F.window("published_at", "1 hour", "30 minutes")
        counts = new_df.withColumn("window", window).select(
            col("window.start").alias("window_start"),
            col("window.start").cast("date").alias("window_date"),
            "source",
            lit(1).alias("messages"),
            is_same_day.cast("int").alias("same_day_messages"),
            col("published_at").alias("last_published_at"),
        )
        # Write the IDs last, so a retry after a partial failure treats the same messages as new.
        fold_into(windows_table, counts, aggregate_counts, markers)
        seen_ids.append(
            by_partition(new_df.select("feed_id", "published_date"), seen_ids), markers
        )

    return start_foreach_batch(stream, store, FEED_WINDOWS, process_batch, every)


def raise_price_alerts(
    stream: DataFrame,
    instruments: DataFrame,
    prices: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per message whose close deviates too far from the last stored close.

    ``prices`` is fully scanned once to get the month-end closes. After that, each micro-batch
    reads only the months of prices it references and the alert partitions for its own dates.
    """
    table = store.output(PRICE_ALERTS, "price_date")

    @cache
    def get_month_end_closes() -> DataFrame:
        return written(last_closes_by_month(prices))

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        messages = checkpoint(feed.valid_messages(batch_df, instruments))
        mtd_dates = explode(sequence(month_start("price_date"), "price_date"))
        day_filter = build_covering_day_filter(
            messages.select("price_date").distinct().select(mtd_dates)
        )
        history = prices.where(day_filter("price_date")).unionByName(
            get_month_end_closes()
        )
        alerts = price_alerts(
            messages, keyed_lookup(history, messages.select("instrument_id"))
        )
        append_new(table, alerts, "feed_id", markers)

    return start_foreach_batch(stream, store, PRICE_ALERTS, process_batch, every)
