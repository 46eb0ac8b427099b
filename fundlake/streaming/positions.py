"""Streaming jobs for incoming positions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.money import total
from fundlake.operators.joins import splittable
from fundlake.operators.pruning import build_exact_day_filter
from fundlake.operators.sizing import spread, estimate_tasks_for_memory
from fundlake.session import checkpoint
from fundlake.sources.increments import by_partition, fold_into, partitions_of
from fundlake.sources.lake import CommitMarkers
from fundlake.sources.tables import Store
from fundlake.streaming.deliveries import start_foreach_batch
from fundlake.valuation.lines import FUND_DAY_KEY, INSTRUMENT_DAY_KEY, ValuationInputs
from fundlake.valuation.nav import fund_values

FUND_VALUES = "fund_values"
MATCH_COUNTS = "match_counts"
WAITING_POSITIONS = "waiting_positions"
_ARRIVED_PRICES = "arrived_prices"


def update_fund_values(
    inputs: ValuationInputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each fund's daily NAV from the ``inputs.positions`` stream."""
    table = store.output(FUND_VALUES, "position_date")

    def aggregate_nav(df: DataFrame) -> DataFrame:
        return df.groupBy(*FUND_DAY_KEY).agg(
            F.sum("line_count").alias("line_count"), total("nav_usd").alias("nav_usd")
        )

    def process_batch(positions: DataFrame, markers: CommitMarkers) -> None:
        days = partitions_of(positions, table)
        batch_inputs = replace(inputs, positions=positions).dated(
            build_exact_day_filter(days)
        )
        fold_into(table, fund_values(batch_inputs), aggregate_nav, markers)

    stream = inputs.positions.select("fund_id", *INSTRUMENT_DAY_KEY, "quantity")
    return start_foreach_batch(stream, store, FUND_VALUES, process_batch, every)


def match_positions_with_prices(
    positions: DataFrame, prices: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count the positions received per fund and day, and how many have a matching price.

    A position is kept in state only until its price arrives, whereas a stream-stream join would
    retain it indefinitely. Parallelism scales with the micro-batch and backlog to bound task size.
    """
    counts, pending, seen_prices = (
        store.output(name, "position_date")
        for name in (MATCH_COUNTS, WAITING_POSITIONS, _ARRIVED_PRICES)
    )

    def sum_counts(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("position_count", "matched_count"))
        return spread(df, num_tasks, *keys).groupBy(*keys).agg(*sums)

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        rows_per_day = dict(batch_df.groupBy("position_date").count().collect())
        days = list(rows_per_day)
        state_sizes = (
            t.read(days).count() for t in (counts, pending, seen_prices) if t.exists()
        )
        num_tasks = estimate_tasks_for_memory(
            sum(rows_per_day.values()) + sum(state_sizes)
        )

        batch_prices = batch_df.where("is_price AND instrument_id IS NOT NULL").select(
            *INSTRUMENT_DAY_KEY
        )
        new_prices = checkpoint(
            spread(batch_prices, num_tasks, *INSTRUMENT_DAY_KEY).distinct()
        )
        new_positions = batch_df.where("NOT is_price").select(
            "fund_id", *INSTRUMENT_DAY_KEY
        )
        all_prices = seen_prices.read_or(new_prices, days).union(new_prices)
        price_keys = spread(all_prices, num_tasks, *INSTRUMENT_DAY_KEY).distinct()
        candidates = new_positions.withColumn("position_count", lit(1)).union(
            pending.read_or(new_positions, days).withColumn("position_count", lit(0))
        )
        price_lookup = splittable(price_keys.withColumn("matched_count", lit(1)))
        # Use prices as the build side, so positions for a hot instrument are not held in memory.
        price_lookup = spread(price_lookup, num_tasks, *INSTRUMENT_DAY_KEY).hint(
            "shuffle_hash"
        )
        # Matched positions are only counted; unmatched ones keep their instrument ID.
        unmatched_instrument_id = when(col("matched_count") == 0, col("instrument_id"))
        results = checkpoint(
            spread(candidates, num_tasks, *INSTRUMENT_DAY_KEY)
            .join(price_lookup, INSTRUMENT_DAY_KEY, "left")
            .fillna(0, "matched_count")
            .withColumn("instrument_id", unmatched_instrument_id)
            .transform(sum_counts, num_tasks, *FUND_DAY_KEY, "instrument_id")
        )

        # Order matters for restarts: no write may change the inputs of a later write.
        fold_into(
            counts,
            results,
            lambda df: sum_counts(df, num_tasks, *FUND_DAY_KEY),
            markers,
        )
        unmatched = results.where(isnotnull("instrument_id")).select(
            *new_positions.columns
        )
        pending.replace(by_partition(unmatched, pending), days, markers)
        seen_prices.append(by_partition(new_prices, seen_prices), markers)

    stream = positions.select(
        "fund_id", *INSTRUMENT_DAY_KEY, lit(False).alias("is_price")
    ).union(prices.select(lit(None), "instrument_id", "price_date", lit(True)))
    return start_foreach_batch(stream, store, MATCH_COUNTS, process_batch, every)


def get_fund_day_readiness(store: Store) -> DataFrame:
    """Return the stored match counts per fund and day, flagging those ready for reporting."""
    return (
        store.output(MATCH_COUNTS)
        .read()
        .withColumn("waiting_count", expr("position_count - matched_count"))
        .withColumn("ready", col("waiting_count") == 0)
    )
