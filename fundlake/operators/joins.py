"""Joins whose strategy is chosen from the size of their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundlake.operators.pruning import build_covering_day_filter
from fundlake.operators.sizing import get_min_parallelism, spread, tasks_for_sources
from fundlake.session import get_memory_per_task

# With the longest names joined to each row, a hash table takes about 60 times its rows' size on
# disk. It can't spill, so it is limited to a quarter of a task's memory.
_MEMORY_PER_FILE_BYTE = 240

# Scans below this size run in only one or two tasks, so they need a shuffle for parallelism.
_SMALL_SCAN_BYTES = 32 << 20

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows`` without running a job; very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if Spark would broadcast ``rows`` automatically."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    sized_like: list[DataFrame],
) -> DataFrame:
    """Join a large ``facts`` table to a derived ``lookup`` that has few rows per key.

    Spark estimates a join's size as the product of its inputs, so by default it sorts both
    sides, or even broadcasts the facts. The strategy is instead chosen from the size of the
    ``sized_like`` tables, which together must have at least as many rows as the lookup. A small
    lookup is broadcast, and one whose partitions fit in memory uses a shuffle hash join. Any other
    is left to adaptive query execution (AQE), which measures it after filtering and uses a
    sort-merge join if it really is large. After a shuffle, AQE also splits skewed partitions.

    Inputs that are too large for one task per core are repartitioned in proportion to their size.
    The facts of a hot key then stay in one task, on the streamed side of the hash join.
    """
    lookup_bytes = sum(map(estimated_bytes, sized_like))
    lookup = splittable(lookup)
    if (
        lookup_bytes <= _get_broadcast_threshold(facts) / 2
        and estimated_bytes(facts) > _SMALL_SCAN_BYTES
    ):
        return facts.join(broadcast(lookup), on, how)
    num_tasks = max(
        get_min_parallelism(facts), *map(tasks_for_sources, [facts, *sized_like])
    )
    lookup = _hint_shuffle_hash_if_fits(
        spread(lookup, num_tasks, *on), lookup_bytes, num_tasks
    )
    return spread(facts, num_tasks, *on).join(lookup, on, how)


def parent_join(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Join ``facts`` to ``parents``, using a hash join to avoid a sort if the parents fit in memory.

    One parent may have a large share of the facts, so the shuffle is left to AQE,
    which splits skewed partitions.
    """
    if is_broadcastable(parents):
        return facts.join(parents, key)
    parent_bytes = estimated_bytes(parents)
    return facts.join(
        _hint_shuffle_hash_if_fits(
            splittable(parents), parent_bytes, get_min_parallelism(facts)
        ),
        key,
    )


def _hint_shuffle_hash_if_fits(
    lookup: DataFrame, file_bytes: int, num_tasks: int
) -> DataFrame:
    fits_in_memory = (
        file_bytes * _MEMORY_PER_FILE_BYTE
        <= num_tasks * get_memory_per_task(lookup.sparkSession)
    )
    return lookup.hint("shuffle_hash") if fits_in_memory else lookup


def salted_join(
    facts: DataFrame,
    series: DataFrame,
    key: str,
    spread_by: str,
    facts_per_salt: int = 500,
) -> DataFrame:
    """Join ``facts`` to the many ``series`` rows of their key, salting hot keys to reduce skew.

    AQE detects skew from a join's input size, which does not account for fan-out. Each key
    therefore gets salts in proportion to its fact count. Facts are assigned a salt by hashing
    the ``spread_by`` column, and the series is replicated once per salt. Reads ``facts`` twice.
    """
    salt_counts = facts.groupBy(key).agg(
        ceil(count("*") / facts_per_salt).alias("_salts")
    )
    salted_facts = facts.join(splittable(salt_counts), key).select(
        *facts.columns, pmod(xxhash64(spread_by), "_salts").alias("_salt")
    )
    replicated_series = series.join(salt_counts, key).select(
        *series.columns, explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_series.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def keyed_lookup(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``. Nulls never match.

    The dates in ``keys`` are pushed down as a filter, so the scan can skip all other dates.
    """
    pruned_df = rows
    for name, dtype in keys.dtypes:
        if dtype == "date":
            pruned_df = pruned_df.where(
                build_covering_day_filter(keys.select(name))(name)
            )
    return pruned_df.join(splittable(keys.distinct()), keys.columns, "semi").select(
        *rows.columns
    )


def broadcast_ids_if_small(ids: DataFrame, num_ids: int) -> DataFrame:
    """Add a broadcast hint if ``num_ids`` eight-byte ids fit within the broadcast threshold."""
    return broadcast(ids) if 8 * num_ids <= _get_broadcast_threshold(ids) else ids


def splittable(rows: DataFrame) -> DataFrame:
    """Hide the partitioning of ``rows`` so that AQE can handle skew in an adjacent join.

    AQE splits skewed partitions only if both inputs come directly from a shuffle and no downstream
    step relies on the join's partitioning. Spark skips those shuffles when the data is already
    partitioned by the join key, such as after an aggregation on it. Coalescing to more partitions
    than exist moves no data, but makes the planner discard the known partitioning.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)
