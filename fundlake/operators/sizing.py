"""Shuffle partition sizing based on input size.

By default, Spark shuffles into a fixed number of partitions and coalesces them by compressed
size. Narrow rows compress so well that a task then sorts or hashes many millions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, isnull, when

from fundlake.functions import ColumnOrName
from fundlake.session import get_shuffle_partitions

ROWS_PER_TASK = 1_000_000
# Approximate Parquet size of ROWS_PER_TASK position or price rows.
FILE_BYTES_PER_TASK = 8 << 20

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MOST_TASKS = 10_000
# Tasks stay balanced if no key, or split of a key, exceeds 1 / _PIECES_PER_TASK of a task.
_PIECES_PER_TASK = 16
_UNKNOWN_SIZE = 2**63 - 1
_BYTES_PER_SPLIT = 128 << 20


def get_min_parallelism(rows: DataFrame) -> int:
    """Return the minimum task count to expect, as AQE may coalesce a shuffle to one task per core."""
    return min(
        get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def estimate_tasks_for_memory(row_count: int) -> int:
    """Estimate the number of tasks needed to hold ``row_count`` narrow rows in memory."""
    return min(-(-row_count // ROWS_PER_TASK), _MOST_TASKS)


def tasks_for_sources(rows: DataFrame) -> int:
    """Estimate the tasks needed to hold the largest source of ``rows`` in memory; no job is run.

    Spark estimates the size of a join, or a checkpoint of one, as the product of its inputs. Sources
    are therefore sized individually, and a checkpoint is capped at one input split per partition.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves().iterator()
    max_bytes = 0
    while sources.hasNext():
        source = sources.next()
        if (source_bytes := int(source.stats().sizeInBytes())) == _UNKNOWN_SIZE:
            continue
        if source.nodeName() == "LogicalRDD":
            source_bytes = min(
                source_bytes, source.rdd().getNumPartitions() * _BYTES_PER_SPLIT
            )
        max_bytes = max(max_bytes, source_bytes)
    max_bytes = min(max_bytes, int(plan.stats().sizeInBytes()))
    return min(-(-max_bytes // FILE_BYTES_PER_TASK), _MOST_TASKS)


def spread(rows: DataFrame, num_tasks: int, *keys: ColumnOrName) -> DataFrame:
    """Repartition into ``num_tasks`` partitions ahead of a join, aggregation or window on ``keys``.

    That step then needs no shuffle of its own, but all rows of a key stay in one partition. If
    Spark would use enough tasks anyway, ``rows`` is returned unchanged.
    """
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > get_min_parallelism(rows)
        else rows
    )


def repartition_skewed_keys(
    rows: DataFrame, keys: list[str], split_id: Column, *, sized_like: DataFrame
) -> DataFrame:
    """Repartition once for several windows and aggregations on ``keys`` and a new ``piece`` column.

    Most keys are not split and get ``piece`` 0. A key with many rows in ``sized_like`` is split
    across tasks: ``split_id`` computes each row's ``piece``, and can read the key's required number
    of splits from the ``pieces`` column. Only a few keys per task can be that large, so the
    broadcast list of skewed keys stays small at any scale.
    """
    source_tasks = max(tasks_for_sources(sized_like), 1)
    # Windows sort their rows, which joins have made about twice as wide as those of the source.
    target_tasks = min(2 * source_tasks, _MOST_TASKS)
    needs_more_tasks = target_tasks > get_min_parallelism(rows)
    total_splits = _PIECES_PER_TASK * (
        target_tasks if needs_more_tasks else get_shuffle_partitions(rows)
    )
    rows_per_split = source_tasks * ROWS_PER_TASK / total_splits
    skewed_keys = (
        sized_like.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_split).alias("pieces"))
        .where("pieces > 1")
        .orderBy(desc("pieces"))
        .limit(total_splits)
    )
    split_df = rows.join(broadcast(skewed_keys), keys, "left").select(
        *rows.columns, when(isnull("pieces"), 0).otherwise(split_id).alias("piece")
    )
    return (
        split_df.repartition(target_tasks, *keys, "piece")
        if needs_more_tasks
        else split_df.repartition(*keys, "piece")
    )
