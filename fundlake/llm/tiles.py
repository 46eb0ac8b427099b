"""Candidate pair generation within hash buckets of any size.

Each row has one key in each of several hash tables. A bucket too large for one task is split into
blocks, and each pair of blocks forms a *tile*, so any two rows in the bucket are paired in exactly
one tile of bounded size. Pairs are generated inside tasks in bounded batches and are never
materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from fundlake.llm.arrays import RaggedArray, ranges, slice_by_weight
from fundlake.llm.batches import group_offsets
from fundlake.operators.joins import splittable

BUCKET_KEYS = ["table", "key"]
TILE_KEYS = [*BUCKET_KEYS, "tile"]

_PAIRS_PER_BATCH = 1 << 15


def filter_shared_buckets(entries_df: DataFrame, load: Column) -> DataFrame:
    """Keep entries whose bucket (``table`` and ``key``) contains more than one entry.

    ``load`` is the fraction of a block that an entry occupies. Adds a ``blocks`` column with the
    number of blocks the entry's bucket needs.
    """
    shared_buckets_df = (
        entries_df.groupBy(*BUCKET_KEYS)
        .agg(count("*").alias("entries"), ceil(F.sum(load)).alias("load"))
        .where("entries > 1")
        .select(*BUCKET_KEYS, least("entries", "load").alias("blocks"))
    )
    return entries_df.join(splittable(shared_buckets_df).hint("merge"), BUCKET_KEYS)


def dealt_into_tiles(entries_df: DataFrame, id_columns: list[str]) -> DataFrame:
    """Replicate each entry to every tile that contains its block, then repartition by tile.

    ``side`` is -1 or 1 in a tile of two different blocks, and 0 when a block is paired with itself.
    """
    block = pmod(xxhash64(*id_columns), "blocks")
    other_block = col("other")
    replicated_df = entries_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled_df = replicated_df.withColumns(
        {
            "tile": least(block, other_block) * col("blocks")
            + greatest(block, other_block),
            "side": signum(block - other_block).cast("byte"),
        }
    ).drop("blocks", "other")
    return tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "side", *id_columns
    )


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in a batch of complete tiles, in ascending order."""
    side = tiles["side"].to_numpy()
    is_right = RaggedArray((side > 0).astype(np.int64), group_offsets(tiles, TILE_KEYS))
    row_indices = np.arange(len(side))
    end = is_right.spread(is_right.offsets[1:])
    right_start = end - is_right.spread(is_right.reduce())
    start = np.select([side == 0, side < 0], [row_indices + 1, right_start], end)
    counts = end - start
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_indices[chunk], counts[chunk]), ranges(
            start[chunk], counts[chunk]
        )
