"""Size-bounded sampling of training data from a corpus of any size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

MAX_LABELS = 2000

# Oversample to compensate for rows that are later removed by deduplication.
_OVERSAMPLING_FACTOR = 1.5

# Fixed overhead added to each text's byte size, which also caps the number of very short texts.
_BYTES_PER_TEXT = 100

_HASH_RANGE = 1 << 52


def balanced_sample(df: DataFrame, budget: int, row_size: Column) -> DataFrame:
    """Sample distinct rows up to a total size of ``budget``, split equally across labels.

    ``df`` must have a ``label`` column; rows with a null label are excluded. Rows are sampled from
    the whole table by content hash, so the result doesn't depend on partitioning. They are
    selected in hash order, regardless of size, until their label's budget is exhausted. Rows
    larger than the per-label budget are never selected.
    """
    df = df.where(col("label").isNotNull() & (row_size <= budget))
    label_sizes = dict(
        df.groupBy("label").agg(F.sum(row_size)).limit(MAX_LABELS + 1).collect()
    )
    if len(label_sizes) > MAX_LABELS:
        raise ValueError(
            f"More than {MAX_LABELS} different labels; is this the right column?"
        )
    if not label_sizes:
        return df.limit(0)
    label_budget = budget / len(label_sizes)
    fractions = [
        _OVERSAMPLING_FACTOR * label_budget / total for total in label_sizes.values()
    ]
    fraction = map_from_arrays(lit(list(label_sizes)), lit(fractions))[col("label")]
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled_df = df.where((row_hash < fraction) & (row_size <= label_budget)).distinct()
    running_size = F.sum(row_size).over(Window.partitionBy("label").orderBy(row_hash))
    return (
        sampled_df.withColumn("_used", running_size)
        .where(col("_used") <= label_budget)
        .drop("_used")
    )


def sample_texts(
    df: DataFrame, text: Column, label: Column, max_bytes: int
) -> pa.RecordBatch:
    """Collect up to ``max_bytes`` of distinct, untruncated labelled texts in deterministic order."""
    sample_df = balanced_sample(
        df.select(text.alias("text"), label.alias("label")),
        max_bytes,
        octet_length("text") + _BYTES_PER_TEXT,
    )
    table = (
        sample_df.withColumn("draw", xxhash64("label", "text"))
        .toArrow()
        .sort_by("draw")
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("text", "label")}
    )
