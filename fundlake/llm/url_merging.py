"""Distributed merging of each host's path shapes into templates.

Wide trees are merged top-down, one level per pass. Each group of merged siblings becomes an
independent subtree, which is merged in a single task once it is narrow enough. However the work is
split, the templates match those that `url_tree.merge_shapes` produces for the whole host.

In intermediate rows, ``branch`` identifies a shape's subtree within its host, ``prefix`` is the
template built so far, and ``rest`` is the part of the shape below the subtree's root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    length,
    lit,
    posexplode,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundlake.llm.batches import map_batches
from fundlake.llm.url_tree import LabelCounts, merge_shapes, merge_siblings
from fundlake.session import iterate

_TREE_KEYS = ("host", "branch")
_ROWS_PER_BATCH = 10_000

_GROUPS_SCHEMA = pa.schema(
    dict.fromkeys([*_TREE_KEYS, "segment", "leader", "shown"], pa.string())
)
_ENDINGS_SCHEMA = pa.schema(
    dict.fromkeys([*_TREE_KEYS, "rest", "ending"], pa.string())
    | dict.fromkeys(["labelled", "bad"], pa.int64())
)


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*_TREE_KEYS, *keys).agg(
        *(F.sum(n).alias(n) for n in ("labelled", "bad"))
    )


def _map_trees(
    df: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))

    # Spark cannot estimate the output size, so hint a sort-merge join to prevent a broadcast.
    return map_batches(df, process_batches, from_arrow_schema(schema)).hint("merge")


def _group_siblings(df: DataFrame, z_threshold: float) -> DataFrame:
    """Assign each top-level ``segment`` to a group using label counts at the nodes ``below`` it."""
    # Paths never contain "?", so it is safe to use as an end-of-path sentinel.
    segments = split(concat("below", lit("/?")), "/")
    node_ids = transform(
        "steps", lambda _, depth: xxhash64(F.slice("steps", 1, depth + 1))
    )
    nodes_df = df.withColumn("steps", segments).select(
        "*", posexplode(node_ids).alias("depth", "at")
    )
    counts_df = _sum_label_counts(
        nodes_df.where("depth = 0 OR labelled > 0"), "segment", "depth", "at"
    )
    # Skip nodes that are labelled under only one sibling, since they cannot distinguish any pair.
    comparable_df = (
        counts_df.withColumn(
            "siblings", count("*").over(Window.partitionBy(*_TREE_KEYS, "at"))
        )
        .where("depth = 0 OR siblings > 1")
        .withColumn(
            "total", F.max("labelled").over(Window.partitionBy(*_TREE_KEYS, "segment"))
        )
        .repartition(*_TREE_KEYS)
        .sortWithinPartitions(*_TREE_KEYS, desc("total"), "segment")
        .select(*_TREE_KEYS, "segment", "at", "labelled", "bad")
    )

    def merge_levels(rows: Iterator[dict]) -> Iterator[tuple]:
        for tree_key, level_rows in groupby(rows, itemgetter(*_TREE_KEYS)):
            siblings = (
                (
                    segment,
                    {
                        row["at"]: LabelCounts(row["labelled"], row["bad"])
                        for row in segment_rows
                    },
                )
                for segment, segment_rows in groupby(level_rows, itemgetter("segment"))
            )
            yield from (
                (*tree_key, *merged) for merged in merge_siblings(siblings, z_threshold)
            )

    return _map_trees(comparable_df, merge_levels, _GROUPS_SCHEMA)


def _split_wide_trees(
    df: DataFrame, z_threshold: float, max_width: int
) -> DataFrame | None:
    """Split trees with over ``max_width`` shapes of one length, or return None if there are none."""
    segments = split("rest", "/")
    length_counts_df = (
        df.where("rest != ''").groupBy(*_TREE_KEYS, size(segments)).count()
    )
    wide_df = length_counts_df.where(col("count") > max_width).select(*_TREE_KEYS)
    if wide_df.isEmpty():
        return None
    split_df = df.withColumn("segment", get(segments, 1))
    split_df = split_df.withColumn("below", substr("rest", length("segment") + 2))
    groups_df = _group_siblings(
        split_df.where("rest != ''").join(wide_df, list(_TREE_KEYS), "semi"),
        z_threshold,
    )
    subtree_columns = {
        "branch": concat("branch", lit("/"), "leader"),
        "prefix": concat("prefix", lit("/"), "shown"),
        "rest": when(col("leader").isNotNull(), col("below")),
    }
    return (
        split_df.join(groups_df, [*_TREE_KEYS, "segment"], "left")
        .withColumns(
            {name: coalesce(value, name) for name, value in subtree_columns.items()}
        )
        .select(df.columns)
    )


def with_templates(
    shapes_df: DataFrame, z_threshold: float, max_width: int
) -> DataFrame:
    """Add a ``template`` per ``host`` and ``shape``, summing ``labelled`` and ``bad`` per template.

    A tree is loaded into a single task only if it has at most ``max_width`` shapes of each length.
    """
    initial_df = shapes_df.withColumns(
        {"branch": lit(""), "prefix": lit(""), "rest": col("shape")}
    )
    split_df = iterate(
        initial_df, lambda df, _: _split_wide_trees(df, z_threshold, max_width)
    )

    def merge_trees(rows: Iterator[dict]) -> Iterator[tuple]:
        for tree_key, tree_rows in groupby(rows, itemgetter(*_TREE_KEYS)):
            counts = map(itemgetter("rest", "labelled", "bad"), tree_rows)
            yield from (
                (*tree_key, *merged) for merged in merge_shapes(counts, z_threshold)
            )

    trees_df = (
        _sum_label_counts(split_df, "rest")
        .repartition(*_TREE_KEYS)
        .sortWithinPartitions(*_TREE_KEYS)
    )
    return (
        split_df.drop("labelled", "bad")
        .join(_map_trees(trees_df, merge_trees, _ENDINGS_SCHEMA), [*_TREE_KEYS, "rest"])
        .select(*shapes_df.columns, concat("prefix", "ending").alias("template"))
    )
