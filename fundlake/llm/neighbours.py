"""Approximate nearest neighbour search by Euclidean distance, using multi-index hashing.

Each vector gets a binary code (see `binary_codes`) and is assigned to one shard of bounded size.
A task takes one shard and one block of queries, retrieves each query's candidates within a Hamming
radius, and reranks them by exact distance. The radius is calibrated on the Hamming distances
between sampled vectors and their exact nearest neighbours in the full dataset.

Vectors are dropped if they are null or zero, contain a null or non-finite value, differ from the
most common dimension, or have a null id. Rows are deduplicated by id, keeping the lexicographically
smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundlake.llm.arrays import matrix_to_lists, lists_to_matrix
from fundlake.llm.batches import map_batches
from fundlake.llm.binary_codes import MultiIndex, Rotation, hamming_distance
from fundlake.operators.ranking import get_top_n_per_group
from fundlake.session import written

# Approximate limits on the vectors and scalar values in one shard or query block.
BLOCK_VECTORS = 1 << 15
BLOCK_NUMBERS = 1 << 22

_FEWEST_PER_SHARD = 2048
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
        "bits": pa.int64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` (id, vector, code) ``rows``, with a Hamming radius for ``k``-NN search."""

    rows: DataFrame
    size: int
    rotation: Rotation
    k: int
    radius: int


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    filtered_df = df.where(F.size("vector") == dimension)
    return filtered_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _with_binary_codes(df: DataFrame, rotation: Rotation) -> DataFrame:
    def add_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "code",
                matrix_to_lists(rotation.codes(lists_to_matrix(batch["vector"]))),
            )

    return written(map_batches(df, add_codes, f"{df.schema.toDDL()}, code array<long>"))


def _sample_by_id(df: DataFrame, size: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``size`` rows by hashing their ids."""
    hash_bucket = pmod(xxhash64("id"), lit(max(size, 1)))
    return (
        df.where(hash_bucket < 2 * max_rows).orderBy(hash_bucket, "id").limit(max_rows)
    )


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    recall: float = 0.98,
    bits: int = 128,
    sample_rows: int = 8192,
    calibration_rows: int = 128,
) -> VectorIndex:
    """Index all valid vectors and calibrate the search radius for the target ``recall`` at ``k``.

    The rotation is fitted on at most ``sample_rows`` vectors, and the radius is calibrated on the
    exact neighbours of at most ``calibration_rows`` vectors.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    dimensions_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, approx_size = dimensions_df.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    deduplicated_df = _deduplicate_by_id(valid_df, dimension)
    sample = _sample_by_id(deduplicated_df, approx_size, sample_rows).toArrow()[
        "vector"
    ]
    points = lists_to_matrix(sample) if len(sample) else np.zeros((1, dimension))
    rotation = Rotation.fit(points.astype(np.float64), bits)
    encoded_df = _with_binary_codes(deduplicated_df, rotation)
    index = VectorIndex(encoded_df, encoded_df.count(), rotation, k, bits)
    exact_df = _search(
        index,
        _sample_by_id(encoded_df, index.size, calibration_rows),
        calibration_rows,
        bits,
    )
    hamming_distances = sorted(
        row.bits for row in exact_df.select("bits").collect()
    ) or [bits]
    return replace(
        index, radius=int(np.quantile(hamming_distances, recall, method="higher"))
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance`` for each neighbour found.

    Distances are exact, in double precision, and ties go to the smaller id. A query never matches
    its own id. Each query returns ``index.k`` rows, or all other vectors if there are fewer.
    Queries with too few results within the radius are retried with a larger one.
    """
    valid_df = _filter_valid_vectors(queries, id_column, vector_column)
    pending_df = _with_binary_codes(
        _deduplicate_by_id(valid_df, len(index.rotation.centre)), index.rotation
    )
    num_pending = pending_df.count()
    radius = index.radius
    radius_step = 4
    results = []
    while num_pending and radius < index.rotation.bits and index.size > index.k:
        neighbours_df = written(_search(index, pending_df, num_pending, radius))
        completed_df = neighbours_df.where(col("rank") == index.k).select("query_id")
        results.append(neighbours_df.join(completed_df, "query_id", "left_semi"))
        pending_df = written(
            pending_df.join(completed_df.toDF("id"), "id", "left_anti")
        )
        num_pending = pending_df.count()
        radius = radius + radius_step
        radius_step = 2 * radius_step
    if num_pending or not results:
        results.append(_search(index, pending_df, num_pending, index.rotation.bits))
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", "vec_id", "distance"
    )


def measure_recall(index: VectorIndex, queries: DataFrame, **columns: str) -> float:
    """Return the recall of the approximate search against a brute-force search."""
    exact_df = nearest_neighbours(
        replace(index, radius=index.rotation.bits), queries, **columns
    )
    approx_df = nearest_neighbours(index, queries, **columns).withColumn(
        "found", lit(1)
    )
    joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _search(
    index: VectorIndex, queries: DataFrame, num_queries: int, radius: int
) -> DataFrame:
    """Return the ranked top-k neighbours within Hamming ``radius`` of each encoded query.

    ``num_queries`` only determines the number of query blocks, so an estimate is enough.
    """
    max_vectors = max(
        1, min(BLOCK_VECTORS, BLOCK_NUMBERS // len(index.rotation.centre))
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        index.size // max_vectors + 1, min(parallelism, index.size // _FEWEST_PER_SHARD)
    )
    num_blocks = num_queries // max_vectors + 1
    k = index.k
    brute_force = radius >= index.rotation.bits

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(F.hash("id"), lit(num_buckets)).alias(bucket_column),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_column),
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _FOUND.empty_table()
        ids = shard["id"].to_numpy()
        codes = lists_to_matrix(shard["code"])
        vectors = lists_to_matrix(shard["vector"]).astype(np.float64)
        multi_index = None if brute_force else MultiIndex(codes, radius)
        results = []
        query_rows = zip(
            block["id"].to_numpy(),
            lists_to_matrix(block["vector"]),
            lists_to_matrix(block["code"]),
        )
        for query_id, vector, code in query_rows:
            indices = (
                np.arange(len(ids)) if brute_force else multi_index.within_radius(code)
            )
            indices = indices[ids[indices] != query_id]
            distances = np.sqrt(np.square(vectors[indices] - vector).sum(axis=1))
            top_k = np.lexsort([ids[indices], distances])[:k]
            indices = indices[top_k]
            query_ids = np.full(len(top_k), query_id)
            results.append(
                (
                    query_ids,
                    ids[indices],
                    distances[top_k],
                    hamming_distance(codes[indices], code),
                )
            )
        return pa.table(list(map(np.concatenate, zip(*results))), schema=_FOUND)

    index_groups = bucket_and_replicate(
        index.rows, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidates_df = index_groups.cogroup(query_groups).applyInArrow(
        search_shard, from_arrow_schema(_FOUND)
    )
    return get_top_n_per_group(
        candidates_df, ["query_id"], [asc("distance"), asc("vec_id")], k
    )
