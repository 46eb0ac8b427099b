"""Approximate nearest neighbour search over return profiles, using an inverted file (IVF) index.

A bounded sample of instruments serve as *leaders* (cell centres). Each instrument is assigned to
its nearest leader's cell and probes all members of its nearest few cells. To handle skew, cells
are split into tiles of bounded size, which spreads a large cell over many tasks without changing
the result. Reported similarities are exact; only the choice of neighbours is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from fundlake.models import kernels
from fundlake.models.profiles import Profiles
from fundlake.operators.ranking import get_top_n_per_group
from fundlake.session import checkpoint

cloudpickle.register_pickle_by_value(kernels)

MAX_LEADERS = 16_384
MEMBERS_PER_TILE = 4096
CELLS_SEARCHED = 8

_MATCHES_SCHEMA = (
    "instrument_id bigint, matches array<bigint>, similarities array<double>"
)


def similar_instruments(
    profiles: Profiles,
    k: int,
    seed: int,
    num_probes: int = CELLS_SEARCHED,
    members_per_tile: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return each instrument's ``k`` nearest neighbours, or all others if there are fewer."""
    # Fetch one extra match, as an instrument may match itself.
    num_matches = k + 1
    assignments = checkpoint(
        _assign_nearest_leaders(profiles, max(num_probes, num_matches), seed)
    )
    cell_matches = _search_cells(assignments, num_matches, num_probes, members_per_tile)
    # Include the leaders as candidates so there are enough neighbours even when cells are small.
    candidates = (
        cell_matches.unionByName(assignments.drop("profile"))
        .select("instrument_id", inline(arrays_zip("matches", "similarities")))
        .toDF("instrument_id", "neighbour_id", "similarity")
        .where("neighbour_id <> instrument_id")
        .repartition("instrument_id")
        .groupBy("instrument_id", "neighbour_id")
        .agg(F.round(F.max("similarity"), 12).alias("similarity"))
    )
    order = [desc("similarity"), asc("neighbour_id")]
    return get_top_n_per_group(
        candidates, ["instrument_id"], order, k, "neighbour_rank"
    ).select("instrument_id", "neighbour_rank", "neighbour_id", "similarity")


def _assign_nearest_leaders(profiles: Profiles, k: int, seed: int) -> DataFrame:
    """Return each profile with its ``k`` nearest leaders in ``matches``."""
    num_leaders = max(k, min(isqrt(profiles.count), MAX_LEADERS))
    df = profiles.rows.select("instrument_id", "profile")
    sample = (
        df.orderBy(xxhash64(lit(seed), "instrument_id")).limit(num_leaders).toArrow()
    )
    leaders = df.sparkSession.sparkContext.broadcast(sample)

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = leaders.value["instrument_id"].to_numpy()
            targets = kernels.to_profile_matrix(leaders.value)
            matches = kernels.top_k_matches(batch, ids, targets, k)
            yield pa.record_batch(
                {
                    "instrument_id": batch["instrument_id"],
                    **matches,
                    "profile": batch["profile"],
                }
            )

    return df.mapInArrow(assign_leaders, f"{_MATCHES_SCHEMA}, profile array<double>")


def _search_cells(
    assignments: DataFrame, k: int, num_probes: int, members_per_tile: int
) -> DataFrame:
    """Return each instrument's top ``k`` matches in every member bucket of its nearest cells."""
    probes = assignments.select(
        "instrument_id",
        "profile",
        posexplode(F.slice("matches", 1, num_probes)).alias("choice", "cell"),
    )
    is_member = col("choice") == 0
    # Salt skewed cells: hash members into "share" buckets and queries into "party" buckets, then
    # pair all buckets. The bucket counts have one row per leader, small enough to broadcast.
    bucket_counts = probes.groupBy("cell").agg(
        ceil(count_if(is_member) / members_per_tile).alias("shares"),
        ceil(count("*") / (members_per_tile * num_probes)).alias("parties"),
    )
    probes = probes.join(broadcast(bucket_counts.where("shares > 0")), "cell")

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    salt = xxhash64("instrument_id", "cell")
    columns = ["cell", "instrument_id", "profile"]
    queries = probes.select(
        *columns, explode_buckets("shares"), pmod(salt, "parties"), lit(False)
    )
    members = probes.where(is_member)
    members = members.select(
        *columns, pmod(salt, "shares"), explode_buckets("parties"), lit(True)
    )
    tiled = queries.union(members).toDF(*columns, "share", "party", "member")

    def search_tile(tile: pa.Table) -> pa.Table:
        tile_members = tile.filter(tile["member"])
        tile_queries = tile.filter(~tile["member"].to_numpy())
        if not tile_members.num_rows or not tile_queries.num_rows:
            return pa.table({})
        ids = tile_members["instrument_id"].to_numpy()
        targets = kernels.to_profile_matrix(tile_members)
        matches = kernels.top_k_matches(tile_queries, ids, targets, k)
        return pa.table({"instrument_id": tile_queries["instrument_id"], **matches})

    return tiled.groupBy("cell", "share", "party").applyInArrow(
        search_tile, _MATCHES_SCHEMA
    )
