"""Similarity self-join of texts on the Jaccard similarity of their word n-grams.

1. Sketch each text once. Texts with the same shingle set are duplicates, and only one of them,
   the *representative*, is passed to later stages.
2. Group representatives that share a MinHash band into tiles (see `tiles`). A pair is evaluated
   only in its first matching band. Hot buckets are pruned first, in linear time and without
   changing any edge: texts that share only a passage are removed, and texts that differ only in
   words unique to them, such as a date, are treated as duplicates.
3. Compare signatures incrementally within each tile, dropping a candidate pair as soon as it is
   almost certain to miss the threshold (see `minhash`).
4. Fetch texts only for tiles that still have candidate pairs, and verify those pairs exactly.
5. Summarise each tile as a match count and one edge per text, never as a row per pair.

Texts are lowercased and split on whitespace, and shingles are compared by 64-bit hashes. A text
shorter than the shingle size forms a single shingle. The similarity threshold is inclusive. A row
with no words or a null id matches nothing. A repeated row is treated like any other duplicate,
and different texts with the same id are different documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    md5,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fundlake.llm.arrays import (
    RaggedArray,
    lists_to_matrix,
    sizes_to_offsets,
    slice_by_weight,
)
from fundlake.llm.batches import (
    MAX_CHUNK_BYTES,
    group_offsets,
    map_batches,
    temp_column_name,
    make_text_udf,
    text_slices,
    estimate_text_bytes,
    rebatch_by_group,
)
from fundlake.llm.minhash import SimilarityConfig
from fundlake.llm.tiles import (
    BUCKET_KEYS,
    TILE_KEYS,
    dealt_into_tiles,
    filter_shared_buckets,
    tile_pairs,
)
from fundlake.operators.graph import connected_components
from fundlake.operators.joins import keyed_lookup
from fundlake.session import estimate_task_count, written

# A block of a bucket holds about this many texts or this many shingles, whichever comes first.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 19

# A bucket with more blocks than this is hot: counting its shingles is cheaper than comparing texts.
CROWD_BLOCKS = 8

# Broadcast up to this many ids when looking up their texts; above it, the texts are shuffled.
MAX_BROADCAST_IDS = 4_000_000

# ``version`` is a hash of the text, used to distinguish rows that share an id.
_NODE = ["doc_id", "version"]
_WORDS_AT_ONCE = 1 << 20
_ROWS_PER_FILE = 250_000


class _Edges(NamedTuple):
    """Pairs of row indices into ``tiles``, with their Jaccard similarity."""

    tiles: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _node_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        col(id_column).cast("long").alias("doc_id"),
        F.hash(text_column).alias("version"),
    ]


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``n_links`` counts the other rows similar to it, including duplicates. A cluster is a connected
    component of the similarity graph, and ``class_id`` is its lowest id.
    """
    clusters = _assign_clusters(documents, similarity, id_column, text_column)
    return clusters.select("doc_id", col("first.doc_id").alias("class_id"), "n_links")


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between representatives, and each row's representative.

    Edges have ``low_id``, ``high_id`` and ``jaccard``; members have ``doc_id`` and
    ``representative_id``. A group of n near-duplicates has up to n^2 / 2 edges, so prefer
    :func:`jaccard_join` for a whole corpus.
    """
    sketches, representatives, tiles = _generate_candidates(
        documents, similarity, id_column, text_column
    )

    def emit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _verify_pairs(similarity, batches):
            low, high = np.sort(
                edges.tiles["doc_id"].to_numpy()[[edges.left, edges.right]], axis=0
            )
            yield pa.record_batch(
                {"low_id": low, "high_id": high, "jaccard": edges.jaccard}
            )

    representative_ids = representatives.select("digest", col("doc_id").alias("chosen"))
    members = sketches.join(representative_ids, "digest", "left").select(
        "doc_id", coalesce("chosen", "doc_id").alias("representative_id")
    )
    return (
        map_batches(tiles, emit_pairs, "low_id long, high_id long, jaccard double"),
        members,
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the lowest id from each cluster, leaving its columns unchanged."""
    clusters = written(_assign_clusters(documents, similarity, id_column, text_column))
    id_key = temp_column_name()
    node_key = temp_column_name()
    matched_ids = _prepare_join_ids(
        clusters.where("n_links > 0").select(col("doc_id").alias(id_key))
    )
    join_condition = col(id_column) == col(id_key)
    roots = clusters.where(struct(*_NODE) == col("first")).select(
        col("first").alias(node_key)
    )
    deduplicated = (
        documents.join(matched_ids, join_condition, "left_semi")
        .withColumn(node_key, struct(*_node_columns(id_column, text_column)))
        .dropDuplicates([node_key])
        .join(roots.hint("merge"), node_key, "left_semi")
        .drop(node_key)
    )
    return documents.join(matched_ids, join_condition, "left_anti").union(deduplicated)


def _estimate_file_count(materialised_df: DataFrame, fanout: int = 1) -> int:
    """Estimate the file count for a derived table; one file per partition would be too small."""
    row_count = materialised_df.count() * fanout
    return max(
        estimate_task_count(materialised_df.sparkSession, row_count),
        row_count // _ROWS_PER_FILE,
    )


def _prepare_join_ids(ids: DataFrame) -> DataFrame:
    """Deduplicate the ids of a materialised table, adding a broadcast hint if they are few enough."""
    ids = written(ids.distinct().coalesce(_estimate_file_count(ids)))
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's node, the lowest node in its cluster (``first``), and ``n_links``."""
    sketches, representatives, tiles = _generate_candidates(
        documents, similarity, id_column, text_column
    )
    node_type = "struct<doc_id: long, version: int>"
    edge_schema = f"source {node_type}, target {node_type}, links long"
    star_edges = map_batches(tiles, partial(_summarise_edges, similarity), edge_schema)
    star_edges = written(star_edges.repartition(_estimate_file_count(representatives)))
    link_counts = star_edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    by_digest = (
        representatives.select("digest", "copies", struct(*_NODE).alias("node"))
        .join(link_counts, "node", "left")
        .join(
            connected_components(star_edges).where("node <> component"), "node", "left"
        )
    )
    return sketches.join(by_digest, "digest", "left").select(
        *_NODE,
        coalesce("component", "node", struct(*_NODE)).alias("first"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def _generate_candidates(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's digest, the representatives, and the sorted tiles of candidate texts."""
    texts = documents.select(
        *_node_columns(id_column, text_column), col(text_column).alias("text")
    )
    sketch_schema = "size long, digest binary, signature array<long>"
    sketch_udf = make_text_udf(documents.sparkSession, similarity.sketch, sketch_schema)
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    sketches = written(
        texts.select(*_NODE, sketch_udf("text").alias("sketch"))
        .select(*_NODE, "sketch.*")
        .withColumn("digest", when(is_eligible, col("digest")))
    )
    representatives, collisions = _find_bucket_collisions(sketches, similarity)
    if not (hot_buckets := collisions.where(col("blocks") > CROWD_BLOCKS)).isEmpty():
        neighbour_texts = _get_node_texts(
            _get_neighbouring_entries(hot_buckets, collisions), texts
        )
        sketches = written(
            _prune_hot_buckets(
                sketches, representatives, hot_buckets, neighbour_texts, similarity
            )
        )
        representatives, collisions = _find_bucket_collisions(sketches, similarity)

    with_signatures = collisions.join(
        representatives.drop("digest").hint("merge"), _NODE
    )
    candidates = written(
        map_batches(
            dealt_into_tiles(with_signatures, _NODE),
            partial(_prune_tiles, similarity),
            "table int, key long, tile long, doc_id long, version int, copies long, "
            "place int, partners array<int>",
        ).repartition(_estimate_file_count(collisions))
    )
    tiles = candidates.join(_get_node_texts(candidates, texts).hint("merge"), _NODE)
    tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "place")
    return sketches.select(*_NODE, "digest"), representatives, tiles


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    matched_texts = texts.join(
        _prepare_join_ids(nodes.select("doc_id")), "doc_id", "left_semi"
    )
    return matched_texts.dropDuplicates(_NODE)


def _find_bucket_collisions(
    sketches: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return one representative per digest, and their entries in shared LSH buckets."""
    num_files = _estimate_file_count(sketches, similarity.bands)
    min_record = F.min(struct(*_NODE, "size", "signature"))
    representatives = written(
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(min_record.alias("lowest"), count("*").alias("copies"))
        .select("digest", "lowest.*", "copies")
        .coalesce(num_files)
    )
    excess_shingles = greatest(col("size") - BLOCK_SHINGLES // BLOCK_TEXTS, lit(0))
    bands = representatives.select(
        *_NODE,
        excess_shingles.alias("excess"),
        posexplode("signature").alias(*BUCKET_KEYS),
    )
    collisions = filter_shared_buckets(
        bands, 1 / BLOCK_TEXTS + col("excess") / BLOCK_SHINGLES
    )
    return representatives, written(collisions.drop("excess").coalesce(num_files))


def _get_neighbouring_entries(
    hot_buckets: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return the entries of every bucket with a hot-bucket member, covering all its candidates."""
    member_entries = collisions.join(hot_buckets, _NODE, "left_semi")
    return keyed_lookup(collisions, member_entries.select(*BUCKET_KEYS))


def _prune_hot_buckets(
    sketches: DataFrame,
    representatives: DataFrame,
    hot_buckets: DataFrame,
    neighbour_texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update sketches to shrink hot buckets without changing any edge.

    Shared shingles are counted across ``neighbour_texts``. A member with too few cannot match any
    text, so its signature is set to null. Members with the same size and shared shingles are
    equally similar to any other text, so if they are also similar to each other, they get the same
    digest and are treated as duplicates.
    """
    shingle_udf = make_text_udf(
        sketches.sparkSession, similarity.shingle_lists, "array<long>"
    )
    shingle_lists = written(
        neighbour_texts.select(*_NODE, shingle_udf("text").alias("shingles"))
    )
    node_shingles = shingle_lists.select(*_NODE, explode("shingles").alias("shingle"))
    shared_shingles = (
        node_shingles.groupBy("shingle").count().where("count > 1").select("shingle")
    )
    fingerprint = concat_ws(" ", bit_xor("shingle"), bit_xor(xxhash64("shingle")))
    overlap_stats = (
        keyed_lookup(node_shingles, shared_shingles)
        .groupBy(*_NODE)
        .agg(count("*").alias("shared"), fingerprint.alias("core"))
        .join(hot_buckets, _NODE, "left_semi")
        .join(representatives, _NODE)
        .select("digest", "shared", "core")
    )
    size, shared = col("size"), col("shared")
    duplicate_digest = when(
        shared / (2 * size - shared) >= similarity.threshold,
        unhex(md5(concat_ws(" ", size, "core"))),
    )
    can_match = shared.isNull() | (shared / size >= similarity.threshold)
    return sketches.join(overlap_stats, "digest", "left").select(
        *_NODE,
        size,
        coalesce(duplicate_digest, "digest").alias("digest"),
        when(can_match, col("signature")).alias("signature"),
    )


def _prune_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows of candidate pairs that pass the size and signature filters.

    Adds ``place``, an ascending row number, and ``partners``, the relative offsets of paired rows.
    """
    for tiles in rebatch_by_group(batches, TILE_KEYS):
        signatures = lists_to_matrix(tiles["signature"])
        band = tiles["table"].to_numpy()
        size = tiles["size"].to_numpy()
        pairs = []
        for left, right in tile_pairs(tiles):
            upper_bound = np.minimum(size[left], size[right]) / np.maximum(
                size[left], size[right]
            )
            first_shared_band = (signatures[left] == signatures[right]).argmax(axis=1)
            eligible = (upper_bound >= similarity.threshold) & (
                first_shared_band == band[left]
            )
            pairs.append(
                np.array(
                    similarity.prune(signatures, left[eligible], right[eligible]),
                    np.int32,
                )
            )
        left, right = np.concatenate(pairs, axis=1)
        is_candidate = np.zeros(tiles.num_rows, bool)
        is_candidate[left] = is_candidate[right] = True
        positions = np.cumsum(is_candidate, dtype=np.int32)
        counts = np.bincount(left, minlength=tiles.num_rows)[is_candidate]
        partners = RaggedArray(
            positions[right] - positions[left], sizes_to_offsets(counts)
        )
        rows = tiles.select([*TILE_KEYS, *_NODE, "copies"]).filter(is_candidate)
        yield rows.append_column(
            "place", pa.array(positions[is_candidate])
        ).append_column("partners", partners.to_lists())


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Edges]:
    """Yield the pairs whose exact similarity meets the threshold, a few tiles at a time."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        bounds = group_offsets(batch, TILE_KEYS)
        tile_bytes = RaggedArray(estimate_text_bytes(batch["text"]), bounds).reduce()
        for chunk in slice_by_weight(tile_bytes, MAX_CHUNK_BYTES):
            tiles = batch[bounds[chunk.start] : bounds[chunk.stop]]
            texts, partners = tiles["text"], RaggedArray.of_lists(tiles["partners"])
            sets = RaggedArray.stacked(
                [similarity.shingles(texts[span]) for span in text_slices(texts)]
            )
            left = partners.owners()
            right = left + partners.values
            overlap = np.empty(len(left), np.int64)
            for start, end in pairwise(group_offsets(tiles, TILE_KEYS).tolist()):
                pair_slice = slice(partners.offsets[start], partners.offsets[end])
                offsets = sets.offsets[start : end + 1]
                tile = RaggedArray(
                    sets.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
                overlap[pair_slice] = _intersection_sizes(
                    tile, left[pair_slice] - start, right[pair_slice] - start
                )
            jaccard = overlap / (sets.sizes[left] + sets.sizes[right] - overlap)
            is_match = jaccard >= similarity.threshold
            yield _Edges(tiles, left[is_match], right[is_match], jaccard[is_match])


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size, using bitsets with one bit per shared value."""
    _, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[codes]
    bit_idx = np.cumsum(frequencies > 1)[codes[is_shared]]
    bitsets = np.zeros((len(sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (sets.owners()[is_shared], bit_idx // 64),
        1 << (bit_idx % 64).astype(np.uint64),
    )
    chunks = slice_by_weight(np.full(len(left), bitsets.shape[1]), _WORDS_AT_ONCE)
    return np.concatenate(
        [
            np.bitwise_count(bitsets[left[chunk]] & bitsets[right[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _summarise_edges(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched row's match count and the lowest node in its component within the tile."""
    for tiles, left, right, _ in _verify_pairs(similarity, batches):
        sources = np.concatenate([left, right])
        targets = np.concatenate([right, left])
        link_counts = np.zeros(tiles.num_rows, np.int64)
        np.add.at(link_counts, sources, tiles["copies"].to_numpy()[targets])

        node_order = np.lexsort([tiles[name].to_numpy() for name in reversed(_NODE)])
        min_rank = np.argsort(node_order)
        while (min_rank[sources] != min_rank[targets]).any():
            np.minimum.at(min_rank, sources, min_rank[targets])
            min_rank = min_rank[node_order[min_rank]]
        nodes = tiles.select(_NODE).to_struct_array()
        star_edges = {
            "source": nodes,
            "target": nodes.take(node_order[min_rank]),
            "links": link_counts,
        }
        yield pa.record_batch(star_edges).filter(link_counts > 0)
