"""64-bit SimHash fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
The bits are split into blocks. Fingerprints that differ in at most r bits differ in at most r
blocks, so one hash table is built for each combination of leading blocks, and only fingerprints
that match on a table's leading blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    cos,
    count,
    lit,
    pi,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from fundlake.functions import ColumnOrName, as_column
from fundlake.llm.batches import (
    map_batches,
    temp_column_name,
    make_text_udf,
    rebatch_by_group,
)
from fundlake.llm.tiles import (
    BUCKET_KEYS,
    TILE_KEYS,
    dealt_into_tiles,
    filter_shared_buckets,
    tile_pairs,
)
from fundlake.llm.words import hash_ngrams, split_on_whitespace
from fundlake.session import estimate_task_count, written

BITS = 64
RADIUS = 3
BLOCK_FINGERPRINTS = 4096

# Lookup table of per-bit votes for each byte value: +1 if the bit is set, else -1.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def simhashes(texts: pa.Array, words_per_term: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text.

    A term that occurs n times has weight 1 + floor(log2 n). A tied vote gives a 0 bit.
    """
    terms, counts = hash_ngrams(
        split_on_whitespace(texts).hashes(), words_per_term
    ).counted()
    weights = np.frexp(counts)[1].astype(np.float64)
    row_offsets = terms.owners() * 256
    # Aggregate weights by byte value first, which is eight times less work than bit by bit.
    votes = [
        np.bincount(row_offsets + byte, weights, 256 * len(terms)).reshape(-1, 256)
        @ _VOTES
        for byte in terms.values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(votes) > 0).view("<i8"))


def with_fingerprints(
    documents: DataFrame,
    text_column: str = "text",
    fingerprint_column: str = "fingerprint",
    words_per_term: int = 2,
) -> DataFrame:
    """Add the SimHash fingerprint of each full text, computed only from its words.

    Terms are lowercase word n-grams; unigrams would make all texts in a language look similar.
    A text shorter than one n-gram is a single term. Null, empty and blank texts get fingerprint 0.
    """
    simhash_fn = partial(simhashes, words_per_term=words_per_term)
    fingerprint_udf = make_text_udf(documents.sparkSession, simhash_fn, "long")
    return documents.withColumn(fingerprint_column, fingerprint_udf(text_column))


def estimate_cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two texts' term weights from their fingerprints.

    The fraction of differing bits estimates the angle as a multiple of pi. The result is 1 for
    identical texts and about 0 for unrelated ones.
    """
    distance = bit_count(as_column(left).bitwiseXOR(as_column(right)))
    return when(2 * distance >= BITS, 0.0).otherwise(cos(pi() * distance / BITS))


def table_masks(radius: int, num_fingerprints: int) -> np.ndarray:
    """Return each table's leading-bit mask, sized so unrelated fingerprints rarely collide."""
    if not 0 <= radius <= 16:
        raise ValueError("The radius must be from 0 to 16 bits.")
    for num_leading in (2, 3, 4):
        if (
            BITS * num_leading // (num_leading + radius)
            >= num_fingerprints.bit_length()
        ):
            break
    edges = [
        BITS * block // (num_leading + radius)
        for block in range(num_leading + radius + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    return np.array(
        list(map(sum, combinations(block_masks, num_leading))), np.uint64
    ).view(np.int64)


def _build_tiles(
    df: DataFrame, column: str, radius: int
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return the distinct fingerprints with a ``copies`` count, their tiles, and the table masks."""
    non_null_df = df.select(col(column).alias("fingerprint")).dropna()
    counts_df = non_null_df.groupBy("fingerprint").agg(count("*").alias("copies"))
    distinct_df = written(
        counts_df.coalesce(estimate_task_count(df.sparkSession, df.count()))
    )
    masks = table_masks(radius, distinct_df.count())
    keys = transform(lit(masks), lambda mask: mask.bitwiseAND(col("fingerprint")))
    entries_df = distinct_df.select("*", posexplode(keys).alias(*BUCKET_KEYS))
    candidates_df = filter_shared_buckets(entries_df, lit(1 / BLOCK_FINGERPRINTS))
    return distinct_df, dealt_into_tiles(candidates_df, ["fingerprint"]), masks


def _find_pairs_within_radius(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs within the radius, each only for the first table where it collides."""
    fingerprints = tiles["fingerprint"].to_numpy()
    table_ids = tiles["table"].to_numpy()
    for left, right in tile_pairs(tiles):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        for table_id, mask in enumerate(masks):
            matches = matches[
                (diff_bits[matches] & mask != 0)
                | (table_ids[left[matches]] <= table_id)
            ]
        yield left[matches], right[matches]


def find_near_fingerprints(
    df: DataFrame, fingerprint_column: str = "fingerprint", radius: int = RADIUS
) -> DataFrame:
    """Return all pairs of distinct fingerprints within ``radius`` bits of each other.

    The output columns are ``low``, ``high`` and ``distance``. Each pair appears once, regardless
    of how many rows share its fingerprints. Nulls are ignored.
    """
    _, tiles_df, masks = _build_tiles(df, fingerprint_column, radius)

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEYS):
            for left, right in _find_pairs_within_radius(batch, masks, radius):
                low, high = np.sort(
                    batch["fingerprint"].to_numpy()[[left, right]], axis=0
                )
                yield pa.record_batch({"low": low, "high": high})

    pairs_df = map_batches(tiles_df, generate_pairs, "low long, high long")
    return pairs_df.withColumn(
        "distance", bit_count(col("low").bitwiseXOR(col("high")))
    )


def with_neighbour_count(
    df: DataFrame, fingerprint_column: str = "fingerprint", radius: int = RADIUS
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits; 0 for a null fingerprint.

    ``df`` is read twice, so materialise its fingerprints first.
    """
    distinct_df, tiles_df, masks = _build_tiles(df, fingerprint_column, radius)

    def count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEYS):
            copies = batch["copies"].to_numpy()
            neighbour_counts = np.zeros(batch.num_rows, np.int64)
            for left, right in _find_pairs_within_radius(batch, masks, radius):
                np.add.at(neighbour_counts, left, copies[right])
                np.add.at(neighbour_counts, right, copies[left])
            result = pa.record_batch(
                {"fingerprint": batch["fingerprint"], "copies": neighbour_counts}
            )
            yield result.filter(neighbour_counts > 0)

    join_key = temp_column_name()
    total_column = temp_column_name()
    counts_df = distinct_df.union(
        map_batches(tiles_df, count_neighbours, distinct_df.schema)
    )
    totals_df = (
        counts_df.groupBy("fingerprint").sum("copies").toDF(join_key, total_column)
    )
    totals_df = written(
        totals_df.coalesce(estimate_task_count(df.sparkSession, distinct_df.count()))
    )
    joined_df = df.join(totals_df, col(fingerprint_column) == col(join_key), "left")
    return joined_df.withColumn("n_near", zeroifnull(col(total_column) - 1)).drop(
        join_key, total_column
    )
