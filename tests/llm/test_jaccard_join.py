"""Tests for the Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    format_string,
    lit,
    repeat,
    when,
)

from fundlake.llm import jaccard_join as join
from fundlake.llm.arrays import lists_to_matrix
from fundlake.llm.minhash import SimilarityConfig
from fundlake.llm.tiles import TILE_KEYS, dealt_into_tiles, filter_shared_buckets
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    brute_force_jaccard_pairs,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, "bb")
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate a corpus for near-duplicate detection.

    Includes variants above and below the threshold, a chain of incremental edits, duplicates
    and texts that share a passage.
    """
    rng = Random(0)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    corpus = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(200)
    ] + chain
    corpus += [
        f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(100)
    ]
    corpus += [f"{base_text} page {n}" for n in range(20)]
    corpus += [generate_text(rng, rng.randint(1, 80)) for _ in range(100)]
    corpus += [text.upper() for text in rng.sample(corpus, 30)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("small_limits", [False, True])
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, monkeypatch, configure, small_limits
):
    if small_limits:
        monkeypatch.setattr(join, "BLOCK_TEXTS", 8)
        monkeypatch.setattr(join, "CROWD_BLOCKS", 2)
        monkeypatch.setattr(join, "MAX_BROADCAST_IDS", 0)
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "101"})
    links = brute_force_jaccard_pairs(texts)
    class_ids = list(range(len(texts)))
    for a, b in links:
        low, high = sorted((class_ids[a], class_ids[b]))
        if low != high:
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    link_counts = np.bincount(np.ravel(list(links)), minlength=len(texts))
    actual = collect_sorted(join.jaccard_join(make_documents(spark, texts)))
    assert actual == list(zip(range(len(texts)), class_ids, link_counts.tolist()))


def test_returns_each_representative_pair_once_with_similarity(spark, texts):
    pairs, members = join.find_similar_pairs(
        make_documents(spark, texts), SimilarityConfig(3, 0.7)
    )
    links = brute_force_jaccard_pairs(texts, 3, 0.7)
    representatives = {
        b: a for (a, b), jaccard in sorted(links.items(), reverse=True) if jaccard == 1
    }
    assert collect_sorted(members) == [
        (n, representatives.get(n, n)) for n in range(len(texts))
    ]
    assert collect_sorted(pairs) == [
        (*pair, j) for pair, j in links.items() if not representatives.keys() & pair
    ]


def test_shared_templates_and_passages_skip_pairwise_comparison(spark, monkeypatch):
    # Comparing all pairs in either group would take hundreds of millions of comparisons.
    rng, tiled_counts = Random(0), []
    template = generate_text(rng, 40)
    passage = generate_text(rng, 30)
    unique_suffix = repeat(
        format_string(" a%1$d b%1$d c%1$d d%1$d e%1$d f%1$d g%1$d", "id"), 2
    )
    text = when(col("id") % 2 == 0, format_string(f"{template} %d", "id"))
    text = text.otherwise(concat(lit(passage), unique_suffix))
    documents = spark.range(60_000).select("id", text).toDF("doc_id", "text")

    def tiling_spy(entries, id_cols):
        tiled_counts.append(entries.count())
        return dealt_into_tiles(entries, id_cols)

    monkeypatch.setattr(join, "dealt_into_tiles", tiling_spy)
    result_df = (
        join.jaccard_join(documents).groupBy("n_links").agg(count_distinct("class_id"))
    )
    assert collect_sorted(result_df) == [(0, 30_000), (29_999, 1)] and tiled_counts == [
        0
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = "a b c d e f g h i j k".split()
    texts = [" ".join(words[:8]), " ".join(words[:9]), " ".join(words)]
    assert collect_sorted(join.find_similar_pairs(make_documents(spark, texts))[0]) == [
        (0, 1, 0.8)
    ]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 25, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid > 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(32)[matches] == pytest.approx(
            expected, rel=1e-4
        )


def test_pruning_keeps_only_similar_pairs():
    rng, config = Random(0), SimilarityConfig()
    original = generate_text(rng, 400)
    variants = [
        apply_random_edits(rng, original, num_edits)
        for num_edits in [8] * 100 + [60] * 100
    ]
    signatures = lists_to_matrix(
        config.sketch(pa.array([original, *variants])).field("signature")
    )
    _, candidates = config.prune(signatures, np.zeros(200, int), np.arange(1, 201))
    assert candidates.tolist() == list(range(1, 101))


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, f"{LONG_TEXT} tail"),
        (8, "one two"),
        (8, "three"),
        (9, "THREE"),
        (None, "three"),
    ]
    df = spark.createDataFrame(EDGE_CASE_ROWS + extra_rows, "number long, body string")
    df = df.withColumns(
        {name: lit(0) for name in ("doc_id", "version", "digest", "first")}
    )
    column_args = {"id_column": "number", "text_column": "body"}
    unmatched = [(n, n, 0) for n in (None, None, -(2**63), 1, 2, 3, 4)]
    clustered = [
        (5, 5, 1),
        (5, 5, 1),
        (7, 7, 1),
        (8, 8, 0),
        (8, 8, 1),
        (9, 8, 1),
        (2**63 - 1, 7, 1),
    ]
    assert collect_sorted(join.jaccard_join(df, **column_args)) == unmatched + clustered

    deduplicated_df = join.drop_near_duplicates(df, **column_args)
    assert deduplicated_df.columns == df.columns
    assert [n for n, in collect_sorted(deduplicated_df, "number")] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        8,
    ]
    assert (
        join.drop_near_duplicates(df.where("number = 0"), **column_args).collect() == []
    )


def test_skewed_bucket_is_split_in_join_and_tiling(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    entries = spark.range(30_000).selectExpr(
        "id", "0 AS table", "if(id % 3 = 0, 0, id) AS key"
    )
    tiles = dealt_into_tiles(filter_shared_buckets(entries, lit(1 / 1024)), ["id"])
    tile_sizes = tiles.groupBy(*TILE_KEYS).count()
    counts = [row["count"] for row in tile_sizes.collect()]
    assert len(counts) == 55 and max(counts) < 2300
    assert "skew=true" in get_physical_plan(tile_sizes)
