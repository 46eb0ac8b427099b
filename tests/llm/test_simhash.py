"""Tests for SimHash fingerprints and Hamming distance search, checked against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fundlake.llm import simhash
from fundlake.llm.words import hash_ngrams, split_on_whitespace
from tests.llm.support import run_on_edge_cases, generate_text
from tests.support import collect_sorted


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_each_bit_is_weighted_majority_of_term_hashes():
    texts = pa.array(
        ["a b " * 9 + "c d e", "lonely", "x y z", generate_text(Random(0), 300)]
    )
    term_hashes = hash_ngrams(split_on_whitespace(texts).hashes(), 2)
    for i, fingerprint in enumerate(simhash.simhashes(texts, 2).to_pylist()):
        counts = Counter(term_hashes[i].tolist()).items()
        bit_sums = [
            sum(n.bit_length() * (t >> bit & 1 or -1) for t, n in counts)
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if bit_sums[bit] > 0
        )


def test_distance_increases_with_fraction_of_words_replaced():
    rng = Random(0)
    words = generate_text(rng, 1000).split()
    texts = [
        " ".join([*words[: 1000 - n], generate_text(rng, n)]) for n in (0, 5, 250, 1000)
    ]
    original, *variants = simhash.simhashes(pa.array(texts), 2).to_pylist()
    minor_dist, quarter_dist, full_dist = (
        hamming_distance(original, variant) for variant in variants
    )
    assert minor_dist <= 4 < quarter_dist < 22 < full_dist


def test_cosine_similarity_ranges_from_one_to_zero(spark):
    df = spark.createDataFrame(zip([0, 2**16 - 1, 2**32 - 1, -1, None]), "other long")
    similarities = [
        row[0]
        for row in df.select(
            simhash.estimate_cosine_similarity(lit(0), "other")
        ).collect()
    ]
    assert similarities == [1, pytest.approx(0.5**0.5), 0, 0, None]


def test_edge_case_rows(spark):
    rows = run_on_edge_cases(spark, simhash.with_fingerprints, "fingerprint")
    assert {doc_id for doc_id, row in rows.items() if row.fingerprint == 0} == {1, 2, 3}


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_radius_search_matches_brute_force(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 32)
    rng = Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    unsigned = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in rng.choices(centres, [10, 5] + [1] * 20, k=600)
    ]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(enumerate([*fingerprints, None])), "copies long, print long"
    )
    df = df.withColumn("n_near", lit("theirs"))

    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    actual_pairs = collect_sorted(simhash.find_near_fingerprints(df, "print", radius))
    assert actual_pairs == [pair for pair in pairs if pair[2] <= radius]
    expected_counts = [
        sum(hamming_distance(a, b) <= radius for b in fingerprints) - 1
        for a in fingerprints
    ]
    counts_df = simhash.with_neighbour_count(df, "print", radius)
    assert collect_sorted(counts_df, "copies", "n_near") == list(
        enumerate([*expected_counts, 0])
    )


def test_empty_table_has_no_neighbours(spark):
    assert (
        simhash.with_neighbour_count(
            spark.createDataFrame([], "fingerprint long")
        ).collect()
        == []
    )


def test_key_length_increases_with_corpus_size():
    for n_fingerprints, n_tables, key_bits in (
        (10**6, 10, 25),
        (10**9, 20, 31),
        (10**11, 35, 36),
    ):
        masks = simhash.table_masks(3, n_fingerprints).view(np.uint64)
        assert (len(masks), np.bitwise_count(masks).min()) == (n_tables, key_bits)
