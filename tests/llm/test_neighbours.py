"""Tests for multi-index hashing against brute-force search."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fundlake.llm import neighbours
from fundlake.llm.binary_codes import MultiIndex, Rotation, hamming_distance
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("radius", [0, 5, 13, 14, 40, 70, 128])
@pytest.mark.parametrize("count", [1, 700])
def test_probing_finds_all_codes_within_radius(count, radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((count, 128)) < np.linspace(0, 0.7, count)[:, None]
    codes = np.packbits(bits ^ (rng.random(128) < 0.5), axis=1).view(np.int64)
    index = MultiIndex(codes, radius)
    for code in codes[::50]:
        expected = np.flatnonzero(hamming_distance(codes, code) <= radius)
        assert index.within_radius(code).tolist() == expected.tolist()


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 100)).repeat(30, axis=0) + rng.normal(
        0, 0.3, (600, 100)
    )
    baseline, learned = (
        Rotation.fit(vectors, 64, iterations) for iterations in (1, 25)
    )
    margins = [
        np.abs((vectors - rotation.centre) @ rotation.axes).mean()
        for rotation in (baseline, learned)
    ]
    assert margins[1] > 1.1 * margins[0]


@pytest.mark.parametrize(("spread", "widest"), [(0.2, 20), (50, 64)])
def test_recall_and_exact_distances(spark, monkeypatch, spread, widest):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 256)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 32)).repeat(30, axis=0) + rng.normal(
        5, spread, (1500, 32)
    )
    points = points.astype(np.float32).astype(np.float64)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 5 = 0")
    results = np.array(
        collect_sorted(neighbours.nearest_neighbours(index, queries))
    ).reshape(300, 10, 4)
    hits = 0
    for query_id, rows in zip(range(0, 1500, 5), results):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert rows[:, 3] == pytest.approx(
            np.sort(distances[rows[:, 2].astype(int)]), rel=1e-12
        )
        hits += len(set(rows[:, 2]) & set(np.argsort(distances)[1:11]))
    assert hits / 3000 >= 0.95 and index.radius < widest
    assert neighbours.measure_recall(index, queries) == pytest.approx(hits / 3000)


def test_search_expands_when_too_few_neighbours_found(spark):
    points = np.random.default_rng(0).normal(size=(60, 8))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    small_radius_index = replace(neighbours.build_index(vectors), radius=30)
    result_df = neighbours.nearest_neighbours(small_radius_index, vectors)
    assert collect_sorted(result_df, "query_id", "rank") == [
        (n, r) for n in range(60) for r in range(1, 11)
    ]


def test_handles_edge_case_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    rows += [(None, [1.0, 1.0]), (4, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": lit(1), "code": lit(1)}
    )
    queries = vectors.where("vec_id = 0 OR vec_id >= 10")
    result_df = neighbours.nearest_neighbours(neighbours.build_index(vectors), queries)
    assert collect_sorted(result_df) == [(0, 1, 4, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    empty_df = vectors.where("vec_id < 0")
    assert (
        neighbours.nearest_neighbours(
            neighbours.build_index(empty_df), empty_df
        ).collect()
        == []
    )
