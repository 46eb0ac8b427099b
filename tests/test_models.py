"""Test models against brute-force baselines and held-out report runs."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from fundlake.market.expected_sql import INSTRUMENT_RETURNS
from fundlake.models import queries, run_forecasts
from fundlake.models.neighbours import similar_instruments
from fundlake.models.profiles import build_return_profiles
from fundlake.reporting.queries import resolve_subscriptions
from fundlake.sources.tables import Store, Tables
from tests.odd_tables import make_edge_case_tables
from tests.support import collect_sorted, run_sql, write_tables


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def true_profiles(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Compute the expected normalized profile and return count for each eligible instrument."""
    returns = run_sql(
        data_dir, f"WITH {INSTRUMENT_RETURNS} FROM instrument_returns"
    ).to_pandas()
    wide = returns.pivot(index="instrument_id", columns="price_date", values="r").clip(
        -0.1, 0.1
    )
    wide = wide[(wide.count(axis=1) >= 30) & (wide.abs().sum(axis=1) > 0)]
    filled = wide.fillna(0)
    return filled.div(np.linalg.norm(filled, axis=1), axis=0), wide.count(axis=1)


def write_replicated_prices(output_dir, patterns: int, copies: int) -> str:
    """Write ``patterns`` random price series, each shared by ``copies`` instruments."""
    price_series = np.random.default_rng(0).integers(95, 105, (patterns, 40))
    prices = [
        {"instrument_id": n, "price_date": date(2025, 1, 1) + timedelta(days=day)}
        | {"close_price": close, "currency": "USD"}
        for n in range(patterns * copies)
        for day, close in enumerate(price_series[n % patterns])
    ]
    return write_tables(output_dir, prices=prices)


def assert_near_optimal_neighbours(
    actual: pd.DataFrame, profiles: pd.DataFrame
) -> None:
    similarities = profiles.to_numpy() @ profiles.to_numpy().T
    np.fill_diagonal(similarities, -np.inf)
    k = min(5, len(profiles) - 1)
    actual = actual.sort_values(
        ["instrument_id", "similarity", "neighbour_id"], ascending=[1, 0, 1]
    )
    assert list(actual.instrument_id) == list(profiles.index.repeat(k))
    assert list(actual.neighbour_rank) == list(range(1, k + 1)) * len(profiles)
    assert not actual.duplicated(["instrument_id", "neighbour_id"]).any()
    indices = [
        profiles.index.get_indexer(actual[col])
        for col in ("instrument_id", "neighbour_id")
    ]
    np.testing.assert_allclose(actual.similarity, similarities[*indices], atol=1e-9)
    assert actual.similarity.mean() >= np.sort(similarities)[:, -k:].mean() - 0.05


def test_neighbours_are_near_optimal_with_exact_similarity(spark, data_dir):
    actual = queries.approx_similar_instruments(spark, data_dir).toPandas()
    assert_near_optimal_neighbours(actual, true_profiles(data_dir)[0])


def test_small_tiles_preserve_neighbour_quality(spark, large_dir):
    profiles = build_return_profiles(Tables(spark, large_dir).prices)
    baseline, tiled = (
        similar_instruments(profiles, 5, seed=1, members_per_tile=size).toPandas()
        for size in (4096, 4)
    )
    assert_near_optimal_neighbours(tiled, true_profiles(large_dir)[0])
    assert tiled.similarity.mean() == pytest.approx(baseline.similarity.mean())


@pytest.mark.parametrize(("patterns", "copies"), [(3, 1), (2, 200)])
def test_neighbour_search_handles_few_or_duplicate_profiles(
    spark, tmp_path, patterns, copies
):
    data_dir = write_replicated_prices(tmp_path, patterns, copies)
    profiles = build_return_profiles(Tables(spark, data_dir).prices)
    actual = similar_instruments(profiles, 5, seed=1, members_per_tile=16).toPandas()
    assert_near_optimal_neighbours(actual, true_profiles(data_dir)[0])


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_clusters_are_compact_with_correct_centroid_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles, counts = true_profiles(data_dir)
    actual = queries.instrument_clusters(spark, data_dir).toPandas()
    actual = actual.set_index("instrument_id").sort_index()
    assert actual.return_count.to_dict() == counts.to_dict()
    assert set(actual.cluster_id) <= set(range(8))
    offsets = profiles - profiles.groupby(actual.cluster_id).transform("mean")
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    assert (actual.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_clustering_is_independent_of_partition_count(spark, configure, sample_dir):
    columns = ["instrument_id", "cluster_id"]
    baseline = collect_sorted(queries.instrument_clusters(spark, sample_dir), *columns)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert (
        collect_sorted(queries.instrument_clusters(spark, sample_dir), *columns)
        == baseline
    )


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    actual = queries.instrument_clusters(
        spark, write_replicated_prices(tmp_path, patterns=3, copies=5)
    )
    assert actual.selectExpr("instrument_id % 3", "cluster_id").distinct().count() == 3


@pytest.mark.parametrize("most_directions", [240, 24])
def test_factors_match_singular_value_decomposition(
    spark, monkeypatch, data_dir, out_dir, most_directions
):
    monkeypatch.setattr("fundlake.models.factors._MOST_DIRECTIONS", most_directions)
    profiles, counts = true_profiles(data_dir)
    components = np.linalg.svd(profiles.to_numpy(), full_matrices=False).Vh[:3]
    actual = queries.return_factors(spark, data_dir, out_dir).toPandas()
    actual = actual.set_index("instrument_id").sort_index()
    assert actual.return_count.to_dict() == counts.to_dict()
    expected_shares = ((profiles.to_numpy() @ components.T) ** 2).sum(axis=1)
    np.testing.assert_allclose(actual.explained_share, expected_shares, atol=1e-9)

    stored = Store(spark, out_dir).output("return_factors").read().toPandas()
    loadings = stored.pivot(index="factor", columns="price_date", values="loading")
    np.testing.assert_allclose(
        loadings[profiles.columns].abs(), np.abs(components), atol=1e-9
    )


def test_three_factors_fully_explain_two_profiles(spark, tmp_path):
    actual = queries.return_factors(
        spark, write_replicated_prices(tmp_path, patterns=2, copies=1)
    )
    assert [row.explained_share for row in actual.collect()] == pytest.approx([1, 1])


def test_failure_model_meets_auc_threshold_on_held_out_runs(spark, large_dir):
    actual = (
        queries.run_failure_model(spark, large_dir).toPandas().sort_values("run_id")
    )
    expected = run_sql(
        large_dir,
        "SELECT run_id, status = 'FAILED' AS failed FROM report_runs "
        "WHERE run_date >= '2026-01-28' AND status IN ('COMPLETED', 'FAILED') ORDER BY 1",
    )
    assert actual[["run_id", "failed"]].to_dict("list") == expected.to_pydict()
    assert actual.probability.between(0, 1).all()
    failures = actual.failed.sum()
    u_statistic = (
        actual.probability.rank()[actual.failed].sum() - failures * (failures + 1) / 2
    )
    assert u_statistic / (failures * (len(actual) - failures)) >= 0.7


def test_duration_model_beats_median_baseline_on_held_out_runs(spark, large_dir):
    predictions = (
        queries.run_duration_model(spark, large_dir).toPandas().sort_values("run_id")
    )
    runs = run_sql(
        large_dir,
        "SELECT run_date < '2026-01-28' AS learnt, epoch(completed_at - started_at) AS seconds "
        "FROM report_runs WHERE status = 'COMPLETED' AND seconds > 0 ORDER BY run_id",
    ).to_pandas()
    np.testing.assert_allclose(predictions.actual_seconds, runs.seconds[~runs.learnt])

    def log_mae(predicted):
        return np.abs(np.log(predicted / predictions.actual_seconds.to_numpy())).mean()

    median = runs.seconds[runs.learnt].median()
    assert log_mae(predictions.predicted_seconds.to_numpy()) <= 0.6 * log_mae(median)


def test_failure_model_has_no_target_leakage(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables(seed=1)
    flipped = {"COMPLETED": "FAILED", "FAILED": "COMPLETED"}
    for run in tables["report_runs"]:
        if run["run_date"] >= queries.FIRST_SCORED_DAY:
            run |= {
                "status": flipped.get(run["status"]),
                "started_at": None,
                "error_message": None,
            }
    columns = ["run_id", "probability"]
    baseline = collect_sorted(queries.run_failure_model(spark, odd_dir), *columns)
    assert all(0 <= probability <= 1 for _, probability in baseline)
    actual = queries.run_failure_model(spark, write_tables(tmp_path, **tables))
    assert collect_sorted(actual, *columns) == baseline


def test_saved_model_scores_queued_runs_without_retraining(spark, odd_dir, out_dir):
    expected = queries.run_duration_model(spark, odd_dir, out_dir)
    assert expected.where("NOT coalesce(predicted_seconds > 0, false)").isEmpty()

    tables = Tables(spark, odd_dir)
    queued = tables.report_runs.join(expected, "run_id", "semi").drop(
        "started_at", "completed_at"
    )
    scored = run_forecasts.predict_duration(
        run_forecasts.with_features(queued, tables.fund_clients, tables.positions),
        Store(spark, out_dir).output("run_duration_model").read(),
    )
    columns = ["run_id", "predicted_seconds"]
    assert collect_sorted(scored, *columns) == collect_sorted(expected, *columns)


@pytest.mark.parametrize(
    "first_day", ["2026-01-01", "2026-01-29"], ids=["all alike", "none"]
)
def test_forecasts_handle_constant_or_empty_training_data(spark, tmp_path, first_day):
    run = {"client_id": 1, "fund_id": 1, "status": "COMPLETED"}
    run |= {"started_at": "2026-02-01 00:00", "completed_at": "2026-02-01 00:01"}
    days = [first_day, first_day, "2026-01-30"]
    data_dir = write_tables(
        tmp_path, report_runs=[run | {"run_date": day} for day in days]
    )
    assert 0 <= queries.run_failure_model(spark, data_dir).first().probability <= 0.5
    assert queries.run_duration_model(spark, data_dir).first().predicted_seconds > 0
