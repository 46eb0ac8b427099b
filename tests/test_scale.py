"""Test the query plan and checkpoint properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from fundlake import session
from fundlake.catalog import get_all_jobs
from fundlake.operators.joins import lookup_join, salted_join, splittable
from fundlake.operators.pruning import build_covering_day_filter
from fundlake.valuation.lines import ValuationInputs, compute_daily_nav
from tests.support import get_physical_plan, collect_sorted

JOBS = get_all_jobs()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("lookup_rows", "strategy"),
    [
        (10, "BroadcastHashJoin"),
        (1_000_000, "ShuffledHashJoin"),
        (10**10, "SortMergeJoin"),
    ],
)
def test_lookup_join_selects_strategy_by_size(spark, lookup_rows, strategy):
    lookup = spark.range(lookup_rows)
    joined = lookup_join(spark.range(10**11), lookup, ["id"], sized_like=[lookup])
    assert strategy in get_physical_plan(joined)


def test_aqe_splits_skewed_partition_in_aggregate_self_join(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn("key", expr("if(id % 2 = 0, 0, id)"))
    joined = df.join(splittable(df.groupBy("key").count()), "key")
    assert joined.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined)


def test_salted_join_returns_all_matches_and_reduces_skew(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    facts = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    series = spark.range(9000).selectExpr("id div 3 AS key", "id % 3 AS day")
    joined = salted_join(facts, series, "key", spread_by="id", facts_per_salt=20)
    assert collect_sorted(joined, "id", "day") == [
        (n, day) for n in range(3000) for day in range(3)
    ]
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 2000
    )


def test_valuation_does_not_require_broadcast(spark, configure, sample_dir):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in get_physical_plan(
        compute_daily_nav(ValuationInputs.read(spark, sample_dir))
    )


def test_date_filter_is_pushed_down_to_all_dated_scans(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        compute_daily_nav(ValuationInputs.read(spark, sample_dir).on(date(2026, 1, 5)))
    )
    for column in ("position_date", "price_date", "rate_date"):
        assert f"EqualTo({column},2026-01-05)" in plan


@pytest.mark.parametrize("name", ["keyed_lookups"])
def test_dates_from_another_table_are_pushed_down_to_scan(
    spark, configure, odd_dir, name
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert re.search(
        r"PushedFilters: .*In\(position_date, ",
        get_physical_plan(JOBS[name](spark, odd_dir)),
    )


def test_day_filter_falls_back_to_covering_range_for_many_dates(spark):
    days = spark.range(9000).selectExpr("date_from_unix_date(int(id)) AS day")
    day_filter = build_covering_day_filter(days.limit(6000))("day")
    assert (
        days.limit(6000).where(day_filter).count()
        == 6000
        > days.where(day_filter).count() - 31
    )


@pytest.mark.parametrize("name", ["top_holdings"])
def test_top_n_limit_is_applied_before_shuffle(spark, monkeypatch, odd_dir, name):
    # Checkpointing truncates lineage, which would hide the upstream plan.
    monkeypatch.setattr("fundlake.operators.ranking.checkpoint", lambda df: df)
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(JOBS[name](spark, odd_dir))
    )


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = Path(urlparse(session.get_checkpoint_dir(spark)).path)
    session.checkpoint(spark.range(3))
    uris = [
        spark.sparkContext.getCheckpointDir(),
        *session.written(spark.range(3)).inputFiles(),
    ]
    assert all(Path(urlparse(uri).path).is_relative_to(checkpoint_dir) for uri in uris)


def test_iterate_retains_only_last_checkpoint(spark):
    checkpoint_dir = Path(urlparse(session.get_checkpoint_dir(spark)).path)
    before = set(checkpoint_dir.glob("pass-*"))
    doubled = session.iterate(
        spark.range(1), lambda df, n: df.union(df) if n < 3 else None
    )
    assert (
        doubled.count() == 8 and len(set(checkpoint_dir.glob("pass-*")) - before) == 1
    )


def test_checkpointed_stages_retain_only_input_and_final_result(spark):
    checkpoint_dir = Path(urlparse(session.get_checkpoint_dir(spark)).path)
    input_df = session.written(spark.range(1))
    before = set(checkpoint_dir.iterdir())
    doubled = session.run_checkpointed_stages(
        input_df, [lambda df: df.union(session.written(df))] * 3
    )
    assert (input_df.count(), doubled.count()) == (1, 8)
    assert (
        before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - before) == 1
    )


def test_application_cleans_up_only_its_own_intermediate_results(tmp_path):
    script = (
        "import sys; from fundlake import session\n"
        "spark = session.build_session('local[1]', {'spark.checkpoint.dir': sys.argv[1]})\n"
        "session.written(spark.range(3)).write.parquet(session.new_folder(spark, 'store'))"
    )
    (other_app_dir := tmp_path / "stage-of-another-application").mkdir()
    # Capturing output blocks until the JVM has also exited and closed its pipes.
    command = [sys.executable, "-c", script, str(tmp_path)]
    subprocess.run(
        command, cwd=Path(__file__).parent.parent, check=True, capture_output=True
    )
    assert (
        list(tmp_path.glob("stage-*")) == [other_app_dir]
        and len(list(tmp_path.glob("store-*"))) == 1
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
