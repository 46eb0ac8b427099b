"""Larger inputs increase the task count rather than the task size, without changing results."""

from __future__ import annotations

import pytest

from fundlake.operators import sizing
from fundlake.plans import expected_sql as plans_sql
from fundlake.plans.queries import nav_backfill
from fundlake.streaming import positions
from fundlake.streaming.expected_sql import STREAM_POSITION_PRICE_MATCH
from fundlake.streaming.queries import stream_position_price_match
from fundlake.valuation import expected_sql as valuation_sql
from fundlake.valuation import queries as valuation
from fundlake.valuation.lines import ValuationInputs, compute_daily_nav, value_positions
from tests.support import assert_matches_sql, get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task size targets so the sample tables count as large inputs."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 6000)
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 30_000)


def test_large_micro_batch_join_uses_more_partitions(spark, monkeypatch, sample_dir):
    original_checkpoint = positions.checkpoint
    partition_counts = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(positions, "checkpoint", checkpoint_spy)
    result = stream_position_price_match(spark, sample_dir)
    assert assert_matches_sql(result, sample_dir, STREAM_POSITION_PRICE_MATCH) > 0
    assert min(partition_counts) > 12


def assert_summed_in_sized_tasks(spark, data_dir, job_name):
    num_tasks = sizing.tasks_for_sources(
        ValuationInputs.read(spark, data_dir).positions
    )
    result = getattr(valuation, job_name)(spark, data_dir)
    assert result.rdd.getNumPartitions() == num_tasks > 8
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(result)
    assert (
        assert_matches_sql(result, data_dir, getattr(valuation_sql, job_name.upper()))
        > 0
    )


def test_large_valuation_uses_more_partitions_without_sorting(spark, sample_dir):
    valued_df = value_positions(ValuationInputs.read(spark, sample_dir))
    assert valued_df.rdd.getNumPartitions() > 8 and "Sort" not in get_physical_plan(
        valued_df
    )


def test_join_or_unknown_size_does_not_inflate_task_count(spark, sample_dir):
    inputs = ValuationInputs.read(spark, sample_dir)
    joined_df = inputs.positions.join(inputs.funds, "fund_id")
    assert sizing.tasks_for_sources(joined_df) == sizing.tasks_for_sources(
        inputs.positions
    )
    assert (
        sizing.tasks_for_sources(spark.sparkContext.parallelize([(1,)]).toDF("id int"))
        == 0
    )


@pytest.mark.parametrize("name", ["currency_exposure", "asset_allocation"])
def test_large_exposure_aggregation_uses_more_partitions(spark, sample_dir, name):
    assert_summed_in_sized_tasks(spark, sample_dir, name)


def test_large_backfill_writes_and_aggregates_with_more_partitions(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        compute_daily_nav(
            ValuationInputs.read(spark, sample_dir)
        ).rdd.getNumPartitions()
        > 8
    )
    result = nav_backfill(spark, sample_dir)
    assert "REPARTITION_BY_NUM" in get_physical_plan(result)
    assert assert_matches_sql(result, sample_dir, plans_sql.NAV_BACKFILL) > 0
