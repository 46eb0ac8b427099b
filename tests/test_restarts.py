"""Test that jobs interrupted before each commit recover to match an uninterrupted run."""

from __future__ import annotations

from pathlib import Path

import pytest

from fundlake.catalog import get_all_jobs
from fundlake.sources.lake import LakeTable
from tests.support import Stopped, collect_sorted, stopping_before_each_publication

JOBS = get_all_jobs()


def read_output_rows(spark, root):
    table_paths = (
        versions_dir.parent for versions_dir in Path(root).rglob("_versions")
    )
    dfs = {path: LakeTable(spark, str(path)).read() for path in table_paths}
    for path in (marker.parent for marker in Path(root).rglob("_SUCCESS")):
        if not path.parent.name.startswith("_") and not path.name.startswith("load="):
            dfs[path] = spark.read.load(
                str(path), "json" if any(path.glob("*.json")) else None
            )
    return {path.relative_to(root): collect_sorted(df) for path, df in dfs.items()}


@pytest.mark.parametrize(
    "name",
    [
        "curate_store",
        "load_master_data",
        "nav_backfill",
        "positions_roll_forward",
        "subscribe_clients",
        "subscription_merge",
    ],
)
def test_jobs_are_restartable_and_idempotent(spark, odd_dir, tmp_path, name):
    baseline_dir = str(tmp_path / "unbroken")
    restarted_dir = str(tmp_path / "broken")
    JOBS[name](spark, odd_dir, baseline_dir)

    interruptions = 0
    with stopping_before_each_publication():
        while True:
            try:
                JOBS[name](spark, odd_dir, restarted_dir)
                break
            except Stopped:
                interruptions += 1
    JOBS[name](spark, odd_dir, restarted_dir)

    assert interruptions > 0
    assert read_output_rows(spark, restarted_dir) == read_output_rows(
        spark, baseline_dir
    )
