"""Compare every job that can be expressed in SQL against its reference query run in DuckDB."""

from __future__ import annotations

import re
from importlib import import_module
from inspect import signature

import pytest

from fundlake.catalog import PACKAGES, get_all_jobs, get_package_jobs
from tests.support import assert_matches_sql, get_physical_plan

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "data_dir" in signature(job).parameters
}
EXPECTED_SQL = {
    name: statement
    for package in PACKAGES
    if package != "models"
    for name in get_package_jobs(package)
    if (
        statement := vars(import_module(f"fundlake.{package}.expected_sql")).get(
            name.upper()
        )
    )
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_on_sample_tables(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert assert_matches_sql(result, sample_dir, EXPECTED_SQL[name]) > 0


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_on_edge_case_tables(spark, odd_dir, name):
    assert (
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, EXPECTED_SQL[name]) > 0
    )


@pytest.mark.parametrize(
    "name", ["check_foreign_keys", "check_primary_key", "top_holdings"]
)
def test_with_auto_broadcast_disabled(spark, configure, odd_dir, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, EXPECTED_SQL[name]) > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in EXPECTED_SQL:
        assert_matches_sql(result, empty_dir, EXPECTED_SQL[name])
    else:
        assert result.collect() == []
