"""Test the tables that jobs persist to the store, rather than the summaries they return."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from fundlake.plans import backfill, queries, roll_forward
from fundlake.schema import POSITIONS, PRICES, REPORT_RUNS
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.expected_sql import DAILY_NAV
from fundlake.valuation.lines import ValuationInputs
from tests.support import (
    assert_matches_sql,
    collect_sorted,
)


@pytest.fixture
def source(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def test_backfill_writes_full_history_and_skips_complete_months(source, store):
    history = backfill.nav_history(store)
    backfill.backfill(
        ValuationInputs.of(source), history, 1, date(2025, 12, 1), rows_per_write=200
    )
    initial_files = set(history.read().inputFiles())
    backfill.backfill(ValuationInputs.of(source), history, 2, rows_per_write=200)
    assert initial_files < set(history.read().inputFiles())
    assert_matches_sql(history.read().drop("load_run", "month"), source.root, DAILY_NAV)


def test_backfill_rewrites_only_months_with_late_arriving_rows(source, store):
    inputs = ValuationInputs.of(source)
    history = backfill.nav_history(store)
    incomplete = replace(
        inputs,
        positions=inputs.positions.where("position_date <> '2026-01-31'"),
        prices=inputs.prices.where("price_date <> '2025-11-03'"),
    )
    backfill.backfill(incomplete, history, 1)
    backfill.backfill(inputs, history, 2)
    rewritten = history.read().where("load_run = 2").select("month").distinct()
    assert collect_sorted(rewritten) == [(date(2025, 11, 1),), (date(2026, 1, 1),)]
    assert_matches_sql(history.read().drop("load_run", "month"), source.root, DAILY_NAV)


def test_backfill_rewrites_month_when_price_correction_is_reverted(source, store):
    inputs = ValuationInputs.of(source)
    history = backfill.nav_history(store)
    close_price = expr("if(price_date = '2025-11-03', 2, close_price)")
    corrected = replace(
        inputs, prices=inputs.prices.withColumn("close_price", close_price)
    )
    for load_run, snapshot in enumerate([inputs, corrected, inputs], 1):
        backfill.backfill(snapshot, history, load_run)
    rewritten = (
        history.read().where("load_run > 1").select("month", "load_run").distinct()
    )
    assert collect_sorted(rewritten) == [(date(2025, 11, 1), 3)]


def test_roll_forward_archives_rows_unchanged_and_continues_id_sequence(
    spark, source, store
):
    queries.positions_roll_forward(spark, source.root, store.root)
    tables = store.table(POSITIONS), store.table(POSITIONS, roll_forward.ARCHIVE)
    with pytest.raises(ValueError, match="2026-02-02"):
        roll_forward.roll_forward(*tables, date(2026, 2, 5), 90)
    roll_forward.roll_forward(*tables, date(2026, 2, 2), 90)

    archive = store.table(POSITIONS, roll_forward.ARCHIVE).rows()
    assert archive.agg(F.max("position_date")).first()[0] == date(2025, 11, 4)
    before = collect_sorted(source.positions)
    after = collect_sorted(store.positions.union(archive))
    assert after[: len(before)] == before
    id_offsets = [row[0] - before[-1][0] for row in after[len(before) :]]
    assert id_offsets and id_offsets == list(range(1, len(id_offsets) + 1))


@pytest.mark.parametrize("spec", [PRICES, REPORT_RUNS])
def test_seed_rows_are_written_only_on_first_append(source, store, spec):
    df = source.read(spec)
    for copies in (2, 3):
        store.table(spec).opening_with(df).append(df)
        assert store.read(spec).count() == copies * df.count()
