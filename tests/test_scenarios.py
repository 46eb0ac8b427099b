"""Test that generated series can be recomputed exactly from their reported random draws."""

from __future__ import annotations

from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import col

from fundlake.defaults import TODAY
from fundlake.functions.draws import keyed_uniform
from fundlake.market import queries
from fundlake.sources.tables import Store
from tests.support import collect_sorted, run_sql

DAYS = sorted(TODAY - timedelta(days=n) for n in range(90))


def round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def query_by_first_column(data_dir, sql):
    rows = (list(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {key: values for key, *values in rows}


def assert_uniform_daily_draws(series, date_col, draw_col, bound):
    draws = collect_sorted(series.select(date_col, draw_col).distinct())
    assert [row[0] for row in draws] == DAYS
    scaled = [row[1] / Decimal(bound) for row in draws]
    assert (
        -1 <= min(scaled) < -0.8 and 0.8 < max(scaled) <= 1 and abs(mean(scaled)) < 0.25
    )


def test_price_series(spark, odd_dir, out_dir):
    bases = query_by_first_column(
        odd_dir,
        "SELECT instrument_id, arg_max(close_price, price_date), asset_class, i.currency "
        "FROM prices JOIN instruments i USING (instrument_id) "
        "WHERE i.currency IS NOT NULL GROUP BY ALL",
    )
    series = queries.price_series(spark, odd_dir, out_dir)
    key_cols = ["instrument_id", "price_date"]
    assert collect_sorted(series, *key_cols) == [
        (instrument_id, day) for instrument_id in sorted(bases) for day in DAYS
    ]
    assert_uniform_daily_draws(series, "price_date", "shock", "0.015")
    for row in series.collect():
        base_price, asset_class, currency = bases[row.instrument_id]
        assert (row.base_price, row.currency) == (base_price, currency)
        if asset_class == "CASH":
            assert (row.sensitivity, row.close_price) == (0, 1)
            continue
        low, high = (
            (1, 3)
            if asset_class == "BOND"
            else (5, 15) if currency == "USD" else (3, 10)
        )
        assert low <= row.sensitivity * 10 <= high
        assert row.close_price == round_half_up(
            base_price * (1 + row.shock * row.sensitivity), 4
        )

    stored = Store(spark, out_dir).prices
    assert collect_sorted(stored, *key_cols, "close_price") == collect_sorted(
        series, *key_cols, "close_price"
    )
    ids = range(1, 90 * len(bases) + 1)
    assert collect_sorted(stored, "price_id", "source") == [
        (n, "MARKET_DATA_API") for n in ids
    ]


def test_fx_series(spark, odd_dir, out_dir):
    bases = query_by_first_column(
        odd_dir,
        "SELECT from_currency, arg_max(rate, rate_date) FROM fx_rates "
        "WHERE to_currency = 'USD' GROUP BY ALL",
    )
    series = queries.fx_series(spark, odd_dir, out_dir)
    key_cols = ["from_currency", "to_currency", "rate_date"]
    assert collect_sorted(series, *key_cols) == [
        (currency, "USD", day) for currency in sorted(bases) for day in DAYS
    ]
    assert_uniform_daily_draws(series, "rate_date", "shift", "0.005")
    for row in series.collect():
        assert [row.base_rate] == bases[row.from_currency]
        shifted = round_half_up(row.base_rate + row.shift, 6)
        assert row.rate == (1 if row.from_currency == "USD" else shifted)
    assert collect_sorted(
        Store(spark, out_dir).fx_rates, *key_cols, "rate"
    ) == collect_sorted(series, *key_cols, "rate")


def test_benchmark_series(spark, odd_dir, out_dir):
    bases = query_by_first_column(
        odd_dir,
        "SELECT benchmark_code, arg_max(index_value, value_date) FROM benchmark_values GROUP BY 1",
    )
    rules = {"A_SHARES": ("1", 2), "B_CREDIT": ("0.3", 2), "FLAT_DEPOSIT": ("0.05", 4)}
    series = queries.benchmark_series(spark, odd_dir, out_dir)
    key_cols = ["benchmark_code", "value_date"]
    assert collect_sorted(series, *key_cols) == [
        (code, day) for code in rules for day in DAYS
    ]
    assert_uniform_daily_draws(series, "value_date", "shock", "0.01")
    for row in series.collect():
        factor, scale = rules[row.benchmark_code]
        assert ([row.base_value], row.factor) == (
            bases[row.benchmark_code],
            Decimal(factor),
        )
        assert row.index_value == round_half_up(
            row.base_value * (1 + row.shock * row.factor), scale
        )
    stored = Store(spark, out_dir).benchmark_values
    assert collect_sorted(stored, *key_cols, "index_value") == collect_sorted(
        series, *key_cols, "index_value"
    )


def test_series_depends_on_seed_but_not_partition_count(spark, configure, odd_dir):
    baseline = collect_sorted(queries.price_series(spark, odd_dir, days=5))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted(queries.price_series(spark, odd_dir, days=5)) == baseline
    assert (
        collect_sorted(queries.price_series(spark, odd_dir, days=5, seed=1)) != baseline
    )


def test_draws_are_uniform_and_include_both_bounds(spark):
    draw = keyed_uniform(1, "test", [col("id")], ("-0.000002", "0.000002"))
    counts = dict(spark.range(50_000).groupBy(draw * 1_000_000).count().collect())
    assert counts == {step: pytest.approx(10_000, rel=0.05) for step in range(-2, 3)}
