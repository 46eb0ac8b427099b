"""Test that approximate profiling queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from fundlake.quality import queries
from fundlake.valuation.expected_sql import LINES
from tests.support import collect_sorted, run_sql, write_tables


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(data_dir, sql):
    return index_by_key(
        list(row.values()) for row in run_sql(data_dir, sql).to_pylist()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT period, date_trunc(period, position_date)::DATE, count(*),
                  count(DISTINCT fund_id), count(DISTINCT instrument_id),
                  count(DISTINCT (fund_id, instrument_id))
           FROM (SELECT *, unnest(['DAY', 'MONTH', 'YEAR']) AS period FROM positions)
           WHERE quantity <> 0 GROUP BY ALL""",
    )
    actual = index_by_key(queries.approx_distinct_holdings(spark, data_dir).collect())
    assert actual.keys() == expected.keys()
    for period, (row_count, *counts) in expected.items():
        assert actual[period] == (
            row_count,
            *(pytest.approx(n, rel=0.05, abs=2) for n in counts),
        )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    columns = "positions.fund_id positions.instrument_id report_runs.client_id report_runs.fund_id"
    expected = query_exact_results(
        data_dir,
        " UNION ALL ".join(
            f"SELECT '{name}', {name}, count(*), (sum(count(*)) OVER ())::BIGINT "
            f"FROM {name.partition('.')[0]} GROUP BY 2"
            for name in columns.split()
        ),
    )
    actual = index_by_key(queries.approx_heavy_keys(spark, data_dir).collect())
    assert actual.keys() >= {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    }
    for key, (estimate, table_rows) in actual.items():
        count, total = expected[key]
        assert (
            table_rows == total
            and count >= 0.008 * total
            and abs(estimate - count) <= 0.002 * total
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"WITH {LINES} SELECT date_trunc('month', position_date)::DATE, asset_class, "
        "list(nav_usd ORDER BY nav_usd) FROM lines GROUP BY ALL",
    )
    actual = index_by_key(
        queries.approx_line_value_quantiles(spark, data_dir).collect()
    )
    assert actual.keys() == expected.keys()
    for group, (count, *estimates) in actual.items():
        (values,) = expected[group]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_cents_beyond_double_precision(spark, tmp_path):
    day = "2025-01-01"
    data_dir = write_tables(
        tmp_path,
        funds=[{}],
        instruments=[{}],
        positions=[
            {"fund_id": 1, "instrument_id": 1, "position_date": day}
            | {"quantity": "12345678901234.567891"}
        ],
        prices=[
            {
                "instrument_id": 1,
                "price_date": day,
                "close_price": 10_000,
                "currency": "USD",
            }
        ],
    )
    actual = queries.approx_line_value_quantiles(spark, data_dir)
    assert collect_sorted(actual, "p50_usd") == [(Decimal("123456789012345678.91"),)]
