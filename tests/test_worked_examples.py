"""Test jobs on small synthetic datasets with hand-computed results for ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fundlake.catalog import get_all_jobs
from tests.support import collect_sorted, write_tables

JOBS = get_all_jobs()


def january_date(day: int) -> date:
    return date(2025, 12, 31) + timedelta(days=day)


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2026-02-01 {time_of_day}")


def make_position(fund, instrument, day, quantity) -> dict:
    key = {"fund_id": fund, "instrument_id": instrument}
    return key | {"position_date": january_date(day), "quantity": quantity}


def make_price(instrument, day, close, currency="USD") -> dict:
    key = {"instrument_id": instrument, "price_date": january_date(day)}
    return key | {"close_price": close, "currency": currency}


def quoted(pair, day, rate) -> dict:
    return {
        "rate_date": january_date(day),
        "from_currency": pair[:3],
        "to_currency": pair[3:],
        "rate": rate,
    }


def make_feed_record(day, close, publish_time="01:00", source="A") -> dict:
    quote = {
        "ticker": "T",
        "price_date": str(january_date(day)),
        "close_price": close,
        "currency": "USD",
    }
    return quote | {"batch_id": 1, "published_at": at(publish_time), "source": source}


def level(code, day, value) -> dict:
    return {
        "benchmark_code": code,
        "value_date": january_date(day),
        "index_value": value,
    }


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


# Annualized volatility of 20 returns that alternate between 1 above and 1 below their mean.
VOLATILITY_SCALE_FACTOR = (365 * 20 / 19) ** 0.5

# The feed updates day 1, inserts the missing day 2, and leaves day 3 unchanged after rounding.
CORRECTIONS = {
    "instruments": [{"ticker": "T"}],
    "positions": [
        *(make_position(1, 1, day, 2) for day in (1, 2, 3)),
        make_position(2, 1, 1, 0),
    ],
    "prices": [make_price(1, 1, 10), make_price(1, 3, 10)],
    "price_feed": [
        make_feed_record(1, "11"),
        make_feed_record(1, "1e3", "02:00"),
        make_feed_record(2, "5"),
        make_feed_record(3, "10.0000004"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def test_run_concurrency(run):
    intervals = [
        ("01:00", "01:30"),
        ("01:10", "02:10"),
        ("01:30", "02:00"),
        ("01:20", "01:20"),
    ]
    intervals += [("02:00", "02:05"), ("02:00", "02:05"), ("03:00", "02:00")]
    runs = [
        {"started_at": at(start), "completed_at": at(end)} for start, end in intervals
    ]
    assert run("run_concurrency", report_runs=[*runs, {"started_at": at("01:15")}]) == [
        (at("01:00"), 3, 2, at("01:10")),
        (at("02:00"), 2, 3, at("02:00")),
    ]


def test_run_daily_summary(run):
    attempts = [(1, "COMPLETED", seconds) for seconds in (0, 1.5, 4, 10, -1)]
    attempts += [
        (1, "FAILED", 99),
        (2, "PENDING", 1),
        (9, "completed", 1),
        (9, None, 1),
    ]
    runs = [
        {
            "run_date": january_date(31),
            "client_id": client,
            "status": status,
            "started_at": at("01:00"),
        }
        | {"completed_at": at("01:00") + timedelta(seconds=seconds)}
        for client, status, seconds in attempts
    ]
    clients = [{"report_template": "COMPACT"}, {"report_template": None}]
    assert run("run_daily_summary", report_runs=runs, fund_clients=clients) == [
        (january_date(31), None, 3, 0, 0, 1, 2, None, None, None),
        (january_date(31), "COMPACT", 6, 5, 1, 0, 0, 5 / 6, 1.5, 10),
    ]


def test_stress_test(run):
    result = run(
        "stress_test",
        funds=[{}],
        instruments=[{"asset_class": name} for name in ("CASH", "BOND", None)],
        positions=[make_position(1, n, 31, 1000) for n in (1, 2, 3, 4)]
        + [make_position(1, 3, 30, 5)],
        prices=[
            make_price(1, 31, 1, "CHF"),
            make_price(2, 31, 1),
            make_price(3, 31, 1, "GBp"),
        ],
        fx_rates=[quoted("CHFUSD", 31, 2)],
    )
    assert len(result) == 9 and {row[3] for row in result} == {3}
    assert result[0][1:3] == (Decimal("-0.015"), Decimal("-0.005"))
    assert result[0][4] == pytest.approx(1995 + 995.5 + 985 * 0.995)
    assert result[4][4] == pytest.approx(4000)


def test_assets_rollup(run):
    result = run(
        "assets_rollup",
        funds=[{"fund_type": "BOND"}, {"fund_type": None}],
        instruments=[{"asset_class": "CASH"}, {"asset_class": None}],
        positions=[
            make_position(1, 1, 5, 1),
            make_position(1, 2, 5, 20),
            make_position(2, 2, 5, -300),
        ],
        prices=[make_price(1, 5, 1), make_price(2, 5, 1)],
    )
    assert [row[1:] for row in result] == [
        ("BOTH", None, None, 1, 1, -300),
        ("BOTH", "BOND", None, 1, 1, 20),
        ("BOTH", "BOND", "CASH", 1, 1, 1),
        ("CLASS", None, None, 2, 2, -280),
        ("CLASS", None, "CASH", 1, 1, 1),
        ("TOTAL", None, None, 3, 2, -279),
        ("TYPE", None, None, 1, 1, -300),
        ("TYPE", "BOND", None, 2, 1, 21),
    ]


def test_fund_monthly_ranking(run):
    last_closes = {1: 2, 2: 2, 3: 1.5, 4: 3, 5: 9}
    result = run(
        "fund_monthly_ranking",
        funds=[
            {"fund_type": fund_type} for fund_type in (None, None, None, "BOND", None)
        ],
        positions=[
            make_position(n, n, day, 1)
            for n in last_closes
            for day in range(1 + (n == 5), 16)
        ],
        prices=[make_price(n, day, 1) for n in last_closes for day in range(1, 16)]
        + [make_price(n, 16, close) for n, close in last_closes.items()],
    )
    assert result == [
        (1, january_date(1), None, 15, 2, 1, 3),
        (2, january_date(1), None, 15, 2, 1, 3),
        (3, january_date(1), None, 15, 1.5, 3, 3),
        (4, january_date(1), "BOND", 15, pytest.approx(3), 1, 1),
    ]


def test_client_statements(run):
    clients = [
        ("USD", "Asia/Tokyo"),
        ("CHF", "europe/zurich"),
        ("EUR", None),
        ("chf", "UTC"),
    ]
    result = run(
        "client_statements",
        fund_clients=[
            {"preferred_currency": currency, "timezone": tz} for currency, tz in clients
        ],
        funds=[{}, {}],
        instruments=[{}],
        client_fund_subscriptions=[
            {"client_id": client, "fund_id": fund, "is_active": is_active}
            for client, fund, is_active in [
                *((n, 1, 1) for n in range(1, 6)),
                (1, 2, 1),
                (2, 2, 2),
            ]
        ],
        positions=[make_position(1, 1, 31, -1)],
        prices=[make_price(1, 31, "1.005")],
        fx_rates=[quoted("CHFUSD", 31, 2), quoted("EURUSD", 31, 0)],
    )
    nav_usd = Decimal("-1.01")
    assert result == [
        (1, 1, nav_usd, "USD", nav_usd, at("15:00")),
        (1, 2, None, "USD", None, at("15:00")),
        (2, 1, nav_usd, "CHF", Decimal("-0.51"), None),
        (3, 1, nav_usd, "EUR", None, None),
        (4, 1, nav_usd, "chf", None, at("06:00")),
    ]


def test_return_contribution(run):
    # NAV is 200, 220 and 165 on successive days. Instrument 1 is held in two lots, and its close
    # of 99 is corrected by a later row.
    closes = {1: (10, 12, 12, 24), 2: (10, 10, 4.5, 4.5)}
    lots = [(1, 4), (1, 6), (2, 10)]
    result = run(
        "return_contribution",
        funds=[{}],
        positions=[
            make_position(1, n, day, qty) for n, qty in lots for day in (29, 30, 31)
        ],
        prices=[make_price(1, 30, 99)]
        + [
            make_price(n, day, close)
            for n in closes
            for day, close in enumerate(closes[n], 29)
        ],
    )
    assert result == [
        (1, january_date(1), 1, 2, pytest.approx(20 / 200)),
        (1, january_date(1), 2, 2, pytest.approx(-55 / 220 * 1.1)),
        (1, january_date(32), 1, 1, pytest.approx(120 / 165)),
        (1, january_date(32), 2, 1, 0),
    ]


def test_position_intervals(run):
    quantities = {1: 5, 2: 5, 3: 0, 5: 0, 6: 0}
    positions = [make_position(1, 1, *entry) for entry in quantities.items()] + [
        make_position(2, 1, 5, -1)
    ]
    assert run("position_intervals", positions=positions) == [
        (1, 1, january_date(1), january_date(2), 5, False),
        (1, 1, january_date(3), january_date(3), 0, False),
        (1, 1, january_date(5), january_date(6), 0, True),
        (2, 1, january_date(5), january_date(5), -1, False),
    ]


def test_implied_trades(run):
    snapshots = {
        1: {1: 5, 2: -3, 3: 4, 4: 0, 5: 8},
        9: {1: -1, 2: -2, 4: -6, 5: 8, 6: 0},
    }
    positions = [
        make_position(1, n, day, qty)
        for day in snapshots
        for n, qty in snapshots[day].items()
    ]
    assert run("implied_trades", positions=[*positions, make_position(2, 1, 5, 1)]) == [
        (1, 1, january_date(9), january_date(1), 5, -1, "SELL"),
        (1, 2, january_date(9), january_date(1), -3, -2, "BUY"),
        (1, 3, january_date(9), january_date(1), 4, 0, "CLOSE"),
        (1, 4, january_date(9), january_date(1), 0, -6, "OPEN"),
    ]


def test_latest_run_status(run):
    attempts = [(1, "RUNNING", at("05:59:58.5")), (1, "COMPLETED", None)]
    attempts += [
        (2, "PENDING", at("01:00")),
        (2, "pending", at("01:00")),
        (3, None, None),
    ]
    runs = [
        {
            "run_date": january_date(31),
            "client_id": client,
            "fund_id": 1,
            "status": status,
            "created_at": ts,
        }
        for client, status, ts in attempts
    ]
    assert run("latest_run_status", report_runs=runs) == [
        (january_date(31), 1, 1, 2, 1, "RUNNING", True, 1),
        (january_date(31), 2, 1, 2, 4, "pending", False, None),
        (january_date(31), 3, 1, 1, 5, None, False, None),
    ]


def test_fund_drawdown(run):
    # Day 5 has no price, so days 5 and 6 have no return.
    closes = {1: 10, 2: 20, 3: 5, 4: 15, 6: 1}
    result = run(
        "fund_drawdown",
        positions=[make_position(1, 1, day, 1) for day in range(1, 7)]
        + [make_position(2, 1, 2, 3)],
        prices=[make_price(1, *entry) for entry in closes.items()],
    )
    assert result == [
        pytest.approx((1, 3, 1.5, 2, 0.25)),
        pytest.approx((2, 1, 0.25, 1, 0.25)),
    ]


def test_top_holdings(run):
    # Day 31 has only a short position, so day 30 is the month-end snapshot. Rank 11 is excluded.
    quantities = dict.fromkeys(range(1, 11), 1) | {11: 10}
    result = run(
        "top_holdings",
        funds=[{}],
        instruments=[{}] * 11,
        positions=[make_position(1, n, 30, qty) for n, qty in quantities.items()]
        + [make_position(1, 1, 31, -1)],
        prices=[make_price(n, day, 1) for n in quantities for day in (30, 31)],
    )
    assert [row[3] for row in result] == [11, *range(1, 10)]
    assert result[0] == (1, january_date(30), 1, 11, 10, 0.5, 0.5)
    assert result[9] == (1, january_date(30), 10, 9, 1, 0.05, 0.95)


def test_holdings_reconciliation(run):
    custodian_holdings = [
        ("A", 2),
        ("A", 3),
        ("B", "5.00000001"),
        ("C", None),
        ("c", 5),
        ("Z", 0),
        (None, 1),
    ]
    result = run(
        "holdings_reconciliation",
        funds=[{"fund_code": "F"}],
        instruments=[{"ticker": ticker} for ticker in "ABC"],
        positions=[make_position(1, n, 31, 5) for n in (1, 2, 3, 4)]
        + [make_position(1, 1, 30, 9)],
        holdings=[
            {"fund_code": "F", "ticker": ticker, "quantity": qty}
            for ticker, qty in custodian_holdings
        ],
    )
    assert result == [
        ("F", "B", 5, Decimal("5.00000001"), Decimal("0.00000001"), "QUANTITY"),
        ("F", "C", 5, None, -5, "BOOK_ONLY"),
        ("F", "c", None, 5, 5, "CUSTODIAN_ONLY"),
    ]


def test_subscription_conflicts(run):
    states = [(1, None), (None, at("02:00")), (0, None), (1, at("01:00"))]
    result = run(
        "subscription_conflicts",
        fund_clients=[{"is_active": 1}],
        funds=[{"is_active": 1}, {}, {}, {}],
        client_fund_subscriptions=[
            {"client_id": n, "fund_id": n, "is_active": is_active}
            | {"subscribed_at": at("02:00"), "unsubscribed_at": end}
            for n, (is_active, end) in enumerate(states, 1)
        ],
    )
    assert [row[:2] for row in result] == [
        (2, "BAD_FLAG"),
        (3, "INACTIVE_WITHOUT_END"),
        (4, "CLIENT_NOT_ACTIVE"),
        (4, "ENDED_BUT_ACTIVE"),
        (4, "ENDS_BEFORE_START"),
        (4, "FUND_NOT_ACTIVE"),
    ]


def test_subscription_movements(run):
    intervals = [("2026-01-31 23:59:59", "2026-03-01"), ("2026-01-05", "2026-01-05")]
    intervals += [
        ("2026-01-01", None),
        ("2026-02-02", "2026-02-01"),
        (None, "2026-02-01"),
    ]
    rows = [
        {"fund_id": 1, "subscribed_at": start, "unsubscribed_at": end}
        for start, end in intervals
    ]
    assert run("subscription_movements", client_fund_subscriptions=rows) == [
        (1, january_date(1), 3, 1, 2),
        (1, date(2026, 3, 1), 0, 1, 1),
    ]


def test_currency_exposure(run):
    result = run(
        "currency_exposure",
        funds=[{}, {}],
        instruments=[{}] * 3,
        positions=[
            make_position(1, 1, 5, 10),
            make_position(1, 2, 5, -5),
            make_position(1, 3, 5, -10),
            make_position(2, 3, 5, 0),
        ],
        prices=[
            make_price(1, 5, 1, "EUR"),
            make_price(2, 5, 1, "EUR"),
            make_price(3, 5, 1),
        ],
        fx_rates=[quoted("EURUSD", 5, 2)],
    )
    assert result == [
        (1, january_date(5), "EUR", 20, -10, 10, 0.75),
        (1, january_date(5), "USD", 0, -10, -10, 0.25),
        (2, january_date(5), "USD", 0, 0, 0, None),
    ]


def test_report_path_audit(run):
    valid_path = "reports/2026-01-31/client-1/fund-F.pdf"
    attempts = [
        (1, valid_path),
        (1, valid_path),
        (1, ""),
        (3, f"{valid_path} "),
        (2, valid_path),
    ]
    runs = [
        {"run_date": january_date(31), "client_id": client, "fund_id": 1}
        | {"status": "COMPLETED", "file_path": path}
        for client, path in attempts
    ]
    runs += [runs[2] | {"status": "FAILED"}, runs[2] | {"fund_id": 2}]
    result = run("report_path_audit", funds=[{"fund_code": "F"}], report_runs=runs)
    assert [row[1] for row in result] == [
        "SHARED",
        "SHARED",
        "MISSING",
        "WRONG",
        "WRONG",
    ]


def test_concentration_breaches(run):
    # NAV is always 100, and instrument 4 is cash. A weight of exactly 25% is within the limit.
    snapshots = {1: (26, 26, 26, 22), 3: (26, 25, 1, 48), 4: (1, 30, 1, 68)}
    result = run(
        "concentration_breaches",
        funds=[{}],
        instruments=[{}, {}, {}, {"asset_class": "CASH"}],
        positions=[
            make_position(1, n, day, qty)
            for day in snapshots
            for n, qty in enumerate(snapshots[day], 1)
        ],
        prices=[make_price(n, day, 1) for n in (1, 2, 3, 4) for day in snapshots],
    )
    assert result == [
        (1, 1, january_date(1), january_date(3), 2, 0.26, False),
        (1, 2, january_date(1), january_date(1), 1, 0.26, False),
        (1, 2, january_date(4), january_date(4), 1, 0.3, True),
        (1, 3, january_date(1), january_date(1), 1, 0.26, False),
    ]


def test_asset_allocation(run):
    result = run(
        "asset_allocation",
        funds=[{}],
        instruments=[
            {"asset_class": name} for name in ("EQUITY", "CASH", "equity", None)
        ],
        positions=[make_position(1, n, 1, qty) for n, qty in enumerate((6, 2, 1, 1), 1)]
        + [make_position(1, 1, 2, 5), make_position(1, 2, 2, -5)],
        prices=[make_price(n, day, 1) for n in range(1, 5) for day in (1, 2)],
    )
    assert result == approx_rows(
        (1, january_date(1), 6, 0, 2, 0, 2, 10, 0.6, 0.2),
        (1, january_date(2), 5, 0, -5, 0, 0, 0, None, None),
    )


def test_instrument_exposure(run):
    result = run(
        "instrument_exposure",
        funds=[{}] * 3,
        instruments=[{}],
        positions=[
            make_position(fund, 1, 1, qty)
            for fund, qty in [(1, 0), (3, 4), (2, -4), (9, 100)]
        ],
        prices=[make_price(1, 1, 2.5)],
    )
    assert result == [(1, january_date(1), 3, 0, 0, 20, 2)]


def test_value_at_risk(run):
    closes = [make_price(1, day, {5: 50, 10: 80}.get(day, 100)) for day in range(1, 22)]
    result = run(
        "value_at_risk",
        positions=[
            make_position(1, 1, 21, 2),
            make_position(2, 1, 21, -1),
            make_position(3, 2, 21, 1),
            make_position(4, 1, 20, 1),
        ],
        prices=[*closes, make_price(2, 21, 7)],
    )
    assert result == approx_rows(
        (1, 200.0, 40.0, 70.0), (2, -100.0, 25.0, 62.5), (3, 7.0, 0.0, 0.0)
    )


def test_rolling_volatility(run):
    closes = [make_price(1, day, 2 - day % 2) for day in (*range(1, 22), 31, 32)]
    result = run("rolling_volatility", prices=[*closes, make_price(1, 22, 2, "usd")])
    assert len(result) == 21 and result[-3:] == approx_rows(
        (1, january_date(20), 19, None),
        (1, january_date(21), 20, 0.75 * VOLATILITY_SCALE_FACTOR),
        (1, january_date(32), 20, 0.75 * VOLATILITY_SCALE_FACTOR),
    )


def test_fund_returns_vs_benchmark(run):
    result = run(
        "fund_returns_vs_benchmark",
        funds=[{"benchmark_code": "X"}],
        positions=[
            make_position(1, 1, 1, 1),
            make_position(1, 2, 1, 2),
            make_position(1, 3, 1, 50),
            make_position(1, 1, 2, 1000),
        ],
        prices=[
            make_price(1, 1, 10),
            make_price(1, 2, 15),
            make_price(1, 3, 7.5),
            make_price(3, 1, 9),
        ]
        + [make_price(2, day, 5, "EUR") for day in (1, 2)],
        fx_rates=[quoted("EURUSD", 1, 1), quoted("EURUSD", 2, 1.5)],
        benchmark_values=[level("X", 1, 100), level("X", 2, 125), level("X", 3, 0)],
    )
    assert result == approx_rows(
        (1, january_date(2), 2, 0.5, 0.25, 0.25),
        (1, january_date(3), 1, -0.5, None, None),
    )


def test_fund_benchmark_risk(run):
    days = range(1, 22)
    result = run(
        "fund_benchmark_risk",
        funds=[{"benchmark_code": code} for code in ("X", "FLAT", "X")],
        positions=[make_position(fund, 1, day, 1) for fund in (1, 2) for day in days]
        + [make_position(3, 1, day, 1) for day in days[:19]],
        prices=[make_price(1, day, 2 - day % 2) for day in days],
        benchmark_values=[level("X", day, 5 - day % 2) for day in days]
        + [level("FLAT", day, 3) for day in days],
    )
    assert result == approx_rows(
        (
            1,
            20,
            0.75 * VOLATILITY_SCALE_FACTOR,
            0.525 * VOLATILITY_SCALE_FACTOR,
            0.75 / 0.225,
        ),
        (2, 20, 0.75 * VOLATILITY_SCALE_FACTOR, 0.75 * VOLATILITY_SCALE_FACTOR, None),
    )


def test_run_failure_causes(run):
    messages = [
        " Timeout after 30 s\nat line 7",
        "TIMEOUT after 4500 s",
        None,
        " \nlater",
        "É1 X",
    ]
    runs = [
        {
            "run_date": january_date(n),
            "client_id": n,
            "fund_id": 1,
            "error_message": message,
        }
        | {"status": status}
        for status in ("FAILED", "failed")
        for n, message in enumerate(messages, 1)
    ]
    assert run("run_failure_causes", report_runs=runs) == [
        ("(none)", 2, 2, 1, january_date(3), january_date(4), 3),
        ("timeout after # s", 2, 2, 1, january_date(1), january_date(2), 1),
        ("É# x", 1, 1, 1, january_date(5), january_date(5), 5),
    ]
