"""Test valuation and return rules on datasets small enough to verify by hand."""

from __future__ import annotations

from itertools import pairwise

from fundlake.market.queries import fx_rate_chains
from fundlake.portfolio.queries import fund_turnover, holding_lots
from fundlake.risk.queries import concentration_breaches, fund_drawdown, value_at_risk
from fundlake.valuation.queries import daily_nav
from tests.support import collect_sorted, write_tables

MONDAY, TUESDAY = "2026-01-05", "2026-01-06"


def make_position(instrument, quantity, day=MONDAY, fund=1):
    key = {"fund_id": fund, "instrument_id": instrument, "position_date": day}
    return key | {"quantity": quantity}


def close(instrument, price, currency, day=MONDAY):
    key = {"instrument_id": instrument, "price_date": day}
    return key | {"close_price": price, "currency": currency}


def make_fx_rate(source, target, rate, day=MONDAY):
    return {
        "rate_date": day,
        "from_currency": source,
        "to_currency": target,
        "rate": rate,
    }


def test_daily_nav_position_filtering_and_fx_rate_selection(spark, tmp_path):
    tickers = ["STALE", "INDIRECT", "PRICED_IN_EUR", "PENCE"]
    data_dir = write_tables(
        tmp_path,
        funds=[{"is_active": 0}],
        instruments=[
            {"ticker": ticker, "currency": "CHF", "is_active": 0} for ticker in tickers
        ],
        positions=[
            *(make_position(n, 10) for n in range(1, 6)),
            make_position(2, 10, fund=9),
        ],
        prices=[
            close(1, 100, "USD", day="2026-01-04"),
            close(2, 100, "CHF"),
            close(3, 100, "EUR"),
            close(4, 100, "GBp"),
            close(5, 100, "USD"),
        ],
        fx_rates=[
            make_fx_rate("CHF", "EUR", 5),
            make_fx_rate("USD", "CHF", 6),
            make_fx_rate("CHF", "USD", 7, day=TUESDAY),
            make_fx_rate("EUR", "USD", 2),
            make_fx_rate("GBP", "USD", 3),
        ],
    )
    assert collect_sorted(
        daily_nav(spark, data_dir), "ticker", "fx_to_usd", "nav_usd"
    ) == [
        ("INDIRECT", 1, 1000),
        ("PENCE", 1, 1000),
        ("PRICED_IN_EUR", 2, 2000),
    ]


def test_fund_with_exactly_zero_net_value_has_no_return(spark, tmp_path):
    # In floating-point arithmetic, 3 * 0.1 - 0.3 is slightly greater than zero.
    data_dir = write_tables(
        tmp_path,
        positions=[
            make_position(1, 3),
            make_position(2, -1),
            make_position(1, 3, fund=2),
        ],
        prices=[
            *(close(1, "0.1", "USD"), close(1, "0.2", "USD", TUESDAY)),
            *(close(2, "0.3", "USD"), close(2, "0.3", "USD", TUESDAY)),
        ],
    )
    assert collect_sorted(fund_drawdown(spark, data_dir)) == [(2, 1, 2.0, 2.0, 1.0)]


def test_value_at_risk_is_null_without_historical_returns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, positions=[make_position(1, 3)], prices=[close(1, 2, "USD")]
    )
    assert collect_sorted(value_at_risk(spark, data_dir)) == [(1, 6.0, None, None)]


def test_fx_chains_prefer_fewest_hops_then_lexical_order_and_allow_long_paths(
    spark, tmp_path
):
    codes = [f"L{n:02}" for n in range(12)] + ["USD"]
    data_dir = write_tables(
        tmp_path,
        prices=[close(n, 1, code) for n, code in enumerate(["L00", "TIE", "OFF"])],
        fx_rates=[
            *(make_fx_rate(source, target, 2) for source, target in pairwise(codes)),
            *(make_fx_rate("TIE", "a", 3), make_fx_rate("a", "USD", 3)),
            *(make_fx_rate("Z", "TIE", 4), make_fx_rate("USD", "Z", "0.5")),
            make_fx_rate("OFF", "USD", 0),
        ],
    )
    assert collect_sorted(
        fx_rate_chains(spark, data_dir), "hops", "chain", "fx_to_usd"
    ) == [
        (None, None, None),
        (2, "TIE>Z>USD", 0.5),
        (12, ">".join(codes), 4096.0),
    ]


def test_lots_and_turnover_when_position_goes_from_long_to_short(spark, tmp_path):
    days = [f"2026-01-0{day}" for day in range(1, 6)]
    data_dir = write_tables(
        tmp_path,
        funds=[{}],
        instruments=[{}],
        positions=[
            make_position(1, n, day)
            for n, day in zip([10, 15, 3, -4, -4], days, strict=True)
        ],
        prices=[
            close(1, n, "USD", day)
            for n, day in zip([1, 2, 4, 8, 6], days, strict=True)
        ],
    )
    lots_df = holding_lots(spark, data_dir).selectExpr(
        "day(opened_date)", "day(closed_date)", "quantity", "gain_usd"
    )
    assert collect_sorted(lots_df) == [
        (1, 3, 10, 30),
        (2, 3, 2, 4),
        (2, 4, 3, 18),
        (4, None, -4, 8),
    ]
    assert collect_sorted(fund_turnover(spark, data_dir), "bought_usd", "sold_usd") == [
        (10, 48 + 56)
    ]


def test_breach_spans_missing_snapshot_and_ends_when_weight_equals_limit(
    spark, tmp_path
):
    quantities = {
        "2026-01-01": 50,
        "2026-01-03": 75,
        "2026-01-04": 25,
        "2026-01-05": 26,
    }
    data_dir = write_tables(
        tmp_path,
        funds=[{}],
        instruments=[{}, {"asset_class": "CASH"}],
        positions=[make_position(1, n, day) for day, n in quantities.items()]
        + [make_position(2, 75, day) for day in quantities],
        prices=[close(n, 1, "USD", day) for n in (1, 2) for day in quantities],
    )
    breaches_df = concentration_breaches(spark, data_dir, percent=25)
    assert collect_sorted(
        breaches_df, "instrument_id", "breach_days", "peak_weight", "still_open"
    ) == [
        (1, 1, 26 / 101, True),
        (1, 2, 0.5, False),
    ]
