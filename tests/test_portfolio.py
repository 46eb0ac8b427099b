"""Test portfolio graph topologies that the sample tables do not cover."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from fundlake.portfolio import expected_sql, queries
from tests.support import assert_matches_sql, write_tables

DAY = "2026-01-31"


def write_portfolio_tables(
    output_dir, portfolios: dict[int, set[int]], units: range = range(0)
) -> str:
    """Write one-share holdings at 1 USD; IDs in ``units`` are shares of the fund with that ID."""
    instruments = set().union(*portfolios.values())
    return write_tables(
        output_dir,
        funds=[{"fund_id": fund, "isin": str(fund)} for fund in portfolios],
        instruments=[
            (
                {"instrument_id": n, "isin": str(n), "asset_class": "ETF"}
                if n in units
                else {"instrument_id": n, "asset_class": "EQUITY"}
            )
            for n in instruments
        ],
        positions=[
            {"fund_id": fund, "instrument_id": n, "position_date": DAY, "quantity": 1}
            for fund, holdings in portfolios.items()
            for n in holdings
        ],
        prices=[
            {"instrument_id": n, "price_date": DAY, "close_price": 1, "currency": "USD"}
            for n in instruments
        ],
    )


@pytest.mark.parametrize("name", ["fund_holding_chains", "look_through_allocation"])
def test_handles_cycles_deep_chains_and_self_loops(spark, tmp_path, name):
    edges = [*pairwise(range(1, 12)), (11, 8), (20, 20), (21, 22)]
    portfolios = {parent: {child, 100 + parent % 2} for parent, child in edges} | {
        22: set()
    }
    data_dir = write_portfolio_tables(tmp_path, portfolios, units=range(30))
    sql = getattr(expected_sql, name.upper())
    assert (
        assert_matches_sql(getattr(queries, name)(spark, data_dir), data_dir, sql) > 20
    )
