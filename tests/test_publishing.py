"""Test published and curated datasets as consumers read them. All names are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundlake.plans import curation, queries
from fundlake.plans.publishing import Catalog, publish
from fundlake.schema import POSITIONS
from fundlake.sources.tables import Tables
from fundlake.valuation.expected_sql import DAILY_NAV
from tests.support import assert_matches_sql, collect_sorted, write_tables

DAYS = ["2023-05-01", "2025-12-31", "2026-01-01"]


def write_valuation_inputs(output_dir: Path, close_price: str) -> str:
    return write_tables(
        output_dir,
        funds=[{"fund_code": "F"}],
        instruments=[{"ticker": "T"}],
        positions=[
            {"fund_id": 1, "instrument_id": 1, "position_date": day, "quantity": 1}
            for day in DAYS
        ],
        prices=[
            {
                "instrument_id": 1,
                "price_date": day,
                "close_price": close_price,
                "currency": "CHF",
            }
            for day in DAYS
        ],
        fx_rates=[
            {
                "rate_date": DAYS[1],
                "from_currency": "CHF",
                "to_currency": "USD",
                "rate": 1.00499999,
            }
        ],
    )


def test_published_view_matches_expected_daily_nav(spark, odd_dir, out_dir):
    publish(Tables(spark, odd_dir), out_dir, {"prices": "closes", "funds": "table"})
    new_session = Catalog(spark.newSession(), out_dir).spark
    assert_matches_sql(new_session.table("v_daily_nav"), odd_dir, DAILY_NAV)
    published = Tables(spark, out_dir, {"prices": "closes"})
    assert collect_sorted(published.prices) == collect_sorted(
        Tables(spark, odd_dir).prices
    )


def test_open_catalog_reads_republished_data_and_prunes_partitions(
    spark, tmp_path, out_dir
):
    publish(Tables(spark, write_valuation_inputs(tmp_path / "first", "2")), out_dir)
    catalog = Catalog(spark.newSession(), out_dir)
    sql = f"SELECT nav_usd FROM v_daily_nav WHERE position_date = '{DAYS[1]}'"
    assert collect_sorted(catalog.spark.sql(sql)) == [(Decimal("2.01"),)]
    publish(Tables(spark, write_valuation_inputs(tmp_path / "second", "1")), out_dir)

    files = list(Path(out_dir, "positions").rglob("*.parquet"))
    assert [pq.read_schema(file).names for file in files] == [POSITIONS.columns] * 3
    for file in Path(out_dir).glob("p*/range_name=p_future/*/*.parquet"):
        file.write_text("Deliberately unreadable, for this test.")
    assert collect_sorted(catalog.spark.sql(sql)) == [(1,)]
    keys = [(1, date(2025, 12, 31))] * 2 + [(None, date(2023, 5, 1))]
    keys = catalog.spark.createDataFrame(keys, "fund_id bigint, position_date date")
    assert collect_sorted(
        catalog.lookup("positions_by_fund_date", keys), "position_id"
    ) == [(2,)]


@pytest.mark.parametrize("name", ["funds", "../funds", "_catalog"])
def test_publish_rejects_conflicting_or_invalid_table_names(
    spark, empty_dir, out_dir, name
):
    with pytest.raises(ValueError, match="identifiers"):
        publish(Tables(spark, empty_dir), out_dir, {"prices": name})


def test_rejections_cascade_and_curated_layer_passes_validation(
    spark, tmp_path, out_dir
):
    fund = {"fund_code": "A", "fund_name": "Fund"}
    position = {"instrument_id": 1, "position_date": DAYS[0], "quantity": 1}
    raw_dir = write_tables(
        tmp_path / "raw",
        funds=[
            fund | {"fund_name": ""},
            fund | {"is_active": -10},
            fund | {"is_active": 9},
            fund,
        ],
        instruments=[
            {"ticker": "é" * size, "instrument_name": " "} for size in (10, 11)
        ],
        positions=[position | {"fund_id": n} for n in (4, 3, 3, 9, None)],
    )
    assert [
        row[1:] for row in collect_sorted(queries.curate_store(spark, raw_dir, out_dir))
    ] == [
        *enumerate(["REQUIRED", "SIZE", None, "REPEATED"], 1),
        *enumerate([None, "SIZE"], 1),
        *enumerate(["PARENT", None, "REPEATED", "PARENT", "REQUIRED"], 1),
    ]
    quarantined = spark.read.parquet(f"{out_dir}/{curation.QUARANTINE}/positions").drop(
        "reason"
    )
    all_positions = Tables(spark, out_dir).positions.union(quarantined)
    assert collect_sorted(all_positions) == collect_sorted(
        Tables(spark, raw_dir).positions
    )
    assert (
        collect_sorted(queries.curate_store(spark, out_dir), "reason") == [(None,)] * 3
    )
