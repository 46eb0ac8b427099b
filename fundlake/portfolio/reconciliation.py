"""Reconcile custodian holdings against book positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from fundlake.valuation.lines import get_latest_positions, of_known_funds


def enrich_positions(
    positions: DataFrame, funds: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add fund and instrument attributes to positions, dropping unmatched rows."""
    fund_columns = ["fund_code", "fund_name"]
    instrument_columns = ["ticker", "instrument_name", "asset_class"]
    return (
        positions.join(
            instruments.select("instrument_id", *instrument_columns), "instrument_id"
        )
        .transform(of_known_funds, funds, *fund_columns)
        .select(*positions.columns, *fund_columns, *instrument_columns)
    )


def holdings_reconciliation(
    holdings: DataFrame, positions: DataFrame, funds: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return the fund and ticker pairs whose custodian and latest book quantities differ."""
    join_keys = ["fund_code", "ticker"]
    book_quantities = enrich_positions(
        get_latest_positions(positions), funds, instruments
    ).select(*join_keys, col("quantity").alias("book_quantity"))
    custodian_quantities = (
        holdings.dropna(subset=[*join_keys, "quantity"])
        .groupBy(*join_keys)
        .agg(F.sum("quantity").alias("custodian_quantity"))
    )
    # Use one less digit of precision than the sum, or Spark would reduce the scale of the
    # difference to make room for a carry.
    reported_quantity = coalesce("custodian_quantity", lit(0)).cast("decimal(37,8)")
    break_type = (
        when(isnull("custodian_quantity"), "BOOK_ONLY")
        .when(isnull("book_quantity"), "CUSTODIAN_ONLY")
        .otherwise("QUANTITY")
    )
    return (
        book_quantities.join(custodian_quantities, join_keys, "full")
        .withColumn("difference", reported_quantity - coalesce("book_quantity", lit(0)))
        .where("difference <> 0")
        .withColumn("break_type", break_type)
    )
