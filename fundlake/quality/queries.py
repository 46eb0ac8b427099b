"""Entry points for audit and profiling jobs that read tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.defaults import REPORT_DAY
from fundlake.quality import master_data, rules, sketches
from fundlake.schema import STORED
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.lines import ValuationInputs, lines


def master_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, time zones, currencies, benchmarks and ISINs that break or misroute reports."""
    return master_data.find_master_data_issues(Tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in inbound and stored rows."""
    return rules.missing_values(Tables(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound strings that exceed their declared byte limit."""
    return rules.overlong_values(Tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a nonexistent client, fund or instrument."""
    return rules.orphans(Tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound rows that violate a unique key, within their batch or against stored rows."""
    return rules.find_unique_key_violations(Tables(spark, data_dir))


def check_primary_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each table for null or duplicate primary keys and write them to ``id_violations``."""
    tables = Tables(spark, data_dir)
    violations_output = Store(spark, out_dir).output("id_violations")
    violations_output.replace(rules.bad_ids(tables))
    return rules.summarize_primary_key_violations(tables, violations_output.read())


def conform_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round inbound quantities and close prices to their declared scale, or report why it fails."""
    tables = Tables(spark, data_dir)
    return rules.conform_inbound_numbers(tables.holdings, tables.price_feed)


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fund, instrument and holding counts per day, month and year."""
    return sketches.estimate_distinct_holdings(Tables(spark, data_dir).positions)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent fund, instrument and client keys in positions and report runs."""
    tables = Tables(spark, data_dir)
    return sketches.find_heavy_hitters(
        tables.positions, "positions", ["fund_id", "instrument_id"]
    ).union(
        sketches.find_heavy_hitters(
            tables.report_runs, "report_runs", ["client_id", "fund_id"]
        )
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of holding values per asset class and month."""
    return sketches.estimate_line_value_quantiles(
        lines(ValuationInputs.read(spark, data_dir))
    )
