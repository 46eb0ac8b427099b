"""Subscription, report and run log jobs that read from a directory of tables.

Jobs that modify a table write to ``out_dir``. On the first run, the output table is
initialized from the table in ``data_dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundlake.defaults import NOW, REPORT_DAY
from fundlake.reporting import runs, statements, subscriptions
from fundlake.schema import REPORT_RUNS, SUBSCRIPTIONS
from fundlake.session import checkpoint
from fundlake.sources.loading import insert
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.lines import ValuationInputs


def _get_requested_pairs(tables: Tables) -> DataFrame:
    return subscriptions.resolve_requested_pairs(
        tables.subscription_rules, tables.fund_clients, tables.funds
    )


def _get_active_subscriptions(tables: Tables) -> DataFrame:
    return subscriptions.active_subscriptions(
        tables.client_fund_subscriptions, tables.fund_clients, tables.funds
    )


def subscribe_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Build the subscription table from rules that map a client to one fund or all funds."""
    table = Store(spark, out_dir).table(SUBSCRIPTIONS)
    new_pairs = _get_requested_pairs(Tables(spark, data_dir)).join(
        table.rows(), subscriptions.SUBSCRIPTION_KEY, "anti"
    )
    insert(new_pairs, table, now)
    return table.rows()


def subscription_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Upsert the subscriptions requested by the rules, keeping one row per client and fund."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    table = store.table(SUBSCRIPTIONS).opening_with(tables.client_fund_subscriptions)
    return subscriptions.merge_requests(table, _get_requested_pairs(tables), now)


def resolve_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing list: the client, fund, email and template per active subscription."""
    tables = Tables(spark, data_dir)
    return subscriptions.active_subscriptions(
        tables.client_fund_subscriptions,
        tables.fund_clients,
        tables.funds,
        ["client_code", "client_name", "email", "report_template"],
        ["fund_code", "fund_name"],
    )


def subscription_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent subscription flags and timestamps that cause incorrect report delivery."""
    tables = Tables(spark, data_dir)
    return subscriptions.find_conflicts(
        tables.client_fund_subscriptions, tables.fund_clients, tables.funds
    )


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ended and ongoing subscriptions per fund and month."""
    return subscriptions.compute_monthly_movements(
        Tables(spark, data_dir).client_fund_subscriptions
    )


def client_statements(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, now: datetime = NOW
) -> DataFrame:
    """Return each active subscription's fund NAV in the client's currency, with local time."""
    tables = Tables(spark, data_dir)
    return statements.client_statements(
        ValuationInputs.of(tables),
        tables.client_fund_subscriptions,
        tables.fund_clients,
        day,
        now,
    )


def latest_run_status(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the status of each report's latest run and how long it has been open."""
    return runs.get_latest_status(Tables(spark, data_dir).report_runs, now)


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily run counts, success rate and durations per template."""
    tables = Tables(spark, data_dir)
    return runs.summarize_daily_runs(tables.report_runs, tables.fund_clients)


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per hour, for sizing the report workers."""
    return runs.compute_peak_concurrency(Tables(spark, data_dir).report_runs)


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by normalized error message."""
    return runs.summarize_failure_causes(Tables(spark, data_dir).report_runs)


def report_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed runs whose file path is missing, incorrect or shared with another report."""
    tables = Tables(spark, data_dir)
    return runs.audit_report_paths(tables.report_runs, tables.funds)


def unsolicited_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports delivered to a client with no subscription covering that fund and date."""
    tables = Tables(spark, data_dir)
    return runs.find_unsolicited_reports(
        tables.report_runs, tables.client_fund_subscriptions
    )


def keyed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ids of records related to failed runs, using the five common access paths."""
    return runs.lookup_failed_run_records(Tables(spark, data_dir))
