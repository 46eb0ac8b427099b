"""Client statements and report records.

Metrics are aggregated per fund before the join to subscriptions, so a fund's valuation lines
do not fan out across its subscribers.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from fundlake.functions.money import total
from fundlake.functions.times import zone_names
from fundlake.operators.joins import splittable
from fundlake.operators.ranking import get_top_n_per_group
from fundlake.reporting.schedule import due_reports
from fundlake.reporting.subscriptions import SUBSCRIPTION_KEY, active_subscriptions
from fundlake.valuation.lines import ValuationInputs, value_positions
from fundlake.valuation.nav import in_currency


def _build_local_time_lookup(spark: SparkSession, now: datetime) -> DataFrame:
    """Map each of the few hundred IANA time zones to its ``local_time`` at ``now`` (UTC).

    Spark's built-in conversion fails on unknown zones and accepts offsets and abbreviations.
    """
    now_utc = now.replace(tzinfo=UTC)
    timezones = zone_names()
    local_times = [
        now_utc.astimezone(ZoneInfo(tz)).replace(tzinfo=None).isoformat()
        for tz in timezones
    ]
    return spark.createDataFrame(
        pa.table({"timezone": timezones, "clock": local_times})
    ).select("timezone", col("clock").cast("timestamp_ntz").alias("local_time"))


def client_statements(
    inputs: ValuationInputs,
    subscriptions: DataFrame,
    clients: DataFrame,
    day: date,
    now: datetime,
) -> DataFrame:
    """Return each active subscription's fund NAV in the client's currency, with local time."""
    valued_positions = value_positions(inputs.on(day))
    fund_navs = valued_positions.groupBy("fund_id").agg(
        total("nav_usd").alias("nav_usd")
    )
    statements = (
        active_subscriptions(
            subscriptions, clients, inputs.funds, ["preferred_currency", "timezone"]
        )
        .join(splittable(fund_navs), "fund_id", "left")
        .join(
            broadcast(_build_local_time_lookup(clients.sparkSession, now)),
            "timezone",
            "left",
        )
        .withColumns({"currency": col("preferred_currency"), "position_date": lit(day)})
    )
    return in_currency(
        statements, inputs.fx_rates, "currency", "rate", "nav_client"
    ).select(*SUBSCRIPTION_KEY, "nav_usd", "currency", "nav_client", "local_time")


def get_top_lines(valued_positions: DataFrame, n: int) -> DataFrame:
    """Return each fund's top ``n`` lines by value, with ``rank``, from one day's positions."""
    return get_top_n_per_group(
        valued_positions, ["fund_id"], [desc("nav_usd"), asc("instrument_id")], n
    )


def build_report_records(
    inputs: ValuationInputs, subscriptions: DataFrame, clients: DataFrame, day: date
) -> DataFrame:
    """Build one denormalized record per due report: recipient, fund, NAV and top ten tickers."""
    valued_positions = value_positions(inputs.on(day))
    fund_totals = valued_positions.groupBy("fund_id").agg(
        count("*").alias("line_count"), total("nav_usd").alias("nav_usd")
    )
    ranked_tickers = sort_array(collect_list(struct("rank", "ticker")))
    top_tickers = (
        get_top_lines(valued_positions, 10)
        .groupBy("fund_id")
        .agg(array_join(ranked_tickers["ticker"], ",").alias("top_tickers"))
    )
    recipient_columns = ["email", "client_name", "report_template"]
    recipients = active_subscriptions(
        subscriptions,
        clients,
        inputs.funds,
        recipient_columns,
        ["fund_code", "fund_name"],
    )
    return (
        due_reports(recipients, day)
        .join(splittable(fund_totals.join(top_tickers, "fund_id")), "fund_id", "left")
        .select(
            *SUBSCRIPTION_KEY,
            *recipient_columns,
            "fund_name",
            "file_path",
            "line_count",
            "nav_usd",
            "top_tickers",
        )
        .fillna({"line_count": 0})
    )
