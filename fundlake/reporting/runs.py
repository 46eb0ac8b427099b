"""Run log monitoring. A *report* is keyed by date, client and fund; a *run* is one attempt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from fundlake.functions.money import share
from fundlake.functions.text import (
    ascii_lower,
    blank_to_null,
    first_matching_label,
    is_blank,
)
from fundlake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    micros_between,
    timestamp,
)
from fundlake.operators import union_all
from fundlake.operators.joins import keyed_lookup, splittable
from fundlake.operators.ranking import running_total
from fundlake.reporting.schedule import REPORT, report_path
from fundlake.reporting.subscriptions import SUBSCRIPTION_KEY, is_active
from fundlake.schema import COMPLETED, FAILED, OPEN_STATUSES
from fundlake.sources.tables import Tables
from fundlake.valuation.lines import of_known_funds


def get_latest_status(runs: DataFrame, now: datetime) -> DataFrame:
    """Return the status of each report's latest run and how long it has been open."""
    elapsed_micros = micros_between("latest.created_at", timestamp(now))
    open_seconds = (
        floor_to(elapsed_micros, MICROS_PER_SECOND) / MICROS_PER_SECOND
    ).cast("bigint")
    return (
        runs.groupBy(*REPORT)
        .agg(
            count("*").alias("attempts"),
            F.max(struct("created_at", "run_id", "status")).alias("latest"),
            bool_or(col("status").eqNullSafe(COMPLETED)).alias("ever_completed"),
        )
        .select(
            *REPORT,
            "attempts",
            "latest.run_id",
            "latest.status",
            "ever_completed",
            when(col("latest.status").isin(*OPEN_STATUSES), open_seconds).alias(
                "open_seconds"
            ),
        )
    )


def summarize_daily_runs(runs: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute run counts, success rate and exact duration percentiles per day and template.

    Percentiles are derived from a cumulative count over the distinct durations, which avoids
    collecting all of a day's runs in a single task.
    """
    group_keys = ["run_date", "report_template"]
    status = col("status")
    micros = micros_between("started_at", "completed_at")
    duration = when((status == COMPLETED) & (micros >= 0), micros / MICROS_PER_SECOND)
    counts = {
        "runs": count("*"),
        "completed": count_if(status == COMPLETED),
        "failed": count_if(status == FAILED),
        "still_open": count_if(status.isin(*OPEN_STATUSES)),
    }
    counts_by_duration = (
        runs.join(clients.select("client_id", "report_template"), "client_id", "left")
        .withColumn("seconds", duration)
        .groupBy(*group_keys, "seconds")
        .agg(
            count("seconds").alias("timed"),
            *(c.alias(name) for name, c in counts.items()),
        )
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("running_total") * 100 >= col("group_total") * percent
        return F.min(when(meets_threshold, col("seconds"))).alias(f"p{percent}_seconds")

    return (
        running_total(
            counts_by_duration, group_keys, "seconds", "timed", block=floor("seconds")
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.sum(expr("runs - completed - failed - still_open")).alias("other_status"),
            share(F.sum("completed"), F.sum(expr("completed + failed"))).alias(
                "success_rate"
            ),
            percentile(50),
            percentile(95),
        )
    )


def compute_peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs for each hour in which a run starts.

    Concurrency is the running total of start (+1) and end (-1) events. It is computed within
    each hour, then offset by the carryover from earlier hours, using one aggregated row per hour.
    """
    event_times = array(epoch_micros("completed_at"), epoch_micros("started_at"))
    events = (
        runs.where("completed_at > started_at")
        .select(posexplode(event_times).alias("is_start", "instant"))
        .groupBy("instant")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(expr("2 * is_start - 1")).alias("change"),
        )
        .withColumn("hour", floor_to("instant", 3600 * MICROS_PER_SECOND))
    )
    event_second = floor_to("instant", MICROS_PER_SECOND)
    peak_sort_key = struct("running_total", -col("instant"), "instant")
    hourly_stats = (
        running_total(events, ["hour"], "instant", "change", block=event_second)
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("runs_started"),
            F.sum("change").alias("change"),
            F.max(when(col("starts") > 0, peak_sort_key)).alias("peak"),
        )
    )
    carryover = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return hourly_stats.select(
        from_epoch_micros("hour").alias("hour_start"),
        "runs_started",
        (carryover + col("peak.running_total")).alias("peak_load"),
        from_epoch_micros("peak.instant").alias("peak_at"),
    ).where("runs_started > 0")


def summarize_failure_causes(runs: DataFrame) -> DataFrame:
    """Group failed runs by the first line of their error message, ignoring numbers and case."""
    first_line = trim(substring_index("error_message", "\n", 1))
    error_pattern = regexp_replace(
        ascii_lower(blank_to_null(first_line)), "[0-9]+", "#"
    )
    return (
        runs.where(col("status") == FAILED)
        .groupBy(coalesce(error_pattern, lit("(none)")).alias("cause"))
        .agg(
            count("*").alias("runs"),
            count_distinct("client_id").alias("client_count"),
            count_distinct("fund_id").alias("fund_count"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.min("run_id").alias("example_run_id"),
        )
    )


def audit_report_paths(runs: DataFrame, funds: DataFrame) -> DataFrame:
    """Find completed runs whose file path is missing, incorrect or shared with another report."""
    completed_runs = of_known_funds(
        runs.where(col("status") == COMPLETED), funds, "fund_code"
    )
    is_shared_sql = " OR ".join(f"min({key}) <> max({key})" for key in REPORT)
    shared_paths = (
        completed_runs.groupBy("file_path")
        .agg(expr(is_shared_sql).alias("shared"))
        .where("shared")
    )
    problem = first_matching_label(
        {
            "MISSING": is_blank("file_path"),
            "WRONG": col("file_path") != report_path(),
            "SHARED": col("shared"),
        }
    )
    return (
        completed_runs.join(splittable(shared_paths), "file_path", "left")
        .withColumns({"problem": problem, "expected_path": report_path()})
        .select("run_id", "problem", "file_path", "expected_path")
        .where(isnotnull("problem"))
    )


def find_unsolicited_reports(runs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Find delivered reports with no subscription covering that client, fund and date.

    A subscription's start and end dates are both inclusive. The ``is_active`` flag is ignored
    because it only reflects the current state.
    """
    problem = first_matching_label(
        {
            "NEVER_SUBSCRIBED": isnull("subscription_id"),
            "BEFORE_START": expr("run_date < date(subscribed_at)"),
            "AFTER_END": expr("run_date > date(unsubscribed_at)"),
        }
    )
    return (
        runs.where(col("status") == COMPLETED)
        .groupBy(*REPORT)
        .agg(F.max("run_id").alias("run_id"))
        .join(subscriptions, SUBSCRIPTION_KEY, "left")
        .select(*REPORT, "run_id", problem.alias("problem"))
        .where(isnotnull("problem"))
    )


def lookup_failed_run_records(tables: Tables) -> DataFrame:
    """Return the ids of the runs, positions, subscriptions and FX rates related to failed runs."""
    runs = tables.report_runs
    failed_runs = runs.where(col("status") == FAILED)
    failed_with_currency = failed_runs.join(tables.fund_clients, "client_id")

    def lookup_ids(df: DataFrame, keys: DataFrame, **key_mapping: str) -> DataFrame:
        lookup_keys = keys.select(*key_mapping.values()).toDF(*key_mapping)
        return keyed_lookup(df, lookup_keys).select(df.columns[0])

    ids_by_path = {
        "runs_by_status": failed_runs.select("run_id"),
        "runs_by_client_date": lookup_ids(
            runs, failed_runs, client_id="client_id", run_date="run_date"
        ),
        "positions_by_fund_date": lookup_ids(
            tables.positions, failed_runs, fund_id="fund_id", position_date="run_date"
        ),
        "subscriptions_by_client": lookup_ids(
            tables.client_fund_subscriptions.where(is_active()),
            failed_runs,
            client_id="client_id",
        ),
        "rates_by_date_currency": lookup_ids(
            tables.fx_rates,
            failed_with_currency,
            rate_date="run_date",
            from_currency="preferred_currency",
        ),
    }
    labelled_ids = (ids.select(lit(path), "*") for path, ids in ids_by_path.items())
    return union_all(labelled_ids).toDF("access_path", "row_key")
