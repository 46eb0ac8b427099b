"""Rebuild the entire store from extracts and inbound feeds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundlake.portfolio.history import (
    assign_position_ids,
    on_every_day,
    get_valid_holdings,
)
from fundlake.reporting.schedule import REPORT, completed_manifest
from fundlake.reporting.subscriptions import (
    active_subscriptions,
    resolve_requested_pairs,
)
from fundlake.schema import (
    BENCHMARK_VALUES,
    CLIENTS,
    FUNDS,
    FX_RATES,
    INSTRUMENTS,
    POSITIONS,
    PRICES,
    REPORT_RUNS,
    STORED,
    SUBSCRIPTIONS,
    TableSpec,
)
from fundlake.session import checkpoint, map_in_parallel, run_in_parallel
from fundlake.sources.files import Folder
from fundlake.sources.loading import (
    LoadRejectedError,
    apply_defaults,
    prepare_inserts,
    copied_row_violations,
    new_row_violations,
    build_rejection_error,
)
from fundlake.sources.tables import Store, Tables
from fundlake.valuation.lines import NAV_VIEW, ValuationInputs, register_nav_view


class _RebuildStep(NamedTuple):
    spec: TableSpec
    make: Callable[[], DataFrame]
    check: Callable[[DataFrame, TableSpec, Tables], DataFrame]


class _ValidationResult(NamedTuple):
    spec: TableSpec
    rows: DataFrame
    error: LoadRejectedError | None


def rebuild(source: Tables, store: Store, now: datetime, window_days: int) -> DataFrame:
    """Drop and rebuild all nine tables, and return the valuation view over them.

    Master and market data are copied with their ids. Subscriptions are derived from the
    subscription rules, positions from the custodian's holdings over the ``window_days`` days up to
    ``now``, and the run log from the new subscriptions. If a table fails validation,
    :class:`LoadRejectedError` is raised: earlier tables are still written, while the failed table
    and all later ones remain dropped.
    """
    if Folder(source.spark, source.root).uri == Folder(store.spark, store.root).uri:
        raise ValueError("A store cannot be rebuilt from itself")
    store.spark.catalog.dropTempView(NAV_VIEW)
    for spec in reversed(STORED):
        store.table(spec).drop()

    # Parent tables are copied unchanged, so all tables can be validated against the source in parallel.
    def build_and_validate(step: _RebuildStep) -> _ValidationResult:
        df = step.make()
        return _ValidationResult(
            step.spec,
            df,
            build_rejection_error(step.spec, step.check(df, step.spec, source)),
        )

    results = map_in_parallel(
        store.spark, build_and_validate, _build_steps(source, store, now, window_days)
    )
    passed = list(takewhile(lambda result: result.error is None, results))
    store.replace_tables({result.spec: result.rows for result in passed})
    if len(passed) < len(results):
        raise results[len(passed)].error
    return register_nav_view(ValuationInputs.of(store))


def _build_steps(
    source: Tables, store: Store, now: datetime, window_days: int
) -> list[_RebuildStep]:
    """Return the build and validation step for each table, in dependency order."""
    clients_df = source.fund_clients
    funds_df = source.funds
    requested_pairs_df, holdings_df = run_in_parallel(
        store.spark,
        lambda: checkpoint(
            resolve_requested_pairs(source.subscription_rules, clients_df, funds_df)
        ),
        lambda: assign_position_ids(
            get_valid_holdings(source.holdings, funds_df, source.instruments)
        ),
    )

    def build_subscriptions() -> DataFrame:
        return prepare_inserts(requested_pairs_df, store.table(SUBSCRIPTIONS), now)

    def find_holding_violations(
        _positions_df: DataFrame, spec: TableSpec, parents: Tables
    ) -> DataFrame:
        """Validate a single daily snapshot, since every day has the same holdings."""
        snapshot_df = holdings_df.withColumn("position_date", lit(now.date()))
        return new_row_violations(snapshot_df, spec, parents)

    def drop_orphan_prices() -> DataFrame:
        return source.prices.join(source.instruments, "instrument_id", "semi")

    def build_report_runs() -> DataFrame:
        subscriptions_df = apply_defaults(requested_pairs_df, SUBSCRIPTIONS, now)
        active_df = active_subscriptions(subscriptions_df, clients_df, funds_df)
        return prepare_inserts(
            completed_manifest(active_df, now), store.table(REPORT_RUNS), now, REPORT
        )

    copied_specs = (CLIENTS, FUNDS, INSTRUMENTS, FX_RATES, BENCHMARK_VALUES)
    return [
        *(
            _RebuildStep(spec, partial(source.read, spec), copied_row_violations)
            for spec in copied_specs
        ),
        _RebuildStep(SUBSCRIPTIONS, build_subscriptions, new_row_violations),
        _RebuildStep(
            POSITIONS,
            partial(on_every_day, holdings_df, now.date(), window_days),
            find_holding_violations,
        ),
        _RebuildStep(PRICES, drop_orphan_prices, copied_row_violations),
        _RebuildStep(REPORT_RUNS, build_report_runs, new_row_violations),
    ]
