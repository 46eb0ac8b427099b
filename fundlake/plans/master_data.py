"""Insert new clients, funds and instruments into the master tables."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundlake.operators import union_all
from fundlake.schema import CLIENTS, FUNDS, INSTRUMENTS, TableSpec
from fundlake.session import map_in_parallel
from fundlake.sources.loading import insert
from fundlake.sources.tables import Store, Tables


class _MasterLoadSpec(NamedTuple):
    """Source columns to load into a master table. All other columns use their defaults."""

    spec: TableSpec
    code: str
    name: str
    currency: str
    others: tuple[str, ...]


_MASTER_LOAD_SPECS = (
    _MasterLoadSpec(
        CLIENTS,
        "client_code",
        "client_name",
        "preferred_currency",
        ("email", "timezone", "report_template"),
    ),
    _MasterLoadSpec(
        FUNDS,
        "fund_code",
        "fund_name",
        "base_currency",
        ("isin", "fund_type", "benchmark_code", "inception_date"),
    ),
    _MasterLoadSpec(
        INSTRUMENTS,
        "ticker",
        "instrument_name",
        "currency",
        ("asset_class", "exchange"),
    ),
)


def load_master_data(source: Tables, store: Store, now: datetime) -> None:
    """Insert rows whose code is not yet in the store, assigning new ids in source id order."""

    def load_table(load_spec: _MasterLoadSpec) -> None:
        table = store.table(load_spec.spec)
        source_df = source.read(load_spec.spec).select(
            col(load_spec.spec.id_column).alias("source_id"),
            load_spec.code,
            load_spec.name,
            load_spec.currency,
            *load_spec.others,
        )
        insert(
            source_df.join(table.rows(), load_spec.code, "anti"),
            table,
            now,
            ["source_id"],
        )

    map_in_parallel(store.spark, load_table, _MASTER_LOAD_SPECS)


def union_master_tables(tables: Tables) -> DataFrame:
    """Union clients, funds and instruments, filling missing columns with null."""

    def select_common_columns(load_spec: _MasterLoadSpec) -> DataFrame:
        spec = load_spec.spec
        optional_columns = (
            col(name) if name in spec.columns else lit(None)
            for name in ("isin", "is_active", "created_at")
        )
        return tables.read(spec).select(
            lit(spec.name),
            spec.id_column,
            load_spec.code,
            load_spec.name,
            load_spec.currency,
            *optional_columns,
        )

    return union_all(map(select_common_columns, _MASTER_LOAD_SPECS)).toDF(
        "entity",
        "new_id",
        "code",
        "name",
        "currency",
        "isin",
        "is_active",
        "created_at",
    )
