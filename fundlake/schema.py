"""Schema definitions for the nine stored tables and the three inbound feeds.

Parquet does not enforce keys, length limits or defaults, so they are declared once here and
shared by the readers, loads and audits.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum


class DynamicDefault(Enum):
    """Column defaults that are resolved at load time."""

    CLOCK = "the clock reading of the load"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` declares a foreign key to the column of the same name in that table.
    ``listed`` documents the expected values of a categorical column; it is not enforced.
    """

    name: str
    type: str
    required: bool = False
    default: str | int | DynamicDefault | None = None
    max_bytes: int | None = None
    max_digits: int | None = None
    parent: str | None = None
    listed: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key and ``unique`` is the natural key.

    A ``range_split`` table is range-partitioned on ``date_column``. Files are sorted by
    ``sort_by`` so that Parquet statistics enable data skipping on common lookups.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    date_column: str | None = None
    amount_column: str | None = None
    range_split: bool = False
    sort_by: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id(name: str, parent: str | None = None) -> Field:
    return Field(name, "bigint", required=True, parent=parent)


def _text_field(name: str, max_bytes: int, **options) -> Field:
    return Field(name, "string", max_bytes=max_bytes, **options)


def _timestamp_field(name: str) -> Field:
    return Field(name, "timestamp_ntz", default=DynamicDefault.CLOCK)


_ACTIVE_FLAG = Field("is_active", "int", default=1, max_digits=1)

PENDING = "PENDING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
OPEN_STATUSES = (PENDING, RUNNING)

CLIENTS = TableSpec(
    "fund_clients",
    (
        _id("client_id"),
        _text_field("client_code", 20, required=True),
        _text_field("client_name", 200, required=True),
        _text_field("email", 200, required=True),
        _text_field("timezone", 50, default="Europe/Zurich"),
        _text_field("preferred_currency", 3, default="CHF"),
        _text_field(
            "report_template",
            50,
            default="STANDARD",
            listed=("STANDARD", "DETAILED", "COMPACT"),
        ),
        _ACTIVE_FLAG,
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
    ),
    unique=("client_code",),
)

FUNDS = TableSpec(
    "funds",
    (
        _id("fund_id"),
        _text_field("fund_code", 20, required=True),
        _text_field("fund_name", 200, required=True),
        _text_field("isin", 12),
        _text_field("base_currency", 3, default="USD"),
        _text_field(
            "fund_type", 50, listed=("EQUITY", "BOND", "MIXED", "MONEY_MARKET")
        ),
        _text_field("benchmark_code", 50),
        Field("inception_date", "date"),
        _ACTIVE_FLAG,
        _timestamp_field("created_at"),
    ),
    unique=("fund_code",),
)

SUBSCRIPTIONS = TableSpec(
    "client_fund_subscriptions",
    (
        _id("subscription_id"),
        _id("client_id", parent="fund_clients"),
        _id("fund_id", parent="funds"),
        _timestamp_field("subscribed_at"),
        Field("unsubscribed_at", "timestamp_ntz"),
        _ACTIVE_FLAG,
    ),
    unique=("client_id", "fund_id"),
    sort_by=("client_id", "is_active"),
)

INSTRUMENTS = TableSpec(
    "instruments",
    (
        _id("instrument_id"),
        _text_field("ticker", 20, required=True),
        _text_field("instrument_name", 200, required=True),
        _text_field("asset_class", 50, listed=("EQUITY", "BOND", "CASH", "ETF")),
        _text_field("currency", 3, default="USD"),
        _text_field("exchange", 50),
        _text_field("isin", 12),
        _ACTIVE_FLAG,
    ),
    unique=("ticker",),
)

POSITIONS = TableSpec(
    "positions",
    (
        _id("position_id"),
        _id("fund_id", parent="funds"),
        _id("instrument_id", parent="instruments"),
        Field("position_date", "date", required=True),
        Field("quantity", "decimal(20,6)", required=True),
    ),
    unique=("fund_id", "instrument_id", "position_date"),
    date_column="position_date",
    amount_column="quantity",
    range_split=True,
    sort_by=("position_date", "fund_id"),
)

PRICES = TableSpec(
    "prices",
    (
        _id("price_id"),
        _id("instrument_id", parent="instruments"),
        Field("price_date", "date", required=True),
        Field("close_price", "decimal(18,6)", required=True),
        _text_field("currency", 3, required=True),
        _text_field("source", 50, default="MARKET_DATA_API"),
    ),
    unique=("instrument_id", "price_date"),
    date_column="price_date",
    amount_column="close_price",
    range_split=True,
    sort_by=("price_date", "instrument_id"),
)

FX_RATES = TableSpec(
    "fx_rates",
    (
        _id("fx_rate_id"),
        Field("rate_date", "date", required=True),
        _text_field("from_currency", 3, required=True),
        _text_field("to_currency", 3, required=True, default="USD"),
        Field("rate", "decimal(18,8)", required=True),
    ),
    unique=("rate_date", "from_currency", "to_currency"),
    date_column="rate_date",
    amount_column="rate",
    sort_by=("rate_date", "from_currency"),
)

BENCHMARK_VALUES = TableSpec(
    "benchmark_values",
    (
        _id("benchmark_id"),
        _text_field("benchmark_code", 50, required=True),
        Field("value_date", "date", required=True),
        Field("index_value", "decimal(18,4)", required=True),
    ),
    unique=("benchmark_code", "value_date"),
    date_column="value_date",
    amount_column="index_value",
)

REPORT_RUNS = TableSpec(
    "report_runs",
    (
        _id("run_id"),
        Field("run_date", "date", required=True),
        _id("client_id", parent="fund_clients"),
        _id("fund_id", parent="funds"),
        _text_field(
            "status", 20, default=PENDING, listed=(PENDING, RUNNING, COMPLETED, FAILED)
        ),
        Field("started_at", "timestamp_ntz"),
        Field("completed_at", "timestamp_ntz"),
        _text_field("file_path", 500),
        _text_field("error_message", 2000),
        _timestamp_field("created_at"),
    ),
    date_column="run_date",
    sort_by=("run_date", "client_id"),
)

SUBSCRIPTION_RULES = TableSpec(
    "subscription_rules",
    (
        _id("rule_id"),
        _text_field("client_code", 20, required=True, parent="fund_clients"),
        _text_field("fund_code", 20, parent="funds"),
    ),
    unique=("client_code", "fund_code"),
)

HOLDINGS = TableSpec(
    "holdings",
    (
        _id("holding_id"),
        _text_field("fund_code", 20, required=True, parent="funds"),
        _text_field("ticker", 20, required=True, parent="instruments"),
        Field("quantity", "decimal(28,8)", required=True),
    ),
    unique=("fund_code", "ticker"),
)

PRICE_FEED = TableSpec(
    "price_feed",
    (
        _id("feed_id"),
        _id("batch_id"),
        Field("published_at", "timestamp_ntz", required=True),
        _text_field("ticker", 20, required=True, parent="instruments"),
        Field("price_date", "string", required=True),
        Field("close_price", "string", required=True),
        _text_field("currency", 3, required=True),
        _text_field("source", 50),
    ),
    unique=("ticker", "price_date"),
)

# In dependency order: parent tables precede the tables that reference them.
STORED = (
    CLIENTS,
    FUNDS,
    SUBSCRIPTIONS,
    INSTRUMENTS,
    POSITIONS,
    PRICES,
    FX_RATES,
    BENCHMARK_VALUES,
    REPORT_RUNS,
)
INBOUND = (SUBSCRIPTION_RULES, HOLDINGS, PRICE_FEED)
SPECS_BY_NAME = {spec.name: spec for spec in STORED + INBOUND}

# Common lookup patterns, as (table, key columns).
ACCESS_PATHS = {
    "positions_by_fund_date": (POSITIONS, ("fund_id", "position_date")),
    "rates_by_date_currency": (FX_RATES, ("rate_date", "from_currency")),
    "runs_by_client_date": (REPORT_RUNS, ("client_id", "run_date")),
    "runs_by_status": (REPORT_RUNS, ("status",)),
    "subscriptions_by_client": (SUBSCRIPTIONS, ("client_id", "is_active")),
}


def split_by_dependency(
    specs: Collection[TableSpec],
) -> tuple[list[TableSpec], list[TableSpec]]:
    """Split ``specs`` into tables without foreign keys and tables with them."""
    child_specs = [spec for spec in specs if any(field.parent for field in spec.fields)]
    return [spec for spec in specs if spec not in child_specs], child_specs
