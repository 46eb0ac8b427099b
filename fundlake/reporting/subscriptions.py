"""Client subscriptions to fund reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
)

from fundlake.functions.text import all_matching_labels
from fundlake.functions.times import month_start
from fundlake.operators.joins import splittable
from fundlake.schema import SUBSCRIPTIONS
from fundlake.session import checkpoint, get_shuffle_partitions
from fundlake.sources.loading import apply_defaults, prepare_inserts, with_actions
from fundlake.sources.tables import DeclaredTable

SUBSCRIPTION_KEY = ["client_id", "fund_id"]


def is_active() -> Column:
    """Check that ``is_active`` is exactly 1; any other value, including null, is inactive."""
    return col("is_active").eqNullSafe(1)


def active_subscriptions(
    subscriptions: DataFrame,
    clients: DataFrame,
    funds: DataFrame,
    client_columns: Sequence[str] = (),
    fund_columns: Sequence[str] = ("fund_code",),
) -> DataFrame:
    """Return active subscriptions enriched with the given client and fund columns.

    Only the subscription's ``is_active`` flag is checked, but the client and fund must exist.
    """
    return (
        subscriptions.where(is_active())
        .join(clients.select("client_id", *client_columns), "client_id")
        .join(funds.select("fund_id", *fund_columns), "fund_id")
        .select(*SUBSCRIPTION_KEY, "subscribed_at", *client_columns, *fund_columns)
        .transform(splittable)
    )


def resolve_requested_pairs(
    rules: DataFrame, clients: DataFrame, funds: DataFrame
) -> DataFrame:
    """Resolve rules to distinct client and fund id pairs; a null fund code matches every fund.

    Wildcard rules use a salted join: funds are hashed into buckets and each client is replicated
    to every bucket. This spreads the work across tasks without collecting or broadcasting
    either table.
    """
    requests = rules.select("client_code", "fund_code").distinct()
    client_requests = requests.join(
        clients.select("client_code", "client_id"), "client_code"
    )
    explicit_pairs = client_requests.join(
        funds.select("fund_code", "fund_id"), "fund_code"
    )

    num_buckets = get_shuffle_partitions(funds)
    wildcard_clients = (
        client_requests.where(isnull("fund_code"))
        .select("client_id")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    salted_funds = funds.select(
        "fund_id", pmod(F.hash("fund_id"), lit(num_buckets)).alias("block")
    )
    return (
        explicit_pairs.select(*SUBSCRIPTION_KEY)
        .union(wildcard_clients.join(salted_funds, "block").select(*SUBSCRIPTION_KEY))
        .distinct()
    )


def merge_requests(
    table: DeclaredTable, requested_pairs: DataFrame, now: datetime
) -> DataFrame:
    """Upsert each requested pair as an active subscription, keeping one row per pair.

    An existing inactive pair is reset to the defaults and keeps its id. Returns the merged table
    with the ``action`` taken on each row. The merge is idempotent.
    """
    existing = table.rows()
    pending_pairs = checkpoint(
        requested_pairs.join(existing, SUBSCRIPTION_KEY, "left")
        .where(~is_active())
        .select("subscription_id", *SUBSCRIPTION_KEY)
    )
    is_new = isnull("subscription_id")
    inserted = prepare_inserts(
        pending_pairs.where(is_new).select(*SUBSCRIPTION_KEY), table, now
    )
    reactivated = apply_defaults(pending_pairs.where(~is_new), SUBSCRIPTIONS, now)
    changes = inserted.withColumn("action", lit("INSERTED")).unionByName(
        reactivated.withColumn("action", lit("REACTIVATED"))
    )
    table.upsert(changes)
    return with_actions(table, changes)


def find_conflicts(
    subscriptions: DataFrame, clients: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return one row per subscription and failed flag or timestamp consistency check."""

    def get_active_ids(df: DataFrame, key: str, flag_column: str) -> DataFrame:
        return df.where(is_active()).select(key, lit(True).alias(flag_column))

    is_deactivated = col("is_active").eqNullSafe(0)
    has_end = isnotnull("unsubscribed_at")
    conflict_conditions = {
        "BAD_FLAG": ~is_active() & ~is_deactivated,
        "ENDED_BUT_ACTIVE": is_active() & has_end,
        "INACTIVE_WITHOUT_END": is_deactivated & ~has_end,
        "ENDS_BEFORE_START": expr("unsubscribed_at < subscribed_at"),
        "CLIENT_NOT_ACTIVE": is_active() & isnull("client_active"),
        "FUND_NOT_ACTIVE": is_active() & isnull("fund_active"),
    }
    return (
        subscriptions.join(
            get_active_ids(clients, "client_id", "client_active"), "client_id", "left"
        )
        .join(get_active_ids(funds, "fund_id", "fund_active"), "fund_id", "left")
        .select(
            "subscription_id",
            explode(all_matching_labels(conflict_conditions)).alias("conflict"),
            *SUBSCRIPTION_KEY,
        )
    )


def compute_monthly_movements(subscriptions: DataFrame) -> DataFrame:
    """Count subscriptions started, ended and ongoing at month end, per fund and month."""
    valid_subscriptions = subscriptions.where(
        "coalesce(unsubscribed_at, subscribed_at) >= subscribed_at"
    )
    events = valid_subscriptions.select(
        "fund_id",
        posexplode(array("subscribed_at", "unsubscribed_at")).alias("is_end", "at"),
    )
    cumulative_window = Window.partitionBy("fund_id").orderBy("month_start")
    return (
        events.where(isnotnull("at"))
        .groupBy("fund_id", month_start("at").alias("month_start"))
        .agg(F.sum(1 - col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
        .withColumn("standing", F.sum(expr("started - ended")).over(cumulative_window))
    )
