"""Check the declared schema constraints across all applicable tables.

The feed may redeliver messages, so violations are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit, when

from fundlake.functions.text import (
    first_matching_label,
    is_blank,
    is_plain_decimal,
    parse_decimal,
)
from fundlake.functions.times import iso_date
from fundlake.market.feed import fed_days
from fundlake.operators import constraints, union_all
from fundlake.quality.counts import row_counts
from fundlake.schema import (
    SPECS_BY_NAME,
    HOLDINGS,
    INBOUND,
    POSITIONS,
    PRICE_FEED,
    PRICES,
    STORED,
    SUBSCRIPTION_RULES,
    Field,
    TableSpec,
)
from fundlake.session import map_in_parallel
from fundlake.sources.tables import Tables


def missing_values(tables: Tables) -> DataFrame:
    """Find required values that are null or empty.

    The source database already enforces NOT NULL, so in stored tables only string columns are
    checked, as an extract can still contain empty strings.
    """
    violation_dfs = []
    for spec in INBOUND + STORED:
        fields = [
            f
            for f in spec.fields
            if f.required and (spec in INBOUND or f.type == "string")
        ]
        if fields:
            violation_dfs.append(
                constraints.find_missing_values(tables.read(spec), spec, fields)
            )
    return union_all(violation_dfs).distinct()


def overlong_values(tables: Tables) -> DataFrame:
    """Find inbound strings that exceed the byte limit of their target column."""
    violation_dfs = (
        constraints.find_length_violations(tables.read(spec), spec) for spec in INBOUND
    )
    return union_all(violation_dfs).distinct()


def orphans(tables: Tables) -> DataFrame:
    """Find foreign key values with no matching client, fund or instrument."""

    def check_foreign_key(foreign_key: tuple[TableSpec, Field]) -> DataFrame:
        spec, field = foreign_key
        parent_df = tables.read(SPECS_BY_NAME[field.parent])
        return constraints.find_foreign_key_violations(
            tables.read(spec), spec, field, parent_df
        )

    foreign_keys = [
        (spec, field)
        for spec in STORED + INBOUND
        for field in spec.fields
        if field.parent
    ]
    return union_all(
        map_in_parallel(tables.spark, check_foreign_key, foreign_keys)
    ).distinct()


def bad_ids(tables: Tables) -> DataFrame:
    """Find null and duplicate primary keys in all tables, with a row count for each."""

    def check_primary_key(spec: TableSpec) -> DataFrame:
        return constraints.find_primary_key_violations(tables.read(spec), spec)

    return union_all(map_in_parallel(tables.spark, check_primary_key, STORED + INBOUND))


def summarize_primary_key_violations(
    tables: Tables, violations: DataFrame
) -> DataFrame:
    """Aggregate the output of :func:`bad_ids` into one pass/fail summary row per table."""
    row_count = col("row_count")
    is_duplicate = isnotnull("row_key")
    violation_counts = violations.groupBy("table_name").agg(
        F.sum(when(~is_duplicate, row_count)).alias("null_ids"),
        count_if(is_duplicate).alias("repeated_ids"),
        F.sum(when(is_duplicate, row_count - 1)).alias("surplus_rows"),
    )
    return (
        row_counts({spec.name: tables.read(spec) for spec in STORED + INBOUND})
        .withColumnRenamed("entity", "table_name")
        .join(violation_counts, "table_name", "left")
        .fillna(0)
        .withColumn("passed", expr("null_ids = 0 AND repeated_ids = 0"))
    )


def find_unique_key_violations(tables: Tables) -> DataFrame:
    """Find inbound rows whose unique key is duplicated within the batch or is already stored."""
    subscription_rules = tables.subscription_rules
    messages = tables.price_feed.select("feed_id", *PRICE_FEED.unique).distinct()
    existing_subscriptions = tables.client_fund_subscriptions.join(
        tables.fund_clients.select("client_id", "client_code"), "client_id"
    ).join(tables.funds.select("fund_id", "fund_code"), "fund_id")
    existing_price_keys = (
        tables.prices.where(fed_days(tables.price_feed)("price_date"))
        .join(tables.instruments, "instrument_id")
        .select("ticker", iso_date("price_date").alias("price_date"))
    )
    return union_all(
        [
            constraints.find_duplicate_keys(subscription_rules, SUBSCRIPTION_RULES),
            constraints.find_duplicate_keys(tables.holdings, HOLDINGS),
            constraints.find_duplicate_keys(messages, PRICE_FEED),
            constraints.find_existing_keys(
                subscription_rules, SUBSCRIPTION_RULES, existing_subscriptions
            ),
            constraints.find_existing_keys(messages, PRICE_FEED, existing_price_keys),
        ]
    )


def conform_inbound_numbers(holdings: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Cast inbound quantities and close prices to their stored scale and report each outcome."""

    def build_report(
        df: DataFrame, spec: TableSpec, value: Column, outcomes: dict[str, Column]
    ) -> DataFrame:
        return df.select(
            lit(spec.name).alias("table_name"),
            col(spec.id_column).alias("row_key"),
            coalesce(first_matching_label(outcomes), lit("EXACT")).alias("outcome"),
            value.cast("decimal(20,6)").alias("conformed"),
        )

    raw_quantity = col("quantity")
    quantity = raw_quantity.try_cast(POSITIONS.field("quantity").type)
    quantity_outcomes = {
        "MISSING": raw_quantity.isNull(),
        "TOO_LARGE": quantity.isNull(),
        "ROUNDED": quantity != raw_quantity,
    }
    raw_price = col("close_price")
    price = parse_decimal(raw_price, PRICES.field("close_price").type)
    price_outcomes = {
        "MISSING": is_blank(raw_price),
        "NOT_A_NUMBER": ~is_plain_decimal(raw_price),
        "TOO_LARGE": price.isNull(),
        "ROUNDED": raw_price.rlike(r"\.[0-9]{6}0*+[1-9]"),
    }
    messages = price_feed.select("feed_id", "close_price").distinct()
    return build_report(holdings, HOLDINGS, quantity, quantity_outcomes).union(
        build_report(messages, PRICE_FEED, price, price_outcomes)
    )
