"""Checks for master data that satisfies the schema but causes incorrect reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fundlake.functions.money import USD
from fundlake.functions.times import zone_names
from fundlake.operators import union_all
from fundlake.operators.constraints import violations
from fundlake.operators.joins import splittable
from fundlake.schema import CLIENTS, FUNDS, INSTRUMENTS, TableSpec
from fundlake.sources.tables import Tables

_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def find_master_data_issues(tables: Tables) -> DataFrame:
    """Return violations with their ``found_value``, leaving missing values to the null check."""

    def read_values(spec: TableSpec, column: str) -> DataFrame:
        df = tables.read(spec).select(spec.id_column, col(column).alias("found_value"))
        return df.where("found_value <> ''")

    def find_unmatched(df: DataFrame, reference_df: DataFrame) -> DataFrame:
        return df.join(
            splittable(reference_df.toDF("found_value").distinct()),
            "found_value",
            "anti",
        )

    def find_duplicates(df: DataFrame) -> DataFrame:
        duplicate_values = df.groupBy("found_value").count().where("count > 1")
        return df.join(splittable(duplicate_values), "found_value", "semi")

    def find_missing_usd_rates(df: DataFrame) -> DataFrame:
        usd_rates = tables.fx_rates.where(
            (col("to_currency") == USD) & (col("rate") > 0)
        )
        return find_unmatched(df.where(value != USD), usd_rates.select("from_currency"))

    value = col("found_value")
    is_unknown_timezone = expr(f"found_value NOT IN {tuple(zone_names())}")
    benchmarks = tables.benchmark_values.select("benchmark_code")
    checks = [
        (
            CLIENTS,
            "MALFORMED_EMAIL",
            read_values(CLIENTS, "email").where(~value.rlike(_EMAIL_PATTERN)),
        ),
        (CLIENTS, "SHARED_EMAIL", find_duplicates(read_values(CLIENTS, "email"))),
        (
            CLIENTS,
            "UNKNOWN_TIMEZONE",
            read_values(CLIENTS, "timezone").where(is_unknown_timezone),
        ),
        (
            CLIENTS,
            "NO_USD_RATE",
            find_missing_usd_rates(read_values(CLIENTS, "preferred_currency")),
        ),
        (
            FUNDS,
            "NO_USD_RATE",
            find_missing_usd_rates(read_values(FUNDS, "base_currency")),
        ),
        (
            FUNDS,
            "UNKNOWN_BENCHMARK",
            find_unmatched(read_values(FUNDS, "benchmark_code"), benchmarks),
        ),
        (FUNDS, "SHARED_ISIN", find_duplicates(read_values(FUNDS, "isin"))),
        (INSTRUMENTS, "SHARED_ISIN", find_duplicates(read_values(INSTRUMENTS, "isin"))),
    ]
    return union_all(
        violations(df, spec, rule, "found_value") for spec, rule, df in checks
    )
