"""Publish the tables and the valuation view for other sessions and tools, without a metastore.

A published folder contains one subfolder of plain Parquet per table, plus ``_catalog/views.sql``.
That script defines each table and ``v_daily_nav`` as a view, and runs in any Spark session, even
without this library::

    spark-sql -d catalog_root=<folder> -i <folder>/_catalog/views.sql

The views store neither rows nor file listings, so they reflect republished data immediately.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundlake.operators import union_all
from fundlake.operators.joins import keyed_lookup
from fundlake.schema import ACCESS_PATHS, SPECS_BY_NAME, STORED, TableSpec
from fundlake.session import map_in_parallel
from fundlake.sources.files import Folder
from fundlake.sources.plain import DAY_COLUMN, replace_table
from fundlake.sources.tables import Tables
from fundlake.valuation.lines import NAV_VIEW

PUBLISHED_NAMES = {"fund_clients": "clients"}

_CATALOG = "_catalog"
_SCRIPT = "views.sql"
_ROOT = "${catalog_root}"
_VIEW_COLUMNS = ("position_date", "nav_usd")

# Scale the FX rate so that Spark rounds only once, to the cent, as in `line_value`.
_VALUATION_SQL = """SELECT f.fund_code, f.fund_name, p.position_date, i.ticker, i.instrument_name,
    i.asset_class, p.quantity, c.close_price, c.currency AS price_currency,
    CAST(coalesce(r.rate, 1) AS DECIMAL(18,8)) AS fx_to_usd,
    CAST(CAST(p.quantity * (c.close_price * CAST(fx_to_usd * 0.0001 AS DECIMAL(18,12)))
        AS DECIMAL(20,6)) * 10000 AS DECIMAL(20,2)) AS nav_usd
FROM `{prices}` c
LEFT JOIN `{fx_rates}` r
    ON r.from_currency = c.currency AND r.to_currency = 'USD' AND r.rate_date = c.price_date
JOIN `{instruments}` i ON i.instrument_id = c.instrument_id
JOIN `{positions}` p ON p.instrument_id = c.instrument_id AND p.position_date = c.price_date
JOIN `{funds}` f ON f.fund_id = p.fund_id"""


def _build_select_sql(spec: TableSpec, published_name: str) -> str:
    """Build a SELECT of the declared columns, using the partition date to allow partition pruning."""
    columns = ", ".join(
        (
            f"{DAY_COLUMN} AS {column}"
            if spec.range_split and column == spec.date_column
            else column
        )
        for column in spec.columns
    )
    return f"SELECT {columns}\nFROM parquet.`{_ROOT}/{published_name}`"


def publish(
    source: Tables, root: str, published_names: Mapping[str, str] = PUBLISHED_NAMES
) -> None:
    """Overwrite the nine tables and their view definitions, renamed per ``published_names``."""
    published_names = {
        spec.name: published_names.get(spec.name, spec.name) for spec in STORED
    } | {NAV_VIEW: NAV_VIEW}
    valid_names = {
        name.lower()
        for name in published_names.values()
        if name.isidentifier() and name[0] != "_"
    }
    if len(valid_names) < len(published_names):
        raise ValueError("Published names must be different, plain identifiers")

    def write_table(spec: TableSpec) -> None:
        replace_table(
            source.read(spec),
            root,
            replace(spec, name=published_names[spec.name]),
            by_day=True,
        )

    map_in_parallel(source.spark, write_table, STORED)
    views = {
        spec.name: _build_select_sql(spec, published_names[spec.name])
        for spec in STORED
    }
    views[NAV_VIEW] = _VALUATION_SQL.format(**published_names)
    script = "".join(
        f"-- {declared_name}\nCREATE OR REPLACE TEMPORARY VIEW `{published_names[declared_name]}` AS\n{select_sql};\n\n"
        for declared_name, select_sql in views.items()
    )
    folder = Folder(source.spark, root)
    with folder.replacing(_CATALOG) as staging_dir:
        folder.create_text(f"{staging_dir}/{_SCRIPT}", script)


class Catalog:
    """Register a published folder's tables and view in ``spark`` so they can be queried by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.names = {}
        script = Folder(spark, root).read_text(f"{_CATALOG}/{_SCRIPT}")
        for statement in script.split(";\n\n")[:-1]:
            spark.sql(statement.replace(_ROOT, root.replace("`", "``")))
            self.names[statement.split()[1]] = statement.split("`")[1]

    def lookup(self, access_path: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the key columns of a declared access path."""
        spec, key_columns = ACCESS_PATHS[access_path]
        return keyed_lookup(
            self.spark.table(self.names[spec.name]), keys_df.select(*key_columns)
        )

    def daily_totals(self) -> DataFrame:
        """Return the row count and total amount by date for each table and the valuation view."""

        def compute_totals(declared_name: str, published_name: str) -> DataFrame:
            spec = SPECS_BY_NAME.get(declared_name)
            date_column, amount_column = (
                (spec.date_column, spec.amount_column) if spec else _VIEW_COLUMNS
            )
            return self.spark.sql(
                f"SELECT CAST({date_column or 'NULL'} AS DATE) AS business_date, count(*) AS row_count, "
                f"CAST(sum({amount_column or 'NULL'}) AS DECIMAL(38,8)) AS amount_sum "
                f"FROM `{published_name}` GROUP BY 1"
            ).select(lit(published_name).alias("entity"), "*")

        return union_all(compute_totals(*name_pair) for name_pair in self.names.items())
