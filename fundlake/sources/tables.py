"""Read (:class:`Tables`) and write (:class:`Store`) the declared tables in a directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundlake.operators.joins import broadcast_ids_if_small
from fundlake.operators.pruning import build_exact_day_filter
from fundlake.schema import SPECS_BY_NAME, TableSpec, split_by_dependency
from fundlake.session import map_in_parallel, new_folder
from fundlake.sources.files import Folder
from fundlake.sources.lake import LakeTable, CommitMarkers
from fundlake.sources.ranges import DECLARED_RANGES, RANGE_COLUMN, DateRanges

MAX_ID_MARKER = "highest_id"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns of ``spec`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in spec.fields)
    )


class DeclaredTable(LakeTable):
    """A lake table written with the schema and layout of its :class:`TableSpec`.

    A range-partitioned table has daily partitions nested under its range directories, so date
    filters prune partitions and an update rewrites only the affected days. The table keeps the
    ranges it was written with; new ranges take effect only on a full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        ranges: DateRanges | None = None,
    ):
        super().__init__(spark, path, spec.date_column if spec.range_split else None)
        if spec.range_split:
            self._levels.insert(0, RANGE_COLUMN)
        self.spec = spec
        self.ranges = ranges or self._stored_ranges()
        self._opening: DataFrame | None = None

    def start_from(self, df: DataFrame) -> DeclaredTable:
        """Initialize the table with ``df`` unless it already exists."""
        if not self.exists():
            self.replace(df)
        return self

    def opening_with(self, df: DataFrame) -> DeclaredTable:
        """Lazily initialize a missing table, serving reads from ``df`` until the first write.

        That write stores the initial rows together with its changes. Unlike :meth:`start_from`,
        this avoids writing a copy that a merge would immediately rewrite.
        """
        self._opening = None if self.exists() else self._with_range(df)
        return self

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        if self._opening is None:
            return super().read(partitions)
        return self._opening.where(self._is_in(partitions))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        if self._opening is not None:
            unchanged = self._opening.where(~self._is_in(partitions).eqNullSafe(True))
            df = unchanged.union(self._with_range(df))
        super().replace(df, partitions, marks)
        self._opening = None

    def rows(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the declared columns, or return an empty DataFrame if the table is uninitialized."""
        if self._is_readable():
            return self.read(days).select(*self.spec.columns)
        null_columns = (
            f"CAST(NULL AS {f.type}) AS `{f.name}`" for f in self.spec.fields
        )
        return self.spark.range(0).selectExpr(*null_columns).limit(0)

    def days(self, first: date = date.min, last: date = date.max) -> list[date] | None:
        """List the partition dates from ``first`` to ``last`` inclusive.

        Return ``None`` if the table is unpartitioned or does not exist.
        """
        if not (self.partition_by and self.exists()):
            return None
        values = {folder.rpartition("=")[2] for folder in self._current().folders}
        return sorted(
            date.fromisoformat(day) for day in values if str(first) <= day <= str(last)
        )

    def between(self, first: date, last: date) -> DataFrame:
        """Read rows dated ``first`` to ``last`` without listing files in other partitions."""
        in_range = col(self.spec.date_column).between(first, last)
        return self.read(self.days(first, last)).where(in_range)

    def upsert(self, changes: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Upsert rows by ID, rewriting only the partitions that contain updated rows.

        An update must not change a row's date.
        """
        spec, key = self.spec, self.spec.id_column
        exists = self.exists()
        updates = changes.where(col(key) <= self.highest_id()) if exists else changes
        counts = dict(updates.groupBy(self.partition_by or lit("")).count().collect())
        partitions = (
            list(counts) if exists and (self.partition_by or not counts) else None
        )
        updated_ids = broadcast_ids_if_small(updates.select(key), sum(counts.values()))
        unchanged = self.rows(partitions).join(updated_ids, key, "anti")
        self.replace(
            unchanged.unionByName(changes.select(*spec.columns)), partitions, marks
        )

    def highest_id(self) -> int:
        """Return the ID high-water mark, floored at zero. New IDs start after it."""
        if (max_id := self.marks().get(MAX_ID_MARKER)) is None and self._is_readable():
            (max_id,) = self.read().agg(F.max(self.spec.id_column)).first()
        return max(max_id or 0, 0)

    def _write(self, df: DataFrame, load: str, adding: bool) -> CommitMarkers:
        metrics = Observation()
        super()._write(
            df.observe(metrics, F.max(self.spec.id_column).alias("id")), load, adding
        )
        return {
            MAX_ID_MARKER: max(
                metrics.get["id"] or 0, self.highest_id() if adding else 0
            )
        }

    def _is_in(self, days: Iterable[date] | None) -> Column:
        """Build a predicate matching rows on ``days``; ``None`` matches all rows."""
        return (
            lit(True)
            if days is None
            else build_exact_day_filter(days)(self.spec.date_column)
        )

    def _is_readable(self) -> bool:
        return self._opening is not None or self.exists()

    def _stored_ranges(self) -> DateRanges:
        ranges_json = self.spec.range_split and self._current().layout.get("ranges")
        return DateRanges.from_json(ranges_json) if ranges_json else DECLARED_RANGES

    def _layout_of(self, df: DataFrame) -> dict:
        range_layout = (
            {"ranges": self.ranges.to_json()} if self.spec.range_split else {}
        )
        return super()._layout_of(df) | range_layout

    def _with_range(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.spec)
        if not self.spec.range_split:
            return df
        return df.withColumn(RANGE_COLUMN, self.ranges.name_of(self.spec.date_column))

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = self._with_range(df)
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        sort_columns = dict.fromkeys([*self._levels, *self.spec.sort_by])
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df


class Tables:
    """Reads tables with their declared schemas, via ``tables.positions`` or ``tables.read(spec)``.

    Each table is either an extract, ``<root>/<name>.parquet``, or a job's output directory,
    ``<root>/<name>``, so any batch job can run on the output of another. ``names`` maps declared
    table names to their names in storage where the two differ.
    """

    fund_clients: DataFrame
    funds: DataFrame
    client_fund_subscriptions: DataFrame
    instruments: DataFrame
    positions: DataFrame
    prices: DataFrame
    fx_rates: DataFrame
    benchmark_values: DataFrame
    report_runs: DataFrame
    subscription_rules: DataFrame
    holdings: DataFrame
    price_feed: DataFrame

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.names = names or {}
        self.root = str(root).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        name = self.names.get(spec.name, spec.name)
        folder = Folder(self.spark, self.root)
        path = f"{self.root}/{name}"
        if not folder.has(name):
            return self.spark.read.schema(spec.ddl).parquet(f"{path}.parquet")
        if LakeTable(self.spark, path).was_begun():
            return LakeTable(self.spark, path).read().select(*spec.columns)
        return self.spark.read.schema(spec.ddl).parquet(path).select(*spec.columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS_BY_NAME:
            raise AttributeError(f"No table is declared under the name {name!r}")
        return self.read(SPECS_BY_NAME[name])


class Store(Tables):
    """A directory of lake tables. ``root`` defaults to a new directory in shared storage."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        ranges: DateRanges | None = None,
    ):
        super().__init__(spark, root or new_folder(spark, "store"))
        self.ranges = ranges

    def table(self, spec: TableSpec, name: str | None = None) -> DeclaredTable:
        """Return the declared table stored under ``name``, which defaults to ``spec.name``."""
        return DeclaredTable(
            self.spark, f"{self.root}/{name or spec.name}", spec, self.ranges
        )

    def output(self, name: str, partition_by: str | None = None) -> LakeTable:
        """Return an output table whose schema comes from the data written to it."""
        return LakeTable(self.spark, f"{self.root}/{name}", partition_by)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).rows()

    def replace_tables(self, dfs: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite declared tables in parallel, writing parent tables before their children."""
        for specs in split_by_dependency(dfs):
            map_in_parallel(
                self.spark, lambda spec: self.table(spec).replace(dfs[spec]), specs
            )
