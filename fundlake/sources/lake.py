"""Restart-safe writes to plain Parquet: write to a new directory, then commit it.

Spark's save modes are unsafe for jobs that may be interrupted: ``overwrite`` deletes the old
files before the new ones exist, and a retried ``append`` duplicates rows. Instead, each write
goes to its own directory and becomes visible only once a small version manifest lists it::

    prices/load=3-5f0c.../range_name=p2025/price_date=2025-12-31/part-*.parquet
    prices/_versions/000000003.json

Files are never deleted. Unreferenced directories are reported by
:meth:`LakeTable.superseded_folders` and left to the storage retention policy.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fundlake.sources.files import Folder

CommitMarkers = dict[str, int]

_VERSIONS_DIR = "_versions"
_LOAD = "load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableVersion:
    """A committed table snapshot. A dropped or unwritten table has an empty layout."""

    number: int = 0
    layout: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: CommitMarkers = field(default_factory=dict)

    def reached(self, marks: CommitMarkers) -> bool:
        return all(
            name in self.marks and self.marks[name] >= value
            for name, value in marks.items()
        )

    def folders_of(self, partitions: Iterable[object] | None) -> list[str]:
        if partitions is None or not self.layout:
            return self.folders
        column = self.layout["partition_by"]
        partition_names = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        if partition_names and not column:
            raise ValueError("The table was written without partitions")
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


def _get_version_path(version_number: int) -> str:
    return f"{_VERSIONS_DIR}/{version_number:09}.json"


class LakeTable:
    """A versioned Parquet table, optionally partitioned by one date, numeric or string column.

    A write may include commit markers (``marks``): named, increasing values such as the last
    batch id or the highest row id. They are committed atomically with the data, and a write
    whose markers have already been reached is skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._levels = [partition_by] if partition_by else []
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        return bool(self._current().layout)

    def was_begun(self) -> bool:
        """Return True if the directory holds a lake table, even a dropped or uncommitted one."""
        return self._folder.has(_VERSIONS_DIR) or self._folder.has_any(f"{_LOAD}=*")

    def marks(self) -> CommitMarkers:
        return self._current().marks

    def reached(self, marks: CommitMarkers) -> bool:
        return self._current().reached(marks)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the committed rows, pruning to ``partitions`` before any files are listed."""
        version = self._current()
        if not version.layout:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.layout["schema"])
        folders = version.folders_of(partitions)
        return (
            self.spark.read.schema(
                StructType([*schema.fields, StructField(_LOAD, StringType())])
            )
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{folder}" for folder in folders))
            .select(*schema.names)
        )

    def read_or(
        self, template_df: DataFrame, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the template's schema."""
        return self.read(partitions) if self.exists() else template_df.limit(0)

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append rows without modifying existing files."""
        self.replace(df, partitions=[], marks=marks)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``df`` may be derived from this table, and may also append rows to other partitions.
        """
        version = self._current()
        if marks and version.reached(marks):
            return
        replaced_folders = set(version.folders_of(partitions))
        retained_folders = [
            folder for folder in version.folders if folder not in replaced_folders
        ]
        df = self._arrange(df)
        layout = self._layout_of(df)
        if retained_folders and layout != version.layout:
            raise ValueError(
                f"The rows or their split don't fit the table at {self.path}"
            )
        next_version = version.number + 1
        load_dir = f"{_LOAD}={next_version}-{uuid.uuid4().hex}"
        merged_marks = (
            version.marks
            | self._write(df, load_dir, adding=bool(retained_folders))
            | (marks or {})
        )
        self._publish(
            _TableVersion(
                next_version,
                layout,
                retained_folders + self._partitions_in(load_dir),
                merged_marks,
            )
        )

    def compact(self) -> None:
        """Compact small files from repeated appends into one load, preserving commit markers."""
        df = self.read()
        if self._layout_of(df) != self._current().layout:
            raise ValueError(
                f"Open {self.path} with the split that it was written with"
            )
        partition_columns = [self.partition_by] if self.partition_by else []
        self.replace(df.hint("rebalance", *partition_columns))

    def drop(self) -> None:
        """Logically delete the table's rows and commit markers, if the table exists."""
        version = self._current()
        if version.layout:
            self._publish(_TableVersion(version.number + 1))

    def superseded_folders(self) -> list[str]:
        """Return the paths of load directories that were replaced or never committed."""
        active_dirs = {folder.partition("/")[0] for folder in self._current().folders}
        load_dirs = (
            name for name in self._folder.names() if name.startswith(f"{_LOAD}=")
        )
        return [f"{self.path}/{name}" for name in load_dirs if name not in active_dirs]

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Override to control the physical layout."""
        return df

    def _layout_of(self, df: DataFrame) -> dict:
        """Return the schema and partitioning that all committed files must share."""
        schema = StructType(
            [StructField(f.name, f.dataType) for f in df.schema]
        ).toNullable()
        return {"schema": schema.jsonValue(), "partition_by": self.partition_by}

    def _write(self, df: DataFrame, load_dir: str, adding: bool) -> CommitMarkers:
        """Write a load and return its commit markers. ``adding`` means existing data is kept."""
        df.write.parquet(f"{self.path}/{load_dir}", partitionBy=self._levels)
        return {}

    def _partitions_in(self, load_dir: str) -> list[str]:
        folders = [load_dir]
        for _ in self._levels:
            entries = (
                (parent, name)
                for parent in folders
                for name in self._folder.names(parent)
            )
            folders = [f"{parent}/{name}" for parent, name in entries if "=" in name]
        return folders

    def _current(self) -> _TableVersion:
        """Find the latest version by binary search, relying on contiguous version numbers."""

        def is_missing(version_number: int) -> bool:
            return not self._folder.has(_get_version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not latest_version:
            return _TableVersion()
        return _TableVersion(
            **json.loads(self._folder.read_text(_get_version_path(latest_version)))
        )

    def _publish(self, version: _TableVersion) -> None:
        self._folder.create_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )
