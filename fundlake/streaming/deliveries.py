"""File stream sources and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlake.schema import TableSpec
from fundlake.sources.files import Folder
from fundlake.sources.lake import CommitMarkers
from fundlake.sources.tables import Store

MAX_FILES_PER_TRIGGER = 1000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, with an explicit schema."""
    # With the default maxFileAge, Spark would skip late files over a week older than the newest.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="99999d"
    )
    return reader.schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read the extract ``<data_dir>/<name>.parquet`` as a stream.

    Tables written by a job are rejected: their files get rewritten, and a stream would treat the
    rewritten rows as new data.
    """
    if Folder(spark, data_dir).has(spec.name):
        raise ValueError(
            f"{data_dir}/{spec.name} is a stored table, which can't be read as a stream. "
            f"Deliver new rows as files in a folder named {spec.name}.parquet."
        )
    # A plain path must be a directory; a glob can also match a single file.
    return read_file_stream(
        spark, f"{data_dir}/{{{spec.name}.parquet}}", spec.ddl, files_per_trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, CommitMarkers], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its commit markers.

    On restart, Spark replays an interrupted micro-batch with the same batch ID, and the markers
    turn already committed writes into no-ops. ``every`` is the trigger interval, such as
    "5 minutes"; by default the query processes the available files and stops. ``job`` must be
    the name of the job's main output table.
    """
    progress = f"_streams/{job}"
    if store.output(job).exists() and not Folder(store.spark, store.root).has(progress):
        raise RuntimeError(
            f"{job} exists, but the record of its deliveries in {progress} is gone"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, {job: batch_id})
        )
        .option("checkpointLocation", f"{store.root}/{progress}")
        .trigger(**trigger)
        .start()
    )
