"""Spark session setup, the shared checkpoint directory, and lineage truncation."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from itertools import count
from operator import call
from pathlib import Path
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROWS_PER_TASK = (25_000, 4_000_000)

# Paths that `run_checkpointed_stages` deletes once the current stage's result is written.
_STALE_PATHS: ContextVar[list[str]] = ContextVar("outdated")

# None of these settings affects results, so jobs also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fundlake")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to local workers' PYTHONPATH so it imports from any working directory.

    On a cluster the package is installed on the executors, or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parent.parent)
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_memory_per_task(spark: SparkSession) -> int:
    """Return the heap memory available to each concurrent task, in bytes."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return spark._jvm.Runtime.getRuntime().maxMemory() // sc.defaultParallelism
    # If spark.executor.cores is unset, assume a large machine.
    cores = int(spark.conf.get("spark.executor.cores", "16"))
    return (sc._jsc.sc().executorMemory() << 20) // cores


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a task count for ``rows`` rows, balancing parallelism against task size."""
    min_rows, max_rows = _ROWS_PER_TASK
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, rows // min_rows),
        rows // max_rows,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fundlake-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the checkpoint directory and read them back.

    Slower than :func:`checkpoint`, but gives the optimiser accurate size statistics. A checkpoint
    keeps the original plan's size estimate, which grows without bound in iterative self-joins.
    The files are deleted when the application exits.
    """
    return _checkpoint_to_parquet(rows, new_folder(rows.sparkSession, "stage"))


def iterate(
    rows: DataFrame, step: Callable[[DataFrame, int], DataFrame | None]
) -> DataFrame:
    """Apply ``step`` to the current rows and zero-based iteration number until it returns None.

    Each iteration is checkpointed to a new directory, which is deleted once the next is written.
    """
    spark = rows.sparkSession
    current_path = new_folder(spark, "pass")
    rows = _checkpoint_to_parquet(rows, current_path)
    for iteration in count():
        if (next_rows := step(rows, iteration)) is None:
            return rows
        stale_path = current_path
        current_path = new_folder(spark, "pass")
        rows = _checkpoint_to_parquet(next_rows, current_path)
        _delete_folder(spark, stale_path)


def run_checkpointed_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in sequence, checkpointing each result to Parquet.

    Once a result is written, the previous result and the stage's intermediate :func:`written`
    outputs are deleted, so storage use doesn't grow with the number of stages.
    """
    spark, stale_paths = rows.sparkSession, []
    for stage in stages:
        token = _STALE_PATHS.set(stale_paths)
        try:
            result = stage(rows)
        finally:
            _STALE_PATHS.reset(token)
        result_path = new_folder(spark, "stage")
        rows = _checkpoint_to_parquet(result, result_path)
        for path in stale_paths:
            _delete_folder(spark, path)
        stale_paths = [result_path]
    return rows


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # The write fails if the path exists, so only directories created here are ever deleted.
    rows.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _STALE_PATHS.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps of a job concurrently and return their results in order."""
    return map_in_parallel(spark, call, steps)
