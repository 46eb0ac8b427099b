"""Helpers for running NumPy and Arrow code on DataFrame batches with bounded memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType

from fundlake.llm.arrays import slice_by_weight
from fundlake.session import add_package_to_worker_path

# Processing text uses roughly 20 times its size in memory.
MAX_CHUNK_BYTES = 3 << 20

# Spark holds several copies of each batch during transfer to and from Python, mostly off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Fixed overhead added to each text's size, to account for arrays with one row per text.
_BYTES_PER_ROW = 256


def _configure_session(spark: SparkSession) -> None:
    """Make this package importable on workers, and cap the Arrow batch size if it is not set."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory so reused workers don't retain earlier operators' peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def estimate_text_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks small enough to process in memory, without splitting any text."""
    return slice_by_weight(estimate_text_bytes(texts), MAX_CHUNK_BYTES)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
    cheap: bool = False,
) -> Callable[[Column | str], Column]:
    """Wrap a function that takes an array of texts as an Arrow UDF.

    ``func`` is broadcast with its bound model, whose size is fixed by the model's parameters.
    A ``cheap`` UDF can share a Python worker with other UDFs, but Spark may re-evaluate it for
    each use of its result. Other UDFs are marked nondeterministic to prevent such plan rewrites.
    """
    _configure_session(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = list(text_slices(texts)) or [slice(0)]
        results = pa.concat_arrays(
            [broadcast_func.value(texts[chunk]) for chunk in chunks]
        )
        _release_memory()
        return results

    text_udf = arrow_udf(process_texts, return_type)
    return text_udf if cheap else text_udf.asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, releasing memory between batches."""
    _configure_session(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            _release_memory()
            yield result

    return df.mapInArrow(process_batches, schema)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal numeric ``keys``, followed by the row count."""
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches.

    Unlike ``applyInArrow``, this lets a single NumPy call process thousands of small groups.
    """
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_offsets(batch, keys)[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
    yield from pending
