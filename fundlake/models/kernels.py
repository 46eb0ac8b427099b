"""Matrix products on batches of profiles, computed inside Spark tasks.

This module is shipped to executors with the job, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of similarity scores held in memory at once.
_PRODUCTS_AT_ONCE = 4_000_000


def to_profile_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the ``profile`` column, which must not be empty, into one matrix row per instrument."""
    return np.stack(rows["profile"].to_numpy(zero_copy_only=False))


def pulled(
    directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the partial Gram product ``X.T @ X @ directions`` for a partition's profiles ``X``.

    The product has the same shape as ``directions`` (days by directions) and is emitted as one row
    per matrix entry.
    """
    product = sum(
        (block := to_profile_matrix(batch)).T @ (block @ directions)
        for batch in filter(len, batches)
    )
    if isinstance(product, np.ndarray):
        yield pa.record_batch({"cell": np.arange(product.size), "sum": product.ravel()})


def top_k_similar(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and similarities of each query's ``k`` most similar targets."""
    k = min(k, len(targets))
    indices, similarities = [], []
    batch_size = max(1, _PRODUCTS_AT_ONCE // len(targets))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ targets.T
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        order = np.lexsort((top_indices, -scores), axis=1)
        indices.append(np.take_along_axis(top_indices, order, axis=1))
        similarities.append(np.take_along_axis(scores, order, axis=1))
    return np.concatenate(indices), np.concatenate(similarities)


def top_k_matches(
    queries: pa.Table | pa.RecordBatch,
    target_ids: np.ndarray,
    targets: np.ndarray,
    k: int,
) -> dict[str, pa.Array]:
    """Return each query's top ``k`` targets, best first, as ``matches`` and ``similarities``."""
    indices, similarities = top_k_similar(to_profile_matrix(queries), targets, k)
    offsets = np.arange(0, indices.size + 1, indices.shape[1], dtype=np.int32)
    return {
        "matches": pa.ListArray.from_arrays(offsets, target_ids[indices].ravel()),
        "similarities": pa.ListArray.from_arrays(offsets, similarities.ravel()),
    }
