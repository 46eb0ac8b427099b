"""Common market factors: the top singular vectors of the return profile matrix."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from fundlake.models import kernels
from fundlake.models.profiles import Profiles, dot

cloudpickle.register_pickle_by_value(kernels)

_DIRECTIONS_PER_PASS = 24
_MOST_DIRECTIONS = 240
_TOLERANCE = 1e-12


def _multiply_by_gram_matrix(profiles: Profiles, vectors: np.ndarray) -> np.ndarray:
    """Multiply ``vectors`` by the Gram matrix of the profiles without materialising it."""
    entries = (
        profiles.rows.select("profile")
        .mapInArrow(partial(kernels.pulled, vectors), "cell bigint, sum double")
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    product = np.zeros(vectors.shape)
    product.flat[entries["cell"].to_numpy()] = entries["sum"].to_numpy()
    return product


def _compute_top_eigenvectors(profiles: Profiles, k: int) -> np.ndarray:
    """Return the top ``k`` eigenvectors, one per row, using block Lanczos iteration with restarts.

    Each iteration computes the Ritz vectors of a small basis and extends the basis with their
    residuals, until the residuals are within tolerance.
    """
    num_days = len(profiles.days)
    block_size = max(k, _DIRECTIONS_PER_PASS)
    basis = gram_products = top_vectors = np.zeros((num_days, 0))
    residuals = np.random.default_rng(0).normal(size=(num_days, block_size))
    while (basis_size := basis.shape[1]) < num_days:
        new_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis_size:]
        basis = np.hstack([basis, new_block])
        gram_products = np.hstack(
            [gram_products, _multiply_by_gram_matrix(profiles, new_block)]
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_products)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, : max(block_size, _MOST_DIRECTIONS)]
        basis = basis @ rotation
        gram_products = gram_products @ rotation
        top_vectors = basis[:, :k]
        residuals = (
            gram_products[:, :block_size]
            - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if np.abs(residuals[:, :k]).max() <= _TOLERANCE * eigenvalues[0]:
            break
    return top_vectors.T


def learn_factors(profiles: Profiles, num_factors: int) -> DataFrame:
    """Return the top ``num_factors`` factors as ``(factor, price_date, loading)``, numbered from 1.

    Spark scans the profiles a few times, and each scan collects only a few values per day.
    """
    num_days = len(profiles.days)
    eigenvectors = _compute_top_eigenvectors(profiles, num_factors)
    for vector in eigenvectors:
        # An eigenvector's sign is arbitrary, so make its largest-magnitude loading positive.
        vector *= np.sign(vector[np.argmax(np.abs(vector))])
    loadings = {
        "factor": np.repeat(
            np.arange(1, len(eigenvectors) + 1, dtype=np.int32), num_days
        ),
        "price_date": pa.array(profiles.days * len(eigenvectors), pa.date32()),
        "loading": eigenvectors.ravel(),
    }
    return profiles.rows.sparkSession.createDataFrame(pa.table(loadings))


def explained_variance_ratios(profiles: Profiles, factors: DataFrame) -> DataFrame:
    """Return the fraction of each profile's squared norm, from 0 to 1, explained by the factors."""
    sorted_loadings = sort_array(collect_list(struct("price_date", "loading")))[
        "loading"
    ]
    factor_vectors = factors.groupBy("factor").agg(sorted_loadings.alias("direction"))
    sorted_vectors = sort_array(collect_list(struct("factor", "direction")))[
        "direction"
    ]
    return (
        profiles.rows.withColumn(
            "directions", factor_vectors.agg(sorted_vectors).scalar()
        )
        .withColumn(
            "along", transform("directions", lambda vector: dot(vector, "profile"))
        )
        .select(
            "instrument_id",
            "return_count",
            least(dot("along", "along"), lit(1.0)).alias("explained_share"),
        )
    )
