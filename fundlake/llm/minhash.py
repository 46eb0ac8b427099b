"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fundlake.llm.arrays import (
    RaggedArray,
    matrix_to_lists,
    splitmix64,
    to_struct_array,
)
from fundlake.llm.words import hash_ngrams, split_on_whitespace

# Each LSH band packs four 16-bit MinHash values into one 64-bit bucket key.
_VALUES_PER_BAND = 4
_BANDS_PER_STEP = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for a Jaccard ``threshold`` over ``words``-word shingles.

    A pair is pruned once its probability of reaching the threshold falls below ``tolerance``. The
    number of bands is chosen so that the LSH false negative rate is also at most ``tolerance``.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold < 1 or not 0 < self.tolerance < 0.5:
            raise ValueError(f"Impossible settings: {self}")

    @cached_property
    def bands(self) -> int:
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**_VALUES_PER_BAND)
        )
        return _BANDS_PER_STEP * math.ceil(min_bands / _BANDS_PER_STEP)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        return hash_ngrams(split_on_whitespace(texts).hashes(), self.words).distinct()

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles = self.shingles(texts)
        return shingles.holding(shingles.values.view(np.int64)).to_lists()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``size``, 128-bit ``digest`` and banded ``signature`` of each shingle set."""
        shingles = self.shingles(texts)
        hashes32 = (shingles.values >> 32).astype(np.uint32)
        permuted = shingles.holding(np.empty_like(hashes32))
        multipliers = splitmix64(
            np.arange(self.bands * _VALUES_PER_BAND, dtype=np.uint64)
        ).astype(np.uint32)
        minhashes = np.empty((len(shingles), len(multipliers)), np.uint16)
        for i, multiplier in enumerate(multipliers | 1):
            np.multiply(hashes32, multiplier, out=permuted.values)
            minhashes[:, i] = permuted.reduce(np.minimum)
        digests = np.column_stack(
            [shingles.reduce(), shingles.holding(splitmix64(shingles.values)).reduce()]
        )
        return to_struct_array(
            size=shingles.sizes,
            digest=RaggedArray(
                digests.ravel(), 2 * np.arange(len(shingles) + 1)
            ).to_bytes(),
            signature=matrix_to_lists(minhashes.view(np.int64)),
        )

    def posterior(self, num_hashes: int) -> np.ndarray:
        """Return the probability that a pair is similar given 0, 1, ... matches in ``num_hashes``.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold equals the Binomial(n + 1, threshold) CDF at m.
        """
        matches = np.arange(1, num_hashes + 1)
        odds = self.threshold / (1 - self.threshold)
        log_pmf_ratios = np.log((num_hashes + 2 - matches) / matches * odds)
        log_pmf_zero = (num_hashes + 1) * math.log1p(-self.threshold)
        return np.cumsum(np.exp(np.cumsum([log_pmf_zero, *log_pmf_ratios])))

    @cached_property
    def _fewest_matches(self) -> list[int]:
        step = _BANDS_PER_STEP * _VALUES_PER_BAND
        return [
            int(np.searchsorted(self.posterior(num_hashes), self.tolerance))
            for num_hashes in range(step, self.bands * _VALUES_PER_BAND + 1, step)
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures 16 hashes at a time and return the pairs that may still be similar."""
        chunks = signatures.view(np.uint16).reshape(
            len(signatures), len(self._fewest_matches), -1
        )
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self._fewest_matches):
            matches += np.count_nonzero(
                chunks[left, step] == chunks[right, step], axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
