"""Learned binary codes for vectors, and an index for exact Hamming radius search.

Codes are learned with iterative quantization (ITQ; Gong and Lazebnik, 2011). The index follows
Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fundlake.llm.arrays import RaggedArray, sizes_to_offsets

_SUBSTRING_BITS = (4, 16)


@dataclass(frozen=True)
class Rotation:
    """ITQ encoder that subtracts ``centre``, projects onto ``axes`` and binarizes by sign."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_bits: int, n_iter: int = 25) -> Rotation:
        """Fit a rotation that aligns a sample's PCA projection with an ``n_bits`` hypercube."""
        if n_bits < 1 or n_bits % 64:
            raise ValueError("Codes have a multiple of 64 bits.")
        centre = np.median(vectors, axis=0)
        centred = vectors - centre
        norms = np.hypot.reduce(centred, axis=1, initial=0, keepdims=True)
        normalized = centred / np.where(norms > 0, norms, 1)
        components = np.linalg.eigh(normalized.T @ normalized).eigenvectors[:, -n_bits:]
        projected = normalized @ components
        cross_cov = np.random.default_rng(0).normal(size=(projected.shape[1], n_bits))
        for _ in range(n_iter):
            u, _, vt = np.linalg.svd(cross_cov, full_matrices=False)
            rotation = u @ vt
            cross_cov = projected.T @ np.sign(projected @ rotation) + rotation
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        return self.axes.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1).view(
            np.int64
        )


def hamming_distance(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.bitwise_count((codes ^ query).view(np.uint64)).sum(axis=1, dtype=np.int64)


class MultiIndex:
    """Index with one hash table per code substring, each with roughly one bucket per code.

    If m substrings differ by at most r bits in total, then by the pigeonhole principle some
    substring i (zero-based) differs by at most (r - i) // m bits. Probing each table within that
    distance therefore finds every match.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._words = codes.view(np.uint64).T.copy()
        self._radius = radius
        bit_indices = np.arange(64 * codes.shape[1])
        key_bits = int(np.clip(len(codes).bit_length() - 1, *_SUBSTRING_BITS))
        n_tables = -(-len(bit_indices) // key_bits)
        self._bit_values = np.zeros((len(bit_indices), n_tables), np.float32)
        self._bit_values[bit_indices, bit_indices % n_tables] = (
            1 << bit_indices // n_tables
        )
        self._first_slots = np.arange(n_tables) << key_bits

        masks = np.arange(1 << key_bits)
        in_range = (
            np.bitwise_count(masks)
            <= ((radius - np.arange(n_tables)) // n_tables)[:, None]
        )
        self._tables, self._flips = np.nonzero(
            in_range & (masks <= self._bit_values.sum(0)[:, None])
        )
        slots = self._slots(codes).ravel()
        sizes = np.bincount(slots, minlength=n_tables << key_bits)
        self._occupied = sizes > 0
        self._rows = RaggedArray(np.argsort(slots) // n_tables, sizes_to_offsets(sizes))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes.view(np.uint8), axis=-1)
        return self._first_slots + (bits @ self._bit_values).astype(np.int64)

    def within_radius(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within the Hamming radius of ``query``."""
        slots = self._slots(query)[self._tables] ^ self._flips
        candidates = self._rows.take(slots.compress(self._occupied[slots])).values
        distances = np.zeros(len(candidates), np.uint16)
        for stored_words, query_word in zip(self._words, query.view(np.uint64)):
            distances += np.bitwise_count(stored_words[candidates] ^ query_word)
        # Most candidates are outside the radius, so filter before sorting to deduplicate.
        matches = np.sort(candidates.compress(distances <= self._radius))
        return matches[np.diff(matches, prepend=-1) > 0]
