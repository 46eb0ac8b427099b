"""Tokenise a batch of texts into words, word n-grams and subwords.

Texts are split in Arrow and dictionary-encoded, so per-word computations run once per distinct
word rather than once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm.arrays import (
    RaggedArray,
    splitmix64,
    sizes_to_offsets,
    ranges,
    slice_by_weight,
)

# Any odd number works; multiplying by it makes the n-gram hash order-sensitive.
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_CHARS_PER_BATCH = 1 << 16

# Whitespace beyond the six standard ASCII characters. Arrow's Unicode split can miss a trailing one.
_RARE_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` has one row of ``vocabulary`` indices per text."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Words:
        """Build from one list of words per text, dropping empty strings."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        sizes = word_lists.value_lengths().fill_null(0).to_numpy()
        codes = RaggedArray(encoded.indices.to_numpy(), sizes_to_offsets(sizes))
        empty_code = encoded.dictionary.index("").as_py()
        return cls(
            codes if empty_code < 0 else codes.where(codes.values != empty_code),
            encoded.dictionary,
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash for each word of each text, stable across batches and processes."""
        word_bytes = RaggedArray.of_bytes(self.vocabulary)
        positions = ranges(np.zeros(len(word_bytes), np.int64), word_bytes.sizes).view(
            np.uint64
        )
        return self.codes.lookup(
            splitmix64(
                word_bytes.holding(
                    splitmix64(positions << 8 | word_bytes.values)
                ).reduce()
            )
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase each text and split it on whitespace. A null text has no words."""
    return _split_on_separators(texts, _RARE_SPACE)


def extract_words(texts: pa.Array, digits: bool = True) -> Words:
    """Extract lowercase tokens made of letters, combining marks and, optionally, digits."""
    return _split_on_separators(
        texts, r"[^\pL\pM\pN\s]+" if digits else r"[^\pL\pM\s]+"
    )


def _split_on_separators(texts: pa.Array, separator_pattern: str) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return Words.of_lists(pc.ascii_split_whitespace(normalised))


def hash_ngrams(hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash each row's n-grams. A non-empty row shorter than ``n`` is padded to one n-gram."""
    sizes = hashes.sizes
    padded_sizes = np.where(sizes > 0, np.maximum(sizes, n), 0)
    offsets = sizes_to_offsets(padded_sizes)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    padded[ranges(offsets[:-1], sizes)] = hashes.values
    ngrams = padded[:-n].copy()
    for shift in range(1, n):
        ngrams *= _NGRAM_HASH_MULTIPLIER
        ngrams += padded[shift : shift - n]
    counts = np.maximum(padded_sizes - n + 1, 0)
    return RaggedArray(
        splitmix64(ngrams[ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)
    )


def hash_subwords(
    vocabulary: pa.Array, lengths: Iterable[int], bits: int
) -> RaggedArray:
    """Return ``bits``-bit hashes of each word's character n-grams of the given ``lengths``.

    Words are wrapped in boundary markers, which count as characters, to distinguish prefixes and
    suffixes.
    """
    lengths = sorted(lengths)
    sizes = pc.utf8_length(vocabulary).to_numpy() + 2
    chunks = [RaggedArray(np.empty(0, np.int32), sizes_to_offsets([]))]
    for batch_slice in slice_by_weight(sizes, _CHARS_PER_BATCH):
        delimited = (
            f"<{'><'.join(vocabulary[batch_slice].to_numpy(zero_copy_only=False))}>"
        )
        code_points = np.frombuffer(
            (delimited + " " * lengths[-1]).encode("utf-32-le"), np.uint32
        )
        remaining_chars = 1 - ranges(1 - sizes[batch_slice], sizes[batch_slice])
        running_hash = np.zeros(len(delimited), np.uint64)
        hashes = np.empty((len(delimited), len(lengths)), np.int32)
        for length in range(1, lengths[-1] + 1):
            running_hash = splitmix64(
                running_hash + code_points[length - 1 :][: len(delimited)]
            )
            if length in lengths:
                hashes[:, lengths.index(length)] = running_hash >> (64 - bits)
        counts = np.maximum(sizes[batch_slice, None] - np.array(lengths) + 1, 0).sum(
            axis=1
        )
        chunks.append(
            RaggedArray(
                hashes[remaining_chars[:, None] >= lengths], sizes_to_offsets(counts)
            )
        )
    return RaggedArray.stacked(chunks)
