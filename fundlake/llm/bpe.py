"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each batch of texts is split into phrases at boundaries no token can span, and each distinct phrase
is encoded once. The merge algorithm is implemented in `merges`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fundlake.llm.arrays import RaggedArray, sizes_to_offsets
from fundlake.llm.batches import make_text_udf
from fundlake.llm.merges import MergeTable, merge_pieces
from fundlake.llm.tokens import ID_TYPE, unpack_ids

# Pre-tokenization pattern for byte-level BPE; merges never cross match boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the possible UTF-8 lead bytes of a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points to bytes: printable bytes as is, others numbered from 256."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    printable = {byte: byte for byte in range(256) if byte not in unprintable}
    return printable | dict(enumerate(unprintable, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(" " in token["content"] for token in added)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser, is supported."
        )


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` file. Executors don't need the file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[list(byte_decoder.values())] = [
            vocab[chr(code)] for code in byte_decoder
        ]
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

        decoded = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
        }
        decoded |= {i: token.encode() for token, i in self._special.items()}
        # The last row is an empty sentinel for out-of-vocabulary ids.
        self._spellings = RaggedArray.of_bytes(
            pa.array(map(decoded.get, range(max(decoded) + 2)))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids in the `tokens` binary format; null text yields no ids."""
        phrases, text_offsets = _split_phrases(texts)
        distinct = pc.dictionary_encode(phrases)
        ids = (
            self._encode_phrases(distinct.dictionary).to_bytes().take(distinct.indices)
        )
        id_bytes = RaggedArray.of_bytes(ids)
        return RaggedArray(id_bytes.values, id_bytes.offsets[text_offsets]).to_bytes()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        rows = unpack_ids(ids)
        clipped_ids = rows.holding(np.minimum(rows.values, len(self._spellings) - 1))
        text_bytes = clipped_ids.expand(self._spellings).to_bytes().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes], pa.string()
        )

    def _encode_phrases(self, phrases: pa.Array) -> RaggedArray:
        pieces, counts = [], []
        for phrase_pieces in self._pieces(phrases):
            pieces += phrase_pieces
            counts.append(len(phrase_pieces))
        distinct = pc.dictionary_encode(
            pa.array([*self._special, *pieces], pa.string())
        )
        n_special = len(self._special)
        byte_ids = RaggedArray.of_bytes(distinct.dictionary[n_special:]).lookup(
            self._byte_ids
        )
        special = RaggedArray(
            np.fromiter(self._special.values(), np.int32), np.arange(n_special + 1)
        )
        ids = RaggedArray.stacked([special, merge_pieces(byte_ids, self._merges)])
        indices = RaggedArray(
            distinct.indices.to_numpy()[n_special:], sizes_to_offsets(counts)
        )
        return indices.expand(ids.holding(ids.values.astype(ID_TYPE)))

    def _pieces(self, phrases: pa.Array) -> Iterator[list[str]]:
        # Use the tokenizers regex engine, since the set of letters varies by Unicode version.
        pre_tokenize = Split(Regex(PIECE_PATTERN), "isolated").pre_tokenize_str
        for phrase in phrases.to_numpy(zero_copy_only=False):
            if phrase.removeprefix(" ").isalpha() and not self._around_special.search(
                phrase
            ):
                yield [phrase]
                continue
            pieces = []
            for part in self._around_special.split(phrase):
                pieces += (
                    [part]
                    if part in self._special
                    else [p for p, _ in pre_tokenize(part)]
                )
            yield pieces


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases, returning the phrases and each text's offset into them.

    Splits occur before spaces that precede a visible character. Such a space always starts a
    ``PIECE_PATTERN`` match, and earlier matches never look ahead past it.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    space_indices = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
    is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[
        text_bytes.values[space_indices + 1]
    ]
    is_boundary[text_bytes.offsets] = True
    phrase_offsets = np.flatnonzero(is_boundary)
    phrases = (
        RaggedArray(text_bytes.values, phrase_offsets).to_bytes().view(pa.string())
    )
    return phrases, np.searchsorted(phrase_offsets, text_bytes.offsets)


def encode_texts(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add a column of token ids in the `tokens` binary format, without truncation.

    Null or empty text yields no ids. Special tokens in the text are encoded as their ids.
    Encoding a word of n bytes takes O(n log n) time, even for very long words.
    """
    encode_udf = make_text_udf(df.sparkSession, tokenizer.encode, "binary")
    return df.withColumn(ids_column, encode_udf(col(text_column)))


def decode_ids(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column of decoded text, including special tokens. Null ids yield an empty string."""
    decode_udf = make_text_udf(df.sparkSession, tokenizer.decode, "string", cheap=True)
    return df.withColumn(text_column, decode_udf(col(ids_column)))
