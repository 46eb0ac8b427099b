"""Token id columns and fast, cached encoding with a word-level tokenizer.

A text's ids are packed into one binary value of little-endian unsigned 32-bit integers. Training
code reads this format, and Spark copies it as one block, whereas arrays are copied per element.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken
from tokenizers import Tokenizer as LibraryTokenizer

from fundlake.llm.arrays import RaggedArray
from fundlake.llm.batches import make_text_udf
from fundlake.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Words never contain a newline, so it can safely delimit words encoded in a single call.
_WORD_SEPARATOR = "\n"
_WORDS_PER_CALL = 256


class Tokenizer(Protocol):
    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value. A null text has no ids."""


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(binary: pa.Array) -> RaggedArray:
    """Unpack each binary value into its token ids."""
    raw = RaggedArray.of_bytes(binary)
    if (raw.offsets % ID_TYPE.itemsize).any():
        raise ValueError(f"Token ids take {ID_TYPE.itemsize} bytes each.")
    return RaggedArray(raw.values.view(ID_TYPE), raw.offsets // ID_TYPE.itemsize)


def _binary_to_lists(binary: pa.Array) -> pa.Array:
    return unpack_ids(binary).to_lists().cast(pa.list_(pa.int64()))


def id_array(spark: SparkSession, ids: Column | str) -> Column:
    """Convert a column of packed token ids to ``array<long>``."""
    return make_text_udf(spark, _binary_to_lists, "array<long>")(ids)


class WordTokenizer:
    """Encodes texts word by word using a ``tokenizers`` file, which must discard whitespace.

    Each Python worker caches the ids of the first words it sees, up to ``remembered`` words. In
    natural text these cover most later occurrences.
    """

    def __init__(self, path: str | Path, remembered: int = 700_000):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._remembered = remembered
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        tokenizer = LibraryTokenizer.from_str(self._definition)
        probe = " One  two,\nthree\t4 "
        text_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (probe, *probe.split())
        )
        if text_ids != [id_ for word_ids in ids_per_word for id_ in word_ids]:
            raise ValueError(
                f"{path} keeps white space, so it can't encode word by word."
            )

    @cached_property
    def _library(self) -> LibraryTokenizer:
        tokenizer = LibraryTokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        words = Words.of_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))
        id_bytes = RaggedArray.of_bytes(
            self._look_up(words.vocabulary).take(words.codes.values)
        )
        return RaggedArray(
            id_bytes.values, id_bytes.offsets[words.codes.offsets]
        ).to_bytes()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        batch_starts = range(0, len(misses), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(words.take(misses[i : i + _WORDS_PER_CALL]))
            for i in batch_starts
        ]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        if len(self._words) + len(misses) <= self._remembered:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        text = _WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False)])
        encoded = self._library.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, ID_TYPE)
        is_separator = ids == self._library.token_to_id(_WORD_SEPARATOR)
        return (
            RaggedArray(ids, np.append(np.flatnonzero(is_separator), len(ids)))
            .where(~is_separator)
            .to_bytes()
        )
