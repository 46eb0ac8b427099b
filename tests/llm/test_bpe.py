"""Tests for byte-level and word-level BPE, using the tokenizers library as the reference."""

from __future__ import annotations

import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlake.llm.arrays import RaggedArray
from fundlake.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from fundlake.llm.merges import MergeTable, merge_batch, merge_one
from fundlake.llm.tokens import (
    ID_TYPE,
    WordTokenizer,
    id_array,
    unpack_ids,
    resolve_tokenizer_file,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, run_on_edge_cases

BYTE_FILE = resolve_tokenizer_file("byte_bpe_50k.json")
WORD_FILE = resolve_tokenizer_file("word_bpe_49k.json")
OURS = BytePairTokenizer(BYTE_FILE)
LIBRARY = Tokenizer.from_file(str(BYTE_FILE))
TOKENIZER_PAIRS = {
    "bytes": (OURS, LIBRARY),
    "words": (
        WordTokenizer(WORD_FILE, remembered=50),
        Tokenizer.from_file(str(WORD_FILE)),
    ),
}
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301",
    "  ",
    "'s",
    "'",
    "the",
    "aaa",
    "ΟΣ",
    "1",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|endoftext", "<|ENDOFTEXT|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=4)).map(
    "".join
)


def assert_encoding_matches_reference(kind: str, texts: list[str]) -> None:
    tokenizer, reference = TOKENIZER_PAIRS[kind]
    expected = [
        encoded.ids
        for encoded in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        unpack_ids(tokenizer.encode(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize("kind", TOKENIZER_PAIRS)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encode_matches_reference(kind, texts):
    assert_encoding_matches_reference(kind, texts)


@pytest.mark.parametrize("kind", TOKENIZER_PAIRS)
def test_encodes_unicode_scripts_and_long_words(kind):
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode // 5, 11)]
    chars = [chr(code) for code in code_points if not 0xD800 <= code < 0xE000]
    long_word = "".join(Random(0).choices("etaoinshr", k=30_000))
    texts = ["".join(f" a{char}b {char}'s" for char in chars), long_word, "a" * 9001]
    assert_encoding_matches_reference(kind, [*texts, " " * 5000 + "x"])


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(ids):
    decoded = OURS.decode(pa.array([np.array(ids, ID_TYPE).tobytes()]))
    assert decoded.to_pylist() == [LIBRARY.decode(ids, skip_special_tokens=False)]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=14), min_size=1))
def test_batch_and_single_merge_pick_leftmost_lowest_rank_pair(pieces):
    merges = [(0, 0), (1, 2), (3, 0), (3, 3), (0, 4), (2, 1), (4, 4)]
    table = MergeTable(*np.array(merges).T, np.arange(3, 3 + len(merges)))
    batch_result = merge_batch(RaggedArray.of_lists(pa.array(pieces)), 16, table)
    for row, tokens in enumerate(pieces):
        single_result = merge_one(np.array(tokens), 16, table)
        while candidates := [
            (merges.index(pair), position)
            for position, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]:
            rank, position = min(candidates)
            tokens = [*tokens[:position], 3 + rank, *tokens[position + 2 :]]
        assert single_result.values.tolist() == batch_result[row].tolist() == tokens


def test_edge_case_rows_round_trip(spark):
    def round_trip(documents):
        return decode_ids(encode_texts(documents, OURS), OURS, text_column="decoded")

    rows = run_on_edge_cases(spark, round_trip, "ids", "decoded")
    assert all(rows[doc_id].decoded == (text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert rows[1].ids == rows[2].ids == b""


def test_id_array_returns_integer_token_ids(spark):
    encoded = encode_texts(make_documents(spark, ["Hello world<|endoftext|>"]), OURS)
    assert encoded.select(id_array(spark, "ids")).first()[0] == [15496, 995, 50256]


def test_rejects_wrong_tokenizer_file_type():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(WORD_FILE)
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(BYTE_FILE)
