"""Tests that sequence packing preserves all tokens and limits padding."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fundlake.llm.packing import (
    PackingConfig,
    Packer,
    Piece,
    assemble_sequences,
    pack_documents,
)
from fundlake.llm.tokens import WordTokenizer, resolve_tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text

TOKENIZER = WordTokenizer(resolve_tokenizer_file("word_bpe_49k.json"))
EOS_BYTES = (1).to_bytes(4, "little")


def get_packed_sequences(
    config: PackingConfig, lengths: list[int]
) -> list[list[tuple[int, int]]]:
    """Return ``(doc_id, length)`` for each piece, grouped by sequence in output order."""
    packer = Packer(config, 0)
    sequences = defaultdict(list)
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, 0, length, EOS_BYTES * length))
    packer.finish()
    for piece in packer.emitted().to_pylist():
        sequences[piece["sequence_id"]].append((piece["doc_id"], piece["length"]))
    return list(sequences.values())


def test_uses_best_fit_window_and_evicts_fullest():
    config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    assert get_packed_sequences(config, [6, 7, 2, 8, 4]) == [
        [(1, 7), (2, 2)],
        [(0, 6), (4, 4)],
        [(3, 8)],
    ]


def test_fills_window_exceeding_max_padding_before_eviction():
    config = PackingConfig(capacity=10, open_windows=1, max_padding=1)
    assert get_packed_sequences(config, [7, 5, 7, 3]) == [
        [(0, 7), (1, 3)],
        [(1, 2), (2, 7)],
        [(3, 3)],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 5), st.integers(0, 16))
def test_at_most_one_sequence_exceeds_max_padding(lengths, open_windows, max_padding):
    sequences = get_packed_sequences(
        PackingConfig(16, open_windows, max_padding), lengths
    )
    seq_lengths = sorted(
        sum(length for _, length in sequence) for sequence in sequences
    )
    assert sum(seq_lengths) == sum(lengths)
    assert all(16 - max_padding <= seq_length <= 16 for seq_length in seq_lengths[1:])


@pytest.mark.parametrize("fan_in", [2, 64])
def test_documents_round_trip_through_packed_sequences(spark, fan_in):
    rng = Random(0)
    texts = [generate_text(rng, rng.choice([1, 5, 20, 90])) for _ in range(400)]
    config = PackingConfig(capacity=128, open_windows=4, max_padding=2, fan_in=fan_in)
    pieces = pack_documents(
        make_documents(spark, texts).repartition(7), TOKENIZER, 1, config
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    restored = defaultdict(bytes)
    for piece in pieces.orderBy("doc_id", "start").collect():
        assert len(restored[piece.doc_id]) == 4 * piece.start
        byte_range = slice(4 * piece.offset, 4 * (piece.offset + piece.length))
        restored[piece.doc_id] += sequences[piece.sequence_id][byte_range]
    expected = TOKENIZER.encode(pa.array(texts)).to_pylist()
    assert list(restored.values()) == [ids + EOS_BYTES for ids in expected]
    assert all(
        126 <= size // 4 <= 128 for size in sorted(map(len, sequences.values()))[1:]
    )


def test_packs_all_edge_case_rows(spark):
    df = spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string")
    df = df.withColumns({name: lit("theirs") for name in ("ids", "open", "length")})
    token_counts, expected = Counter(), Counter()
    for piece in pack_documents(df, TOKENIZER, 1).collect():
        token_counts[piece.doc_id] += piece.length
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += (
            len(TOKENIZER.encode(pa.array([text], pa.string()))[0].as_py()) // 4 + 1
        )
    assert token_counts == expected and token_counts[1] == token_counts[2] == 1
    assert pack_documents(df.where("doc_id = 0"), TOKENIZER, 1).collect() == []
