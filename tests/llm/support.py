"""Synthetic text helpers and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ta so ri va".split(),
    "bb": "sch ung ber ich ten ach öl zu".split(),
    "cc": "eau que oir ée ment ou ç ail".split(),
}


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


LONG_TEXT = generate_text(Random(1), 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?! 12"),
    (5, "kalo minu peta"),
    (5, "kalo minu peta"),
    (None, "sori vaka"),
    (-(2**63), "\x00 🙂 é ß İ 漢字"),
    (2**63 - 1, LONG_TEXT),
]


def run_on_edge_cases(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame], *output_cols: str
) -> dict[int | None, Row]:
    """Run an operator that adds ``output_cols`` on the edge-case rows and return results by ID.

    Asserts that rows and other columns are preserved, that existing output columns are
    overwritten, and that empty input is handled.
    """
    df = spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string").coalesce(2)
    input_df = df.withColumns(
        {name: lit("theirs") for name in (*output_cols, "label", "a.b")}
    )
    result_df = operator(input_df)
    assert result_df.columns == input_df.columns
    assert operator(input_df.where("doc_id = 0")).collect() == []
    rows = result_df.collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(row["label"] == row["a.b"] == "theirs" for row in rows)
    assert all(row[name] != "theirs" for row in rows for name in output_cols)
    assert rows[4] == rows[5]
    return {row.doc_id: row for row in rows}


def brute_force_jaccard_pairs(
    texts: list[str], shingle_size: int = 5, threshold: float = 0.8
) -> dict[tuple, float]:
    """Return the Jaccard similarity of each text pair at or above the threshold, by brute force."""
    tokens = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in tokens
    ]
    return {
        (a, b): jaccard
        for a, b in combinations(range(len(texts)), 2)
        if tokens[a]
        and (jaccard := len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        >= threshold
    }
