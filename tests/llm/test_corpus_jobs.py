"""Tests for the corpus jobs and pipeline on sample and empty tables."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from fundlake.llm import queries
from fundlake.llm.tokens import ID_TYPE, resolve_tokenizer_file
from fundlake.session import written
from tests.llm.support import EDGE_CASE_ROWS, brute_force_jaccard_pairs
from tests.llm.test_pii import find_reference_spans
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_reference_token_ids(
    filename: str, texts: dict[int, str]
) -> dict[int, list[int]]:
    reference = Tokenizer.from_file(str(resolve_tokenizer_file(filename)))
    encodings = reference.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_packed_documents(spark, sample_dir, texts):
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in get_reference_token_ids("word_bpe_49k.json", texts).items()
    }
    seq_lengths = defaultdict(int)
    for piece in (
        queries.packed_documents(spark, sample_dir).orderBy("offset").collect()
    ):
        token_ids = np.array(ids_by_doc[piece.doc_id], ID_TYPE)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.995 * 2048 * len(seq_lengths)
    )


def test_token_round_trip(spark, sample_dir, texts):
    assert collect_sorted(queries.token_round_trip(spark, sample_dir)) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in sorted(
            get_reference_token_ids("byte_bpe_50k.json", texts).items()
        )
    ]


def test_personal_data(spark, sample_dir, texts):
    rows = queries.personal_data(spark, sample_dir).collect()
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == digest(",".join(spans)) and sum(row[1:5]) == len(
            spans
        )
        assert set(spans) <= set(row.spans.split(","))
    assert 0.02 < np.mean([bool(row.spans) for row in rows]) < 0.2


def test_held_out_languages(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).where("held_out")
    joined_df = predictions.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.selectExpr("avg(int(lang = lang_pred AND NOT rejected))").first()[0]
        > 0.98
    )


def test_held_out_toxicity(spark, large_dir):
    predictions = queries.document_toxicity(spark, large_dir).where("held_out")
    joined_df = predictions.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(joined_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_document_licenses(spark, sample_dir, texts):
    markers = {
        "Apache": "apache",
        "MIT License": "mit",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
    }
    markers["All rights"] = "proprietary"
    for row in queries.document_licenses(spark, sample_dir).collect():
        families = {
            family for marker, family in markers.items() if marker in texts[row.doc_id]
        }
        assert row.license in (families or {"unknown"})


def test_nearest_vectors(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    points = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, ids[row])
        for query_id, point in zip(ids, points)
        if query_id % 100 == 0
        for row in np.argsort(np.linalg.norm(points - point, axis=1))[1:11]
    }
    actual = collect_sorted(
        queries.nearest_vectors(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_takes_effect(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edge_cases = [
        (None if doc_id is None else doc_id ^ 1 << 40, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = queries.read_table(spark, data_dir, "documents").unionByName(
        spark.createDataFrame(edge_cases, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    docs = docs.withColumns(
        {name: lit("theirs") for name in ("toxicity", "rejected", "first")}
    )
    snapshots = [collect_sorted(docs, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = written(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        snapshots.append(collect_sorted(docs, "doc_id", "text"))
    raw, non_toxic, identified, deduplicated, redacted = snapshots

    labels = dict(
        collect_sorted(queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    assert {labels.get(doc_id) for doc_id, _ in non_toxic} == {0, None}
    assert 0 not in {labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)}
    assert {text for _, text in set(non_toxic) - set(identified)} >= {None, "", "?! 12"}
    assert brute_force_jaccard_pairs([text for _, text in identified])
    assert not brute_force_jaccard_pairs([text for _, text in deduplicated]) and len(
        deduplicated
    ) > 0.6 * len(raw)
    assert any(find_reference_spans(text) for _, text in deduplicated)
    assert not any(find_reference_spans(text) for _, text in redacted)
    assert docs.where("n_chars <> length(text)").isEmpty()
    pieces = corpus_pipeline.pack(spark, docs, data_dir)
    assert set(collect_sorted(pieces, "doc_id")) == {
        (doc_id,) for doc_id, _ in deduplicated
    }


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
