"""Tests for language identification using synthetic languages."""

from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import language
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    run_on_edge_cases,
    generate_text,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 30
    ]
    rows += [(None, "aa"), ("123", "digits"), ("kalo", None)]
    return language.train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_held_out_predictions_are_accurate_and_calibrated(model):
    rng = Random(1)
    labels = rng.choices(list(SYLLABLES), k=600)
    predictions = model.identify(
        pa.array(generate_text(rng, rng.randint(2, 30), lang) for lang in labels)
    )
    accuracy = np.mean(np.array(predictions.field("language")) == labels)
    assert model.languages == ("aa", "bb", "cc") and accuracy > 0.99
    assert np.mean(predictions.field("confidence")) == pytest.approx(accuracy, abs=0.02)


def test_prediction_uses_full_text(model):
    rng = Random(2)
    text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 20_000, 'cc')}"
    assert model.identify(pa.array([text]))[0]["language"].as_py() == "cc"


def test_rejects_unknown_scripts_and_keeps_clean_texts(spark, model):
    texts = [
        "kalo minu peta sori",
        "Это совсем другой язык",
        "xq wjx zzq hjk",
        None,
        "42",
    ]
    assert collect_sorted(
        language.drop_unidentified(make_documents(spark, texts), model)
    ) == [(0, texts[0])]


def test_handles_edge_case_rows(spark, model):
    operator = partial(language.identify_languages, model=model)
    rows = run_on_edge_cases(
        spark, operator, "language", "confidence", "unfamiliar", "rejected"
    )
    for doc_id in (1, 2, 3, 4):
        assert rows[doc_id][2:6] == ("und", 0, True, True)
    assert rows[2**63 - 1].language == "aa" and not rows[2**63 - 1].rejected
    assert rows[-(2**63)].language in model.languages and rows[-(2**63)].rejected


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], "und"), ([("kalo minu", "aa")], "aa")]
)
def test_trains_on_empty_or_single_row_input(spark, rows, wanted):
    train_df = spark.createDataFrame(rows, "text string, lang string")
    predictions = language.train_language_model(train_df, steps=10).identify(
        pa.array(["kalo", None])
    )
    assert predictions.field("language").to_pylist() == [wanted, "und"]
