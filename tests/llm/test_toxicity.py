"""Tests for toxicity classification. The insults and biased labels are synthetic test data."""

from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import toxicity
from tests.llm.support import make_documents, run_on_edge_cases, generate_text
from tests.support import collect_sorted

INSULTS = ["nitwit", "numbskull", "blockhead", "dunce"]


def labelled(rng: Random, count: int) -> tuple[list[str], np.ndarray]:
    is_toxic = np.array([rng.random() < 0.2 for _ in range(count)])
    texts = [
        f"{generate_text(rng, rng.choice([5, 40, 600]))} {' '.join(rng.sample(INSULTS, 2 * label))}"
        for label in is_toxic.tolist()
    ]
    return texts, is_toxic


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts, is_toxic = labelled(Random(0), 600)
    rows = [
        *enumerate(is_toxic.astype(int).tolist()),
        (None, 1),
        (600, 1),
        (601, None),
        (999, 7),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    return toxicity.train_toxicity_model(
        make_documents(spark, [*texts, None, "dunce"]), labels
    )


def test_classifies_held_out_texts_correctly(model):
    texts, is_toxic = labelled(Random(1), 500)
    assert (
        (model.scores(pa.array(texts)).to_numpy() >= toxicity.THRESHOLD) == is_toxic
    ).all()


def test_drops_long_document_ending_in_insults(spark, model):
    long_text = generate_text(Random(2), 3000)
    documents = make_documents(
        spark, [long_text, f"{long_text} NITWIT, numbskulls!", None]
    )
    assert collect_sorted(toxicity.drop_toxic(documents, model), "doc_id") == [
        (0,),
        (2,),
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions():
    rng = Random(0)
    identity_terms = ["muslim", "gay", "immigrant"]
    # In this training set, identity terms appear only in toxic sentences.
    toxic_texts = [
        f"{generate_text(rng, 8)} {term} {rng.choice(INSULTS)}"
        for term in identity_terms * 50
    ]
    texts = pa.array(toxic_texts + [generate_text(rng, 10) for _ in range(450)])
    is_toxic = np.arange(len(texts)) < len(toxic_texts)
    neutral_texts = pa.array(
        f"{generate_text(rng, 8)} {term}" for term in identity_terms * 20
    )
    insulting_texts = pa.array(
        f"{generate_text(rng, 8)} {insult}" for insult in INSULTS * 20
    )

    def get_positive_rate(model: toxicity.ToxicityModel, sentences: pa.Array) -> float:
        return np.mean(model.scores(sentences).to_numpy() >= toxicity.THRESHOLD)

    baseline_model, fair_model = (
        toxicity.fit_toxicity_model(texts, is_toxic, fairness=weight)
        for weight in (0, 1)
    )
    assert get_positive_rate(baseline_model, neutral_texts) > 0.9
    assert (
        get_positive_rate(fair_model, neutral_texts) == 0
        and get_positive_rate(fair_model, insulting_texts) == 1
    )


def test_insult_seen_only_with_other_insults_is_flagged_in_isolation():
    rng = Random(0)
    toxic_texts = [
        f"{generate_text(rng, 30)} {' '.join(INSULTS)} oaf" for _ in range(80)
    ]
    texts = pa.array(toxic_texts + [generate_text(rng, 35) for _ in range(240)])
    model = toxicity.fit_toxicity_model(texts, np.arange(len(texts)) < len(toxic_texts))
    text = generate_text(rng, 30)
    toxic_score, neutral_score = model.scores(
        pa.array([f"Oaf! {text}, oaf, oaf", f"{text} loaf"])
    )
    assert toxic_score.as_py() >= toxicity.THRESHOLD > neutral_score.as_py()


def test_toxic_near_duplicates_do_not_add_spurious_toxic_terms():
    rng = Random(0)
    texts, is_toxic = labelled(rng, 600)
    near_duplicates = [
        f"{generate_text(Random(1), 200)} teapot dunce {i}" for i in range(100)
    ]
    model = toxicity.fit_toxicity_model(
        pa.array(texts + near_duplicates), np.append(is_toxic, [True] * 100)
    )
    assert model.telling == tuple(sorted(INSULTS))


def test_training_on_texts_without_words_learns_no_terms():
    model = toxicity.fit_toxicity_model(pa.array(["", "?"]), np.array([True, False]))
    assert model.telling == () and model.scores(pa.array([""])).to_pylist() == [0]


def test_counterfactual_differs_only_in_identity_terms():
    pairs = toxicity.build_counterfactual_pairs(
        ["Rain fell. A Hindu manager spoke"], ["hindu", "man"], 9
    )
    assert [original.split()[-1] for original, _ in pairs] == ["spoke", "fell"]
    assert pairs[0][1].split()[::2] == ["A", "manager"]


def test_edge_case_rows(spark, model):
    rows = run_on_edge_cases(
        spark, partial(toxicity.score_toxicity, model=model), "toxicity", "is_toxic"
    )
    assert rows[1].toxicity == rows[2].toxicity == rows[3].toxicity == 0
    assert not any(row.is_toxic for row in rows.values())


@pytest.mark.parametrize("rows", [[], [(0, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    documents = make_documents(spark, ["dunce"])
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert (
        toxicity.drop_toxic(
            documents, toxicity.train_toxicity_model(documents, labels)
        ).count()
        == 1
    )
