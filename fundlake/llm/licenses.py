"""Paragraph-level licence notice detection.

A logistic regression on sparse word n-grams assigns each paragraph a licence family or ``unknown``.
It is trained on perturbed notices mixed with corpus text, and the corpus itself supplies examples
of ``unknown``. A prediction is accepted if its calibrated probability meets the threshold and the
paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from fundlake.llm.arrays import RaggedArray, sizes_to_offsets, to_struct_array
from fundlake.llm.batches import make_text_udf
from fundlake.llm.fitting import (
    minimise,
    find_threshold_for_precision,
    fit_inverse_temperature,
    softmax,
    softmax_loss,
)
from fundlake.llm.license_texts import COPYRIGHT_LINES, HARD_NEGATIVES, NOTICES
from fundlake.llm.sampling import sample_texts
from fundlake.llm.words import extract_words, hash_ngrams

MIN_TEMPLATE_SHARE = 0.6

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = r"""[.!?]["')]*[ \t\r]*\n\s*|\n[ \t\r]*\n\s*"""

_NGRAM_ORDERS = (1, 2, 3)
_PREFILTER_BITS = 20
_HOLDOUT_EVERY = 4
_RIDGE = 0.02
_NOTICE_SCHEMA = "struct<paragraph: long, family: string, probability: double, template_share: double>"


class _Vocabulary:
    """A word n-gram vocabulary; out-of-vocabulary n-grams have no weight."""

    def __init__(self, texts: Sequence[str], orders: Sequence[int]):
        self._orders = orders
        words = extract_words(pa.array(texts)).hashes()
        self._grams = np.unique(
            np.concatenate([hash_ngrams(words, n).values for n in orders])
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._grams >> (64 - _PREFILTER_BITS)] = True

    def __len__(self) -> int:
        return len(self._grams)

    def present(self, texts: pa.Array) -> RaggedArray:
        """Return the indices of the distinct vocabulary n-grams in each text."""
        words = extract_words(texts).hashes()
        flat_indices = []
        for ngrams in (hash_ngrams(words, n) for n in self._orders):
            candidates = np.flatnonzero(
                self._sieve[ngrams.values >> (64 - _PREFILTER_BITS)]
            )
            ngram_ids = np.searchsorted(self._grams, ngrams.values[candidates]) % len(
                self
            )
            in_vocab = self._grams[ngram_ids] == ngrams.values[candidates]
            flat_indices.append(
                ngrams.owners()[candidates[in_vocab]] * len(self) + ngram_ids[in_vocab]
            )
        rows, ngram_ids = np.divmod(np.sort(np.concatenate(flat_indices)), len(self))
        matches = RaggedArray(
            ngram_ids, np.searchsorted(rows, np.arange(len(texts) + 1))
        )
        return matches.where(
            (np.diff(rows, prepend=-1) != 0) | (np.diff(ngram_ids, prepend=-1) != 0)
        )


class _Templates:
    """Notice templates represented as sets of word bigrams."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        texts = [text for family in notices.values() for text in family]
        self._starts = sizes_to_offsets([len(family) for family in notices.values()])[
            :-1
        ]
        self._pairs = _Vocabulary(texts, [2])
        bigrams = self._pairs.present(pa.array(texts))
        self._holds = np.zeros((len(self._pairs), len(texts)), np.int16)
        self._holds[bigrams.values, bigrams.owners()] = 1

    def shares(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the highest fraction of a template's bigrams matched, per paragraph and family."""
        overlap = self._pairs.present(paragraphs).lookup(self._holds).reduce()
        return np.maximum.reduceat(
            overlap / self._holds.sum(axis=0), self._starts, axis=1
        )


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has a row per family and a final row for unknown; the last column is the bias."""

    families: tuple[str, ...]
    vocabulary: _Vocabulary
    weights: np.ndarray
    threshold: float
    templates: _Templates

    def scan(self, texts: pa.Array) -> pa.Array:
        split = pc.split_pattern_regex(texts.fill_null(""), _PARAGRAPH_BREAK)
        paragraphs = split.flatten()
        offsets = sizes_to_offsets(split.value_lengths().to_numpy())
        probs = softmax(_logits(self.vocabulary.present(paragraphs), self.weights))[
            :, :-1
        ]
        rows = np.flatnonzero(probs.max(axis=1) >= self.threshold)
        family_ids = probs[rows].argmax(axis=1)
        template_share = self.templates.shares(paragraphs.take(rows))[
            np.arange(len(rows)), family_ids
        ]
        confirmed = template_share >= MIN_TEMPLATE_SHARE
        rows = rows[confirmed]
        family_ids = family_ids[confirmed]
        by_text = RaggedArray(rows, np.searchsorted(rows, offsets))
        detections = to_struct_array(
            paragraph=rows - by_text.spread(offsets[:-1]),
            family=pa.array(self.families).take(family_ids),
            probability=probs[rows, family_ids],
            template_share=template_share[confirmed],
        )
        return pa.ListArray.from_arrays(
            pa.array(by_text.offsets, pa.int32()), detections
        )


def _logits(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([features.lookup(row).reduce() + row[-1] for row in weights])


def _generate_examples(
    notices: Mapping[str, Sequence[str]],
    background: list[str],
    examples_per_family: int,
) -> Iterator[tuple[str, int]]:
    """Yield ``(paragraph, label)`` pairs, labelled by family index or ``len(notices)`` if unknown."""
    rng = Random(0)

    def augment(text: str) -> str:
        words = text.split()
        sampled_words = [
            word for word in words if len(words) < 16 or rng.random() > 0.1
        ]
        return " ".join([rng.choice(["", rng.choice(background)]), *sampled_words])

    for label, (family, texts) in enumerate(notices.items()):
        for _ in range(examples_per_family):
            copyright_line = (
                ""
                if family == "proprietary"
                else rng.choice(["", "", *COPYRIGHT_LINES])
            )
            yield f"{copyright_line} {augment(rng.choice(texts))}", label
    for _ in range(4 * examples_per_family):
        yield augment(rng.choice([*HARD_NEGATIVES, COPYRIGHT_LINES[0]])), len(notices)
    yield from ((paragraph, len(notices)) for paragraph in background)


def fit_license_model(
    texts: pa.Array,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    examples_per_family: int = 200,
    precision: float = 0.995,
) -> LicenseModel:
    """Fit a model on each family's ``notices`` and a collected sample of background ``texts``.

    A quarter of the examples is held out to fit the temperature and find the lowest threshold that
    achieves the target ``precision``.
    """
    templates = _Templates(notices)
    paragraphs = pc.split_pattern_regex(texts, _PARAGRAPH_BREAK).flatten()
    background = paragraphs.filter(
        templates.shares(paragraphs).max(axis=1) < MIN_TEMPLATE_SHARE
    )
    examples, labels = zip(
        *_generate_examples(notices, ["", *background.to_pylist()], examples_per_family)
    )
    notice_texts = [text for family in notices.values() for text in family]
    vocabulary = _Vocabulary([*notice_texts, *HARD_NEGATIVES], _NGRAM_ORDERS)
    features = vocabulary.present(pa.array(examples))
    labels = np.array(labels)
    is_holdout = np.arange(len(labels)) % _HOLDOUT_EVERY == 0
    train_features = features.take(np.flatnonzero(~is_holdout))
    shape = (len(notices) + 1, len(vocabulary) + 1)
    targets = np.eye(shape[0])[labels[~is_holdout]]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = softmax_loss(
            _logits(train_features, params.reshape(shape)), targets
        )
        class_grads = train_features.spread(logit_grads).T
        gradient = np.array(
            [np.bincount(train_features.values, grad, shape[1]) for grad in class_grads]
        )
        gradient[:, -1] = logit_grads.sum(axis=0)
        return loss + _RIDGE * (params @ params), gradient.ravel() + 2 * _RIDGE * params

    weights = minimise(objective, np.zeros(np.prod(shape)), steps=80).reshape(shape)
    logits = _logits(features, weights)[is_holdout]
    holdout_labels = labels[is_holdout]
    inv_temperature = fit_inverse_temperature(logits, holdout_labels)
    probs = softmax(inv_temperature * logits)[:, :-1]
    threshold = find_threshold_for_precision(
        probs.max(axis=1), probs.argmax(axis=1) == holdout_labels, precision
    )
    return LicenseModel(
        tuple(notices), vocabulary, inv_temperature * weights, threshold, templates
    )


def train_license_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    text_column: str = "text",
    sample_bytes: int = 1 << 19,
) -> LicenseModel:
    """Train a model, using at most ``sample_bytes`` of the documents as background text."""
    sample = sample_texts(documents, col(text_column), lit("unknown"), sample_bytes)
    return fit_license_model(sample["text"], notices)


def scan_licenses(
    documents: DataFrame, model: LicenseModel, text_column: str = "text"
) -> DataFrame:
    """Add ``license_notices`` and ``license``, the family of the first notice or ``unknown``.

    Each notice has ``paragraph`` (zero-based), ``family``, ``probability`` and ``template_share``.
    Every paragraph is classified and assigned at most one family, with ties going to the first
    listed. A null or empty text has no notices.
    """
    scan_udf = make_text_udf(
        documents.sparkSession, model.scan, f"array<{_NOTICE_SCHEMA}>"
    )
    scanned = documents.withColumn("license_notices", scan_udf(text_column))
    first_family = get("license_notices.family", 0)
    return scanned.withColumn("license", coalesce(first_family, lit("unknown")))
