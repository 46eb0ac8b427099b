"""Detect and redact personally identifiable information (PII) and credentials.

Matches of the four strict formats are always accepted. In addition, high-recall generators produce
overlapping candidate spans (see `pii_spans`), which boosted trees score using format and context
features. Candidates whose calibrated probability meets the threshold for their PII kind are
selected in descending order of probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from fundlake.llm.batches import make_text_udf
from fundlake.llm.boosting import BoostedTrees, fit_boosted_trees
from fundlake.llm.fitting import (
    fit_platt_scaling,
    find_threshold_for_precision,
    sigmoid,
)
from fundlake.llm.pii_examples import Example, generate_synthetic_examples
from fundlake.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)

_CANDIDATES_PER_BATCH = 4096
_HOLDOUT_EVERY = 4
_PLACEHOLDERS = {kind: f"[{kind.upper()}]" for kind in KINDS}
_NUMBER_PATTERN = re.compile(r"\+?[0-9](?:[ ().+-]*+[0-9]){3,}+")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "certain": pa.bool_(),
        }
    )
)

Finding = tuple[str, int, int, float, bool]


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree PII classifier with Platt scaling and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return ``(kind, start, end, probability, certain)`` findings sorted by kind and start."""
        strict_spans = find_strict_spans(text)
        findings = [(*span, 1.0, True) for span in strict_spans]
        strict_mask, selected_mask = np.zeros((2, len(text)), bool)
        for _, start, end in strict_spans:
            strict_mask[start:end] = True
        for prob, _, (kind, start, end) in sorted(self._accepted(text), reverse=True):
            if not selected_mask[start:end].any():
                selected_mask[start:end] = True
                if not strict_mask[start:end].all():
                    findings.append((kind, start, end, prob, False))
        return sorted(
            findings, key=lambda finding: (KINDS.index(finding[0]), finding[1:3])
        )

    def _accepted(self, text: str) -> Iterator[tuple[float, int, Span]]:
        candidates = find_candidate_spans(text)
        while spans := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            logits = self.trees.logits(
                np.array([features(text, span) for span in spans])
            )
            for span, prob in zip(
                spans, sigmoid(self.slope * logits + self.intercept).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    yield prob, span.end - span.start, span

    def findings(self, texts: pa.Array) -> pa.Array:
        findings_by_row = [[]] * len(texts)
        for index, text in _prefilter_texts(texts):
            findings_by_row[index] = self.find(text)
        return pa.array(findings_by_row, _FINDINGS_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for index, text in _prefilter_texts(texts):
            if spans := self.find(text):
                redacted[index] = _NUMBER_PATTERN.sub(
                    _redact_if_exposed, _redact_spans(text, spans)
                )
        return pc.coalesce(pa.array(redacted, texts.type), texts)


def _redact_spans(text: str, spans: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], _PLACEHOLDERS[kind]]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_if_exposed(numbers: re.Match) -> str:
    """Redact a digit sequence if redacting an adjacent span exposed a strict match in it.

    The entire sequence is replaced, because redacting only one match could expose another.
    """
    spans = find_strict_spans(numbers[0])
    return _PLACEHOLDERS[spans[0].kind] if spans else numbers[0]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def fit_pii_model(examples: Iterable[Example], precision: float = 0.98) -> PiiModel:
    """Train a PII model, labeling candidates that exactly match an annotated span as positive.

    A quarter of the examples are held out to calibrate probabilities and to find the lowest
    threshold that meets the target ``precision`` for each kind.
    """
    samples = [
        (
            features(text, span),
            span in annotated_spans,
            span.kind,
            index % _HOLDOUT_EVERY == 0,
        )
        for index, (text, annotated_spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if len({sample[-1] for sample in samples}) < 2:
        raise ValueError(
            "The examples hold too few candidates to both train and calibrate."
        )
    inputs, labels, kinds, is_holdout = map(np.array, zip(*samples))
    trees = fit_boosted_trees(inputs[~is_holdout], labels[~is_holdout])
    logits, labels, kinds = (
        trees.logits(inputs[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = fit_platt_scaling(logits, labels)
    probs = sigmoid(slope * logits + intercept)
    thresholds = {
        kind: find_threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


@cache
def default_model(examples: int = 6000) -> PiiModel:
    """Return a cached model trained on the given number of synthetic examples."""
    return fit_pii_model(generate_synthetic_examples(examples))


def find_personal_data(
    documents: DataFrame, model: PiiModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column containing an array of PII findings.

    Each finding is a struct of ``kind``, ``start``, ``end``, ``probability`` and ``certain``. The
    full text is scanned, and null or empty text yields an empty array. If overlapping candidates
    have equal probability, the longer span is selected.
    """
    detect_pii = (model or default_model()).findings
    detect_udf = make_text_udf(
        documents.sparkSession, detect_pii, from_arrow_type(_FINDINGS_TYPE)
    )
    return documents.withColumn("personal_data", detect_udf(text_column))


def redact_personal_data(
    documents: DataFrame, model: PiiModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All matches of the four strict formats are
    redacted, including those exposed by another replacement. Nulls and text without PII are left
    unchanged.
    """
    redact_udf = make_text_udf(
        documents.sparkSession, (model or default_model()).redacted, "string"
    )
    return documents.withColumn(text_column, redact_udf(text_column))
