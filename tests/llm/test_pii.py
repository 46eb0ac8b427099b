"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
import time
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import pii
from fundlake.llm.pii_examples import generate_synthetic_examples
from fundlake.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, run_on_edge_cases

FRAGMENTS = [
    *"@..+- ()a_%:é٣0 1",
    "255",
    "256",
    "0007",
    "4111",
    "1111",
    "4111111111111111",
    "b.c",
]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def redacted(text: str) -> str:
    return pii.default_model().redacted(pa.array([text]))[0].as_py()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, ".1.2", "+4", "x@y"]), max_size=30).map(
        "".join
    )
)
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not any(find_candidate_spans(text))


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("ann.1@mail.example.com from 192.0.2.7.", "[EMAIL] from [IP]."),
        ("Write to ann [at] example [dot] org today", "Write to [EMAIL] today"),
        ("josé@example.org", "[EMAIL]"),
        ("Call (202) 555-0143 or +41 44 555 01 02.", "Call [PHONE] or [PHONE]."),
        ("Phone: 2025550143", "Phone: [PHONE]"),
        ("so +1 (202) 555-0143 4111111111111111 it", "so [PHONE] [CARD] it"),
        ("paid with 3782 822463 10005 online", "paid with [CARD] online"),
        ("to GB82 WEST 1234 5698 7654 32 please", "to [IBAN] please"),
        ("SSN 900-12-3456", "SSN [SSN]"),
        ("from 2001:db8::8a2e:370:7334 again", "from [IP] again"),
        ("set password=0f3a9c41d2b7e6580a now", "set password=[SECRET] now"),
        (f"and AKIA{'MADEUP2KEY7TESTS'} too", "and [SECRET] too"),
    ],
)
def test_redacts_pii(text, wanted):
    assert redacted(text) == wanted


@pytest.mark.parametrize(
    "text",
    [
        "Order 2025550143 was sent on 2024-03-15 at 10:15:20.",
        "ISBN 978-3-16-148410-0, total 1 250 000, version 2.0.",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 in 1998-2004.",
        "Note: internationalisation is INCOMPREHENSIBLELY hard.",
        "The number 4111111111111112 fails its check digit.",
    ],
)
def test_non_pii_candidates_are_not_redacted(text):
    assert any(find_candidate_spans(text)) and redacted(text) == text


def test_held_out_precision_and_recall():
    model = pii.default_model()
    true_positives = 0
    n_predicted = 0
    n_expected = 0
    for text, spans in generate_synthetic_examples(1000, seed=1):
        predicted = {
            offset
            for _, start, end, *_ in model.find(text)
            for offset in range(start, end)
        }
        expected = {offset for _, start, end in spans for offset in range(start, end)}
        true_positives = true_positives + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert true_positives / n_predicted > 0.96 and true_positives / n_expected > 0.96


def test_long_texts_are_fully_scanned_in_linear_time():
    pii.default_model()
    start_time = time.process_time()
    for fragment in ("a", "1", "a.", "a@", "1 ", "+1 ", "A", ":", "a:", "="):
        assert redacted(f"{fragment * 100_000}\n ann@example.org").endswith("[EMAIL]")
    assert time.process_time() - start_time < 30
    assert redacted(f"{LONG_TEXT} 192.0.2.7") == f"{LONG_TEXT} [IP]"


def test_edge_case_rows(spark):
    detection_rows = run_on_edge_cases(spark, pii.find_personal_data, "personal_data")
    assert all(row.personal_data == [] for row in detection_rows.values())
    redacted_rows = run_on_edge_cases(spark, pii.redact_personal_data)
    assert {doc_id: row.text for doc_id, row in redacted_rows.items()} == dict(
        EDGE_CASE_ROWS
    )


def test_redaction_does_not_expose_adjacent_pii():
    parts = ["10.0.0.1", "4111 1111 1111 1111", "+41 44 555 01 00", "a1@b.test7", "7"]
    texts = [
        sep.join(triple)
        for triple in product(parts, repeat=3)
        for sep in (" ", "-", ".", "")
    ]
    texts.append("4111 1111 1111 1111.10.0.0.1-" * 2000)
    redacted_texts = pii.default_model().redacted(
        pa.array([f"See {text} now" for text in texts])
    )
    for text in redacted_texts.to_pylist():
        assert (
            not find_reference_spans(text)
            and text.startswith("See ")
            and text.endswith(" now")
        )
