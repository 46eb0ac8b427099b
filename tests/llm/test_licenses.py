"""Tests for license detection."""

from __future__ import annotations

from functools import partial
from random import Random

import pyarrow as pa
import pytest

from fundlake.llm import licenses
from tests.llm.support import (
    LONG_TEXT,
    make_documents,
    run_on_edge_cases,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 20)} of the.\n{generate_text(rng, 9)} is by a."
        for _ in range(200)
    ]
    return licenses.train_license_model(
        make_documents(spark, [*texts, "Released under the MIT License."])
    )


def scan_license_notices(
    model: licenses.LicenseModel, text: str
) -> list[tuple[int, str]]:
    return [
        (notice["paragraph"], notice["family"])
        for notice in model.scan(pa.array([text]))[0].as_py()
    ]


@pytest.mark.parametrize(
    ("text", "family"),
    [
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); see below',
            "apache",
        ),
        ("This little library is distributed under the MIT license", "mit"),
        (
            "Copyright 1999 Example. All rights reserved. Licensed under the BSD License.",
            "bsd",
        ),
        ("# SPDX-License-Identifier: MPL-2.0", "mpl"),
        (
            "Our tool is released under the GNU General\nPublic License, version 2.",
            "gpl",
        ),
        ("Our tool is released under the GNU Lesser General Public License.", "lgpl"),
        ("The server is licensed under the GNU Affero General Public License", "agpl"),
        ("Photos are licensed under CC BY 4.0", "cc-by"),
        ("Photos are licensed under CC BY-SA 3.0", "cc-by-sa"),
        ("LICENSED UNDER CC BY-NC-SA 4.0", "cc-by-nc"),
        ("© 2031 Example Ltd. All Rights Reserved", "proprietary"),
    ],
)
def test_detects_license_family_in_reworded_notices(model, text, family):
    assert scan_license_notices(model, text) == [(0, family)]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Frobnitz License.",
        "The pub is licensed under the new alcohol act.",
        "An Apache helicopter flew over MIT.",
        "The general reserved all public comment on the rights issue.",
        "GNU",
    ],
)
def test_ignores_license_keywords_in_unrelated_text(model, text):
    assert scan_license_notices(model, text) == []


def test_scans_every_paragraph_of_long_text(model):
    text = (
        f"All rights reserved.\n{LONG_TEXT}\n\nMore.\nReleased under the ISC License."
    )
    assert scan_license_notices(model, text) == [(0, "proprietary"), (3, "isc")]


def test_handles_edge_case_rows(spark, model):
    operator = partial(licenses.scan_licenses, model=model)
    rows = run_on_edge_cases(spark, operator, "license_notices", "license")
    assert all(
        row.license == "unknown" and row.license_notices == [] for row in rows.values()
    )


def test_trains_on_empty_corpus(spark):
    model = licenses.train_license_model(make_documents(spark, []))
    assert scan_license_notices(model, "Released under the MIT License.") == [
        (0, "mit")
    ]
