"""Tests for licence detection using digests of normalised text."""

from __future__ import annotations

import textwrap
from importlib import metadata

import pytest

from ordermill.llm.known_licenses import ALL_RIGHTS_RESERVED
from ordermill.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, write_files

# A fictional licence used only in these tests.
SAMPLE_LICENSE = """Copyright (c) 2001 Some Body
All rights reserved.

1. This license is for noncommercial use and study.
2. Keep the
copyright notice, see https://example.org.
"""


@pytest.fixture(scope="module")
def mit_text():
    """Return the MIT licence text that ships with pytest."""
    return next(
        file for file in metadata.files("pytest") if file.name == "LICENSE"
    ).read_text()


def test_license_matching_ignores_formatting_differences(spark, tmp_path, as_if_large):
    catalog = read_catalog(
        spark,
        write_files(
            tmp_path,
            {"Toy-1.0.txt": SAMPLE_LICENSE, "Toy-1.1": SAMPLE_LICENSE, "Nil": "-"},
        ),
    )
    reformatted = (
        "// © 1999-2020 Another One\r\n// a) THIS LICENCE is for non-commercial\r\n//    use & study!\r\n"
        "// * Keep the “copyright notice” – see <http://example.org>"
    )
    texts = [
        SAMPLE_LICENSE,
        reformatted,
        SAMPLE_LICENSE.replace("Keep", "Drop"),
        SAMPLE_LICENSE.split("copyright notice")[0],
        "",
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), catalog)
    assert_same_rows(
        scanned_df.select("doc_id", "whole_license"),
        enumerate(["Toy-1.0", "Toy-1.0", None, None, None]),
    )


def test_default_catalog_matches_full_texts_and_notices(spark, mit_text):
    rewrapped = "Copyright 2030 Nobody\n" + textwrap.fill(
        mit_text[mit_text.index("Permission") :], 30
    )
    expected = [
        (1, mit_text, "MIT", ["MIT"]),
        (2, rewrapped, "MIT", ["MIT"]),
        (3, mit_text.replace("without restriction", "with restrictions"), None, []),
        (
            4,
            f"{generate_text(30)}\n\n{rewrapped}\n\n{generate_text(30)}",
            None,
            ["MIT"],
        ),
        (
            5,
            f"{generate_text(200_000)}\nLicenced under CC BY-NC 4.0.\nAll rights reserved.",
            None,
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        (6, "# SPDX-License-Identifier: Apache-2.0\ncode", None, ["Apache-2.0"]),
        (7, "This is not released under the MIT License.", None, []),
        (8, "", None, []),
        (None, None, None, []),
    ]
    rows = [row[:2] for row in expected] + [expected[0][:2]]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        scanned_df.select("doc_id", "whole_license", "licenses"),
        [(row[0], *row[2:]) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
