"""Tests for license detection. All files, copyright holders and notices are synthetic."""

import math
import textwrap

import pytest

from coppice.llm.license_matching import LicenseMatcher
from coppice.llm.license_templates import GRANT_TEXTS, ALL_RIGHTS_RESERVED, TEMPLATES
from coppice.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.inventing import generate_text, with_conflicting_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"
MATCHER = LicenseMatcher()


def test_matches_every_template_in_wrapped_comment_with_surrounding_text():
    for name, template_text in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template_text, 60), " * ")
        match = MATCHER.best_match(
            f"/* Copyright 2020 Nobody\n{comment}\n */\n{generate_text(1, 200)}"
        )
        assert (match.license, match.cosine) == (name, pytest.approx(1)), template_text


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Distributed under the MIT licence.", "MIT"),
        (
            "This file is licensed under the GNU Lesser General Public License, version 3.",
            "LGPL-3.0",
        ),
        (
            f"(c) Nobody. All rights reserved.\n\n{GRANT_TEXTS['BSD-3-Clause'].replace('holder', 'Nobody')}",
            "BSD-3-Clause",
        ),
        ("(c) 2020 Nobody. ALL RIGHTS RESERVED.", ALL_RIGHTS_RESERVED),
        (
            "She lost her driving license and asked for permission to read up on her rights.",
            None,
        ),
        ("", None),
    ],
)
def test_matches_reworded_notices_and_ignores_incidental_keywords(text, expected):
    match = MATCHER.best_match(text)
    assert (match and match.license) == expected


def test_match_score_is_tf_idf_cosine_similarity():
    matcher = LicenseMatcher([("A", "licensed a"), ("B", "licensed b")], min_cosine=0.1)
    shared_idf = 1
    unique_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    # The input contains the terms "licensed", "a" (twice), "licensed a" and "a a".
    dot_product = shared_idf**2 + 2 * unique_idf**2 + unique_idf**2
    cosine = (
        dot_product
        / math.hypot(shared_idf, unique_idf, unique_idf)
        / math.hypot(shared_idf, 2 * unique_idf, unique_idf, unseen_idf)
    )
    assert matcher.best_match("Licensed a a")[:2] == ("A", pytest.approx(cosine))


def test_rejects_template_without_license_keyword():
    with pytest.raises(ValueError, match="no cue"):
        LicenseMatcher([("A", "Do as you like")])


def test_files_inherit_from_nearest_license_file(frame):
    mit = ("MIT", "inherited", "r/LICENSE")
    apache = ("Apache-2.0", "inherited", "r/lib/COPYING.md")
    files = [
        ("r/LICENSE", GRANT_TEXTS["MIT"], ("MIT", "own", "r/LICENSE")),
        ("r/a.py", "code", mit),
        ("r/a.py", "code", mit),
        ("/r//x/y/z/deep.py", None, mit),
        ("r/library/b.py", "", mit),
        (
            "r/x/own.py",
            f"{generate_text(1, 50_000)}\n# SPDX-License-Identifier: ISC",
            ("ISC", "own", "r/x/own.py"),
        ),
        (
            "r/lib/COPYING.md",
            GRANT_TEXTS["Apache-2.0"],
            ("Apache-2.0", "own", "r/lib/COPYING.md"),
        ),
        (
            "r/lib/licence",
            GRANT_TEXTS["Apache-2.0"],
            ("Apache-2.0", "own", "r/lib/licence"),
        ),
        ("r/lib/licensed.py", "code", apache),
        (
            "r/secret/LICENSE.txt",
            "Ask us first.",
            ("NOASSERTION", "own", "r/secret/LICENSE.txt"),
        ),
        ("r/secret/d.py", "code", ("NOASSERTION", "inherited", "r/secret/LICENSE.txt")),
        ("other/e.py", "code", (None, "none", None)),
        ("", "code", (None, "none", None)),
        (None, "code", (None, "none", None)),
        (None, GRANT_TEXTS["ISC"], ("ISC", "own", None)),
        *((f"r/lib/big/{n}.py", "code", apache) for n in range(600)),
    ]
    rows = [(n % 3 or None, path, text) for n, (path, text, _) in enumerate(files)]
    scanned = scan_licenses(
        with_conflicting_columns(frame(FILES_SCHEMA, rows)).selectExpr(
            "*", "1 AS license", "2 AS directory"
        )
    )
    assert_rows_equal(
        scanned.drop("cosine"),
        [(*row[:2], *expected) for row, (_, _, expected) in zip(rows, files)],
    )


def test_root_license_applies_to_all_files_and_empty_input_returns_no_rows(frame):
    scanned = scan_licenses(
        frame(
            FILES_SCHEMA,
            [(1, "UNLICENSE", GRANT_TEXTS["Unlicense"]), (2, "a/b", "code")],
        )
    )
    assert_rows_equal(
        scanned.where("doc_id = 2"),
        [(2, "a/b", "Unlicense", 1.0, "inherited", "UNLICENSE")],
    )
    assert scan_licenses(frame(FILES_SCHEMA, [])).collect() == []
