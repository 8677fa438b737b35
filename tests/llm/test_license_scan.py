from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.alignment import GAP, MATCH, MISMATCH, banded_alignment
from reelhouse.llm.license_scan import TemplateIndex, scan_licenses, winnow
from reelhouse.llm.license_templates import Template, standard_templates
from reelhouse.llm.queries import document_licenses
from tests.llm.support import create_df, generate_words, records, read_sample_rows
from tests.support import assert_rows

TEMPLATES = standard_templates()
LETTERS = st.text("abc", max_size=14)
INDEX = TemplateIndex(TEMPLATES, min_coverage=0.7)
TEMPLATE_TEXTS = {
    (template.license, template.kind): template.text for template in TEMPLATES
}


def scan(text):
    return INDEX.scan(pa.array([text]))[0]


def make_filler_text(seed, length=40):
    return " ".join(generate_words(random.Random(seed), length))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 6))
def test_winnowing_selects_rightmost_minimum_per_window(hashes, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    expected = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    assert winnow(np.array(hashes), window_size).tolist() == sorted(expected)
    assert set(winnow(np.array(hashes), window_size + 1).tolist()) <= expected


@settings(database=None, deadline=None)
@given(LETTERS, LETTERS, st.integers(-9, 9), st.integers(0, 25))
def test_banded_alignment_matches_smith_waterman_within_band(
    pattern, text, min_diagonal, width
):
    scores = {}
    for i, pattern_char in enumerate(pattern):
        for j in range(
            max(i + min_diagonal, 0), min(i + min_diagonal + width + 1, len(text))
        ):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if pattern_char == text[j] else MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            scores[i, j] = max(diagonal_score, gap_score, 0)
    score, matches = banded_alignment(pattern, text, min_diagonal, min_diagonal + width)
    assert score == max(scores.values(), default=0) <= MATCH * len(matches)
    assert all(pattern[i] == text[j] for i, j in matches) and matches == sorted(
        set(matches)
    )


def test_detects_every_template_standalone_and_embedded_in_prose():
    for seed, template in enumerate(TEMPLATES):
        for text in (
            template.text,
            f"{make_filler_text(seed)} {template.text} {make_filler_text(-seed)}",
        ):
            (match,) = scan(text)
            assert match[:3] == (template.license, template.kind, 1.0)
            assert text[match.span_start : match.span_end] == template.text.rstrip("./")


def test_detects_edited_license_in_comment_with_partial_coverage():
    edited = TEMPLATE_TEXTS["BSD-3-Clause", "text"].replace(
        "the copyright holder", "Made Up Tools Ltd"
    )
    edited = edited.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ITS MAKER"
    ).lower()
    (match,) = scan("🙂 /*\n * " + edited.replace("\n", "\n * ") + "\n */")
    assert (match.license, match.span_start) == ("BSD-3-Clause", 8)
    assert 0.9 < match.coverage < 1 and match.matched_text.endswith("damage")


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "Shared under CC BY-NC-SA 4.0; art: CC BY 3.0.",
            ["CC-BY-NC-SA-4.0", "CC-BY-3.0"],
        ),
        ("under the GNU General Public License, version 7", ["GPL"]),
        ("under the Apache License, Version 1.1", []),
        ("She studied at MIT, and the license to drive reserved all her rights.", []),
        (TEMPLATE_TEXTS["MIT", "text"][:300], []),
        ("All rights reserved. " * 50, ["LicenseRef-all-rights-reserved"] * 50),
    ],
)
def test_distinguishes_similar_license_wordings(text, licenses):
    assert [match.license for match in scan(text)] == licenses


def test_matches_do_not_cross_document_boundaries():
    assert INDEX.scan(pa.array(["ends with all rights", "reserved at the start"])) == [
        [],
        [],
    ]


def test_handles_edge_case_rows_and_custom_templates(spark):
    # A fictional license.
    templates = [Template("House", "notice", "for use within the house only")]
    long_text = f"{make_filler_text(0, 200_000)} For use within the house only!"
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, long_text, 0),
        (3, long_text, 0),
        (None, "house", 0),
    ]
    documents_df = create_df(spark, "doc_id long, text string, licenses int", rows)
    scanned_df = scan_licenses(documents_df, templates=templates).select(
        "doc_id", "licenses.span_end"
    )
    assert_rows(
        scanned_df,
        [
            (1, []),
            (2, []),
            (3, [len(long_text) - 1]),
            (3, [len(long_text) - 1]),
            (None, []),
        ],
    )
    assert_rows(scan_licenses(documents_df.limit(0)), [])


def test_query_matches_substring_search(spark, sample_dir):
    phrases = {"MIT": "the MIT License", "CC-BY-NC-4.0": "CC BY-NC 4.0"}
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    results = records(document_licenses(spark, sample_dir))
    assert {row["doc_id"] for row in results} == set(texts)
    for license_id, phrase in phrases.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if phrase in text}
        assert expected_ids and expected_ids == {
            row["doc_id"] for row in results if row["license"] == license_id
        }
