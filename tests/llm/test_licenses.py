"""Tests for the license scanner, using hand-computed cases and a reference edit distance.

The notices and their misspellings are synthetic test data.
"""

import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlantern.llm import licenses, queries
from rxlantern.llm.licenses import Notice, NoticeScanner
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
)

SCANNER = NoticeScanner(licenses.NOTICES)
EDITS = st.lists(
    st.tuples(st.integers(0, 14), st.integers(0, 1), st.text("ae x", max_size=1))
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ünder the MIT\n  License.", [(2, "MIT\n  License", "mit", 0)]),
        ("🙂 (Apahce-License)", [(1, "Apahce-License", "apache", 2)]),
        ("GNU Genera1 Publi cLicense", [(1, "Genera1 Publi cLicense", "gpl", 3)]),
        (
            "mit licence, MIT_LICENSE",
            [(0, "mit licence", "mit", 1), (2, "MIT_LICENSE", "mit", 0)],
        ),
        ("a apache license 2", [(1, "apache license", "apache", 0)]),
        ("Under CC BY-NC 4.0", [(1, "CC BY-NC", "cc-by-nc", 0)]),
        ("submit license plates, apache helicopters, public licenses", []),
        ("", []),
    ],
)
def test_scan_returns_expected_matches(text, expected):
    _, matches = SCANNER.scan(text.encode())
    assert [
        (m.word, text[m.start : m.end], m.label, m.edits) for m in matches
    ] == expected


@given(EDITS.map(lambda edits: edits[:4]), st.sampled_from(["", "a ", "x"]))
@settings(max_examples=1000, deadline=None)
def test_scan_reports_minimum_edit_distance_over_word_spans(edits, prefix):
    text = phrase = "apache license"
    for position, num_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + num_deleted :]
    tokens = f"{prefix}{text} e".split()
    spans = (
        " ".join(tokens[start:end])
        for start, end in combinations(range(len(tokens) + 1), 2)
    )
    min_distance = min(edit_distance(span, phrase) for span in spans)
    _, matches = NoticeScanner([Notice("apache", phrase, 2)]).scan(
        " ".join(tokens).encode()
    )
    assert [match.edits for match in matches] == (
        [min_distance] if min_distance <= 2 else []
    )


def test_rejects_invalid_notices():
    for notices in ([], [Notice("x", "ab", 2)], [Notice("x", "--")]):
        with pytest.raises(ValueError):
            NoticeScanner(notices)


def test_exact_citations_match_reference_sql(spark, medium):
    notices_df = queries.license_notices(spark, medium)
    exact_df = notices_df.drop("labels", "score")
    assert_matches_sql(exact_df, queries.EXACT_CITATIONS_SQL, medium)
    rows = notices_df.filter("labels != '' OR n_base > 0").collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows) and all(
        row.score for row in rows
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    rows_with_notice = [(None, f"{LONG_TEXT} mit licens")]
    scanned_df = licenses.scan_licenses(
        odd_docs.unionByName(make_documents_df(spark, rows_with_notice), True)
    )
    expected = [
        (
            key,
            len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")),
            [],
            0.0,
        )
        for key, text in EDGE_CASE_ROWS
    ]
    expected.append((None, 200_002, ["mit"], 1 - 1 / 11))
    assert to_sorted_tuples(scanned_df.drop("matches").collect()) == to_sorted_tuples(
        expected
    )
    assert licenses.scan_licenses(no_docs).count() == 0
