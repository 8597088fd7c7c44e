"""Tests for line-window deduplication, using hand-computed cases and a reference implementation."""

from rxlantern.llm import line_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    read_texts_by_id,
)


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    seen_windows, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return result


def test_removes_expected_line_spans(spark):
    cases = {
        1: ("a/b/c/d", "a/b/c/d", []),
        2: ("x/a/b/c/d/y", "x/y", [(1, 4)]),
        3: ("a/b/z/c/d", "a/b/z/c/d", []),
        4: ("p/q/r/s/p/q/r", "p/q/r/s", [(4, 6)]),
        5: ("a/b/c/p/q/r/k/b/c/d", "k", [(0, 5), (7, 9)]),
        6: ("m// a\r/b//c\t//n", "m///n", [(2, 5)]),
        7: ("e/e/e/e/e", "e", [(1, 4)]),
        8: ("/////", "/////", []),
        9: ("A/B/C", "A/B/C", []),
        10: ("a/b/c", "", [(0, 2)]),
    }
    docs_df = make_documents_df(
        spark, [(key, case[0].replace("/", "\n")) for key, case in cases.items()]
    )
    result_rows = line_dedup.deduplicate_lines(docs_df).collect()
    assert len(result_rows) == len(cases)
    for row in result_rows:
        input_text, expected_text, expected_spans = cases[row.doc_id]
        assert (row.text.replace("\n", "/"), row.removed_spans) == (
            expected_text,
            expected_spans,
        )
        assert row.n_lines == input_text.count("/") + 1
        assert row.n_removed == sum(last - first + 1 for first, last in expected_spans)


def test_corpus_dedup_matches_reference_implementation(spark, medium):
    actual = dict(
        queries.deduplicated_lines(spark, medium).select("doc_id", "text").collect()
    )
    assert (
        actual
        == reference_line_dedup(read_texts_by_id(medium))
        != read_texts_by_id(medium)
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark, uncoalesced):
    texts = {key: f"{prose(key, 10)}\n{prose(0, 60)}\n{key}" for key in range(1, 1500)}
    deduped_df = line_dedup.drop_duplicate_lines(
        make_documents_df(spark, texts.items())
    )
    assert dict(deduped_df.collect()) == reference_line_dedup(texts)


def test_handles_edge_case_rows(odd_docs, no_docs):
    duplicate_rows = [(9, prose(1)), (None, prose(2))]
    expected = [
        (key, "" if (key, text) in duplicate_rows else text)
        for key, text in EDGE_CASE_ROWS
    ]
    deduped_df = line_dedup.deduplicate_lines(odd_docs).select("doc_id", "text")
    assert to_sorted_tuples(deduped_df.collect()) == to_sorted_tuples(expected)
    filtered_df = line_dedup.drop_duplicate_lines(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text", "spans").collect()
    ) == to_sorted_tuples(
        (*row, "spans") for row in EDGE_CASE_ROWS if row not in duplicate_rows
    )
    assert line_dedup.deduplicate_lines(no_docs).count() == 0
