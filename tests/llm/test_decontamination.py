"""Tests that spaced seeds find the same overlaps as a brute-force comparison of all windows."""

import re
from itertools import combinations

import numpy as np
import pytest

from rxlantern.llm import decontamination, queries
from rxlantern.llm.decontamination import SpacedSeeds, contamination_report
from rxlantern.llm.tables import read_table
from rxlantern.runtime import create_local_df
from tests.events import capture_spark_events
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    read_texts_by_id,
    words,
)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def substitute_words(passage: list[str], positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


def get_contaminated_ids(docs_df, benchmark_df, scheme=SpacedSeeds()) -> set[int]:
    report_df = contamination_report(docs_df, benchmark_df, scheme)
    return {row.doc_id for row in report_df.filter("contaminated").collect()}


def overlaps_by_brute_force(doc_text: str, item_text: str) -> bool:
    doc_hashes, item_hashes = (
        [hash(w) for w in re.findall(r"[^\W_]+", text.lower())]
        for text in (doc_text, item_text)
    )
    if min(len(doc_hashes), len(item_hashes)) < 13:
        return False
    match_matrix = np.equal.outer(doc_hashes, item_hashes).astype(np.int8)
    num_rows = len(doc_hashes) - 12
    num_cols = len(item_hashes) - 12
    return (
        sum(match_matrix[i : i + num_rows, i : i + num_cols] for i in range(13)).max()
        >= 11
    )


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_tolerates_at_most_two_substitutions(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", broadcast_words)
    item_words = words(1, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (i, f"{prose(i + 2, 20)} {substitute_words(item_words, e)} end")
        for i, e in enumerate(edits)
    ]
    actual = get_contaminated_ids(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(item_words))]),
    )
    assert actual == {i for i, positions in enumerate(edits) if len(positions) <= 2}


def test_overlaps_are_merged_with_offsets_into_original_text(spark):
    item_words = words(1, 40)
    quoted = ", “".join(substitute_words(item_words, range(4, 38, 7)).upper().split())
    text = f"İ🙂 {prose(2)} {quoted}. {prose(3)} {' '.join(item_words)}"
    docs_df = make_documents_df(spark, [(1, text)])
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item_words))])
    (row,) = contamination_report(docs_df, benchmark_df).collect()
    actual = [(o.item_id, text[o.start : o.end], o.n_words) for o in row.overlaps]
    assert actual == [(7, quoted, 40), (7, " ".join(item_words), 40)]


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_drop_contaminated_avoids_join_explosion_on_templated_items(
    spark, tmp_path, monkeypatch, uncoalesced, broadcast_words
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", broadcast_words)
    template, count = words(1, 13), 300
    benchmark_df = make_benchmark_df(
        spark, [(i, " ".join([*template[:12], f"x{i}"])) for i in range(count)]
    )
    # Documents with odd IDs also share a seed with every item, but differ from each in three words.
    rows = [
        (key, substitute_words(template, [0, 4] if key % 2 else [0]))
        for key in range(count)
    ]
    clean_rows = []

    def collect_clean_rows() -> None:
        clean_rows.extend(
            decontamination.drop_contaminated(
                make_documents_df(spark, rows), benchmark_df
            ).collect()
        )

    output_row_counts = [
        int(metric["Value"])
        for event in capture_spark_events(spark, tmp_path, collect_clean_rows)
        for metric in event.get("Stage Info", {}).get("Accumulables", [])
        if metric["Name"] == "number of output rows"
    ]
    assert to_sorted_tuples(clean_rows) == rows[1::2]
    assert count <= max(output_row_counts) < 50 * count


def test_handles_short_items_and_document_boundaries(spark):
    long_item = words(1, 14)
    short_item = words(2, 9)
    tiny_item = words(3, 7)
    rows = [
        (1, " ".join(long_item[:7])),
        (2, " ".join(long_item[7:])),
        (3, substitute_words(short_item, [4])),
        (4, substitute_words(short_item, [2, 6])),
        (5, " ".join(tiny_item)),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (i, " ".join(item))
            for i, item in enumerate([long_item, short_item, tiny_item])
        ],
    )
    assert get_contaminated_ids(
        make_documents_df(spark, rows, 1).sortWithinPartitions("doc_id"), benchmark_df
    ) == {3}


def test_corpus_overlaps_match_brute_force(spark, small):
    items = read_table(spark, small, "benchmark").collect()
    expected = {
        doc_id: {
            item.item_id for item in items if overlaps_by_brute_force(text, item.text)
        }
        for doc_id, text in read_texts_by_id(small).items()
    }
    report_rows = queries.benchmark_overlaps(spark, small).collect()
    assert {
        row.doc_id: {o.item_id for o in row.overlaps} for row in report_rows
    } == expected
    assert any(expected.values()) and all(
        r.contaminated == bool(r.overlaps) for r in report_rows
    )


def test_handles_edge_case_rows(spark, odd_docs):
    rows = [
        (1, LONG_TEXT[-200:]),
        (1, LONG_TEXT[-200:]),
        (None, prose(2)),
        (2, None),
        (3, ""),
    ]
    benchmark_df = make_benchmark_df(spark, rows).selectExpr(
        "*", "1 AS seed", "2 AS words", "3 AS doc_key"
    )
    contaminated_texts = (LONG_TEXT, prose(2))
    report_rows = contamination_report(odd_docs, benchmark_df).collect()
    actual = to_sorted_tuples((row.doc_id, len(row.overlaps)) for row in report_rows)
    assert actual == to_sorted_tuples(
        (doc_id, int(text in contaminated_texts)) for doc_id, text in EDGE_CASE_ROWS
    )
    clean_df = decontamination.drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.dtypes == odd_docs.dtypes
    expected = to_sorted_tuples(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )
    assert to_sorted_tuples(clean_df.select("doc_id", "text").collect()) == expected


def test_handles_empty_tables(spark, no_docs):
    assert (
        get_contaminated_ids(
            make_documents_df(spark, [(1, prose(1))]), make_benchmark_df(spark, [])
        )
        == set()
    )
    assert (
        contamination_report(no_docs, make_benchmark_df(spark, [(1, prose(1))])).count()
        == 0
    )


def test_rejects_scheme_with_substitutions_in_half_the_window():
    with pytest.raises(ValueError):
        SpacedSeeds(window=10, substitutions=5)
