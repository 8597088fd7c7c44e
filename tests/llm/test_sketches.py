"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from rxlantern.llm import queries
from rxlantern.llm.sketches import BottomK, sketch_to_hex, fingerprint_documents
from rxlantern.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    read_texts_by_id,
    words,
)
from tests.llm.test_simhash import reference_shingle_hashes


def shingle_set(text: str | None) -> set[int]:
    return {value >> 1 for value in reference_shingle_hashes(text, 5)}


def collect_sketch_estimates(spark, sketcher: BottomK, pairs: list[tuple]) -> list:
    pairs_df = create_local_df(spark, pairs, "one string, other string").coalesce(1)
    sketches_df = pairs_df.select(
        sketcher.sketch("one").alias("a"), sketcher.sketch("other").alias("b")
    )
    return sketches_df.select(
        sketcher.resemblance("a", "b"),
        sketcher.containment("a", "b"),
        sketcher.distinct_shingles("a"),
        sketcher.merge("a", "b"),
    ).collect()


@pytest.mark.parametrize(("size", "error"), [(100, 0), (5000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, size, error
):
    tokens = words(1, 2 * size)
    starts = [0, size // 10, size // 2, size]
    pairs = [(" ".join(tokens[:size]), " ".join(tokens[start:])) for start in starts]
    for pair, actual in zip(
        pairs, collect_sketch_estimates(spark, BottomK(256), pairs), strict=True
    ):
        left, right = map(shingle_set, pair)
        assert actual[0] == pytest.approx(
            len(left & right) / len(left | right), abs=error
        )
        assert actual[1] == pytest.approx(len(left & right) / len(left), abs=error)
        assert actual[2] == pytest.approx(len(left), rel=error)
        assert actual[3] == sorted(left | right)[:256]


def test_estimates_handle_empty_texts_and_undefined_containment(spark):
    pairs = [(None, ""), ("", "a"), ("a", None), ("A  b", "a b"), ("a", prose(1, 5000))]
    actual = [
        tuple(row)[:3] for row in collect_sketch_estimates(spark, BottomK(8), pairs)
    ]
    assert actual == [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, None, 1)]


def test_merge_by_returns_sketch_of_shingle_union_per_group(spark):
    sketcher = BottomK(16)
    rows = [*((key % 2, prose(key % 30)) for key in range(90)), (None, "")]
    sketches_df = make_documents_df(spark, rows).withColumn(
        "sketch", sketcher.sketch("text")
    )
    expected = {
        group: sorted(
            set().union(*(shingle_set(text) for key, text in rows if key == group))
        )[:16]
        for group in (0, 1, None)
    }
    assert dict(sketcher.merge_by(sketches_df, ["doc_id"]).collect()) == expected


def test_corpus_sketches_match_reference(spark, small):
    actual_df = queries.document_sketches(spark, small).select(
        "doc_id", sketch_to_hex("sketch")
    )
    assert dict(actual_df.collect()) == {
        doc_id: "".join(f"{value:016X}" for value in sorted(shingle_set(text))[:128])
        for doc_id, text in read_texts_by_id(small).items()
    }


def test_fingerprint_documents_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual_df = fingerprint_documents(odd_docs).filter(col("distinct_shingles") >= 0)
    expected = to_sorted_tuples(
        (doc_id, sorted(shingle_set(text))[:128]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(actual_df.select("doc_id", "sketch").collect()) == expected
    assert fingerprint_documents(no_docs).count() == 0
