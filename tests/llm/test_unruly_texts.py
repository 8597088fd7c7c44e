"""Test edge cases in crawled text: invalid UTF-8 and very long strings without spaces."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rxlantern.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality,
    queries,
    simhash,
    sketches,
    token_files,
    toxicity,
    warc,
)
from rxlantern.llm.characters import CHUNK_CHARS, hashed_words
from rxlantern.llm.tables import read_vocabulary
from rxlantern.runtime import create_local_df, resolve_output_dir
from tests.llm.corpus import make_documents_df, to_sorted_tuples, prose

# Synthetic encoding errors: an invalid byte, a truncated multibyte character and a Latin-1 letter.
INVALID_UTF8_ROWS = [
    (1, b"mit license \xff " + prose(1).encode()),
    (2, prose(2).encode() + b" \xe6\x9d"),
    (3, b"caf\xe9"),
]

SAMPLE_SUBWORDS = toxicity.SubwordVocabulary(np.arange(1, 1 << 22, 7))


def make_labels_df(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "doc_id % 2 AS label")


def stored_tokens(docs: DataFrame) -> DataFrame:
    output_dir = resolve_output_dir(docs.sparkSession, None)
    token_files.write_token_files(
        docs, output_dir, read_vocabulary(*queries.STREAM_TOKENIZER)
    )
    return token_files.read_token_files(docs.sparkSession, output_dir)


def packed_pieces(docs: DataFrame) -> DataFrame:
    return packing.pack(docs.coalesce(1), read_vocabulary(*queries.PACKING_TOKENIZER))


def overlaps_with_themselves(docs: DataFrame) -> DataFrame:
    return decontamination.contamination_report(docs, docs.toDF("item_id", "text"))


def toxicity_scores(docs: DataFrame) -> DataFrame:
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_labels_df(docs))
    )


@pytest.mark.parametrize(
    "operator",
    [
        stored_tokens,
        packed_pieces,
        overlaps_with_themselves,
        toxicity_scores,
        quality.describe,
        licenses.scan_licenses,
        line_dedup.deduplicate_lines,
        simhash.near_duplicate_groups,
        sketches.fingerprint_documents,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, operator):
    raw_df = create_local_df(
        spark, INVALID_UTF8_ROWS, "doc_id long, text binary"
    ).repartition(2)
    malformed_df = raw_df.selectExpr("doc_id", "string(text) AS text")
    sanitized_df = make_documents_df(
        spark,
        [(key, text.decode(errors="replace")) for key, text in INVALID_UTF8_ROWS],
        2,
    )
    assert (
        to_sorted_tuples(operator(malformed_df).collect())
        == to_sorted_tuples(operator(sanitized_df).collect())
        != []
    )


def test_malformed_page_is_archived_byte_for_byte(spark, tmp_path):
    exprs = "1", "'http://example.com/' || string(X'ff')", "string(X'3cff')"
    page_df = spark.range(1).selectExpr(*exprs).toDF("page_id", "url", "html")
    index_df = warc.write_archives(page_df, str(tmp_path))
    (record,) = warc.read_records(index_df, str(tmp_path)).collect()
    assert (record.url, record.payload) == ("http://example.com/%EF%BF%BD", b"<\xff")


@pytest.mark.parametrize("before", range(CHUNK_CHARS - 16, CHUNK_CHARS + 2))
def test_words_and_subwords_are_independent_of_chunk_boundaries(before):
    text = f"Élan,vitalité {'ab' * CHUNK_CHARS}c x"
    baseline = pa.array([text])
    shifted = pa.array(["." * before, text])
    expected = hashed_words(baseline)
    actual = hashed_words(shifted)
    assert (
        actual.hashes.tolist() == expected.hashes.tolist()
        and len(set(actual.hashes)) == 4
    )
    spans = list(zip(actual.starts, actual.ends, strict=True))
    assert spans == [word.span() for word in re.finditer(r"\w+", text)]
    np.testing.assert_equal(
        SAMPLE_SUBWORDS.bags(shifted)[1:], SAMPLE_SUBWORDS.bags(baseline)[1:]
    )


@pytest.mark.parametrize(
    "work", [hashed_words, toxicity.SubwordVocabulary(np.array([1])).bags]
)
def test_peak_memory_is_bounded_for_very_long_word(work):
    work(pa.array(["tables that are built once"]))
    texts = pa.array(["0123456789abcdef" * 250_000])
    tracemalloc.start()
    try:
        work(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes
