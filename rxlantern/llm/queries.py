"""Queries that run each corpus operator on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    crc32,
    format_string,
    size,
    sort_array,
)

from rxlantern.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality,
    simhash,
    sketches,
    token_files,
    toxicity,
    warc,
)
from rxlantern.llm.labels import is_held_out
from rxlantern.llm.tables import read_labels, read_table, read_vocabulary
from rxlantern.runtime import resolve_output_dir

# (tokenizer file, end-of-document token id)
STREAM_TOKENIZER = ("word_bpe_49k.json", 2)
PACKING_TOKENIZER = ("byte_bpe_50k.json", 0)

# (number of folds, index of the fold held out from training)
TOXICITY_TEST_FOLD = (5, 0)
QUALITY_TEST_FOLD = (3, 1)

# DuckDB reference query for the exact-match part of ``license_notices``. Tests compare against it.
EXACT_CITATIONS_SQL = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one,
               unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM worded
    ), cited AS (
        SELECT doc_id, place, if(one = 'general', 'gpl', one) AS name FROM placed
        WHERE one IN ('mit', 'apache') AND two = 'license'
           OR one = 'general' AND two = 'public' AND three = 'license'
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           ifnull(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
    FROM worded LEFT JOIN cited USING (doc_id)
    GROUP BY doc_id, n_words
"""


def token_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to range-coded token files, then read them back with checksums."""
    tokens_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    vocabulary = read_vocabulary(*STREAM_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokens_dir, vocabulary
    )
    tokens_df = token_files.read_token_files(spark, tokens_dir)
    return tokens_df.select("doc_id", "start", "n_tokens", _ids_crc32())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    vocabulary = read_vocabulary(*PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack(read_table(spark, data_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line passages removed."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled ``docs`` outside the test fold."""
    labels = read_labels(spark, data_dir, "toxic").filter(
        ~is_held_out(*TOXICITY_TEST_FOLD)
    )
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    held_out = is_held_out(*TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC archives, then read the records back."""
    archives_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archives_dir)
    return warc.read_records(index, archives_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated distinct shingle count."""
    return sketches.fingerprint_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those in the held-out fold."""
    held_out = is_held_out(*QUALITY_TEST_FOLD)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license notices. ``base`` means exact ``LICENSE_NAMES`` matches."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    names = [notice.phrase for notice in licenses.LICENSE_NAMES]
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(names)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
