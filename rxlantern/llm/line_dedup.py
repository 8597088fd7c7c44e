"""Line-level deduplication of passages across a corpus, using sliding windows of lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rxlantern.llm.documents import doc_id, doc_key, join_on_doc_key, temp_column_name
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize

WINDOW_LINES = 3

_WHITESPACE = " \t\r\n\f\v"


def find_duplicate_spans(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the line ``spans`` to remove per ``doc_key`` (0-based, ``first`` through ``last``).

    A sliding window covers ``window_lines`` consecutive non-blank lines, each trimmed before
    comparison. Among identical windows, only the first in the corpus is kept, ordered by document
    and then by position. Lines covered by the remaining windows are merged into spans, so the first
    occurrence of any line is always preserved.
    """
    windows = materialize(_hash_line_windows(docs, window_lines))
    position = struct("doc_key", "first")
    join_keys = ["hash", "second_hash"]
    duplicate_hashes = materialize(
        windows.groupBy(*join_keys)
        .agg(F.min(position).alias("original"), count("*").alias("count"))
        .filter("count > 1")
    )
    duplicates = skew_aware_join(
        windows, duplicate_hashes, join_keys, position, sizes=duplicate_hashes
    ).filter(position > col("original"))
    # Both bounds increase within a document, so a gap after the previous window starts a new span.
    window_spec = Window.partitionBy("doc_key").orderBy("first")
    is_span_start = col("first") > lag("last", default=-2).over(window_spec) + 1
    return (
        duplicates.select("doc_key", "first", "last")
        .distinct()
        .withColumn("opens_span", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens_span").over(window_spec))
        .groupBy("doc_key", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("spans"))
    )


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with the ``find_duplicate_spans`` spans removed.

    Also reports ``n_lines`` (before removal), ``n_removed`` and ``removed_spans``. Null text stays
    null and has zero lines; text shorter than a window is unchanged. Rows with the same id and text
    are treated as one document and get the same result. Rows with a null id sort last in the
    corpus. Other columns are ignored, and empty input returns no rows.
    """
    df, spans_col = _with_duplicate_spans(docs.select(doc_id(), "text"), window_lines)
    removed_spans = coalesce(spans_col, array())
    return df.select(
        "doc_id",
        _remove_spans(spans_col).alias("text"),
        coalesce(array_size(_split_lines()), lit(0)).cast("long").alias("n_lines"),
        aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.last - span.first + 1,
        ).alias("n_removed"),
        removed_spans.alias("removed_spans"),
    )


def drop_duplicate_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all columns of ``docs``.

    Rows left with only whitespace are dropped. Rows that were already null or blank are kept.
    """
    df, spans_col = _with_duplicate_spans(docs, window_lines)
    has_content = btrim("text", lit(_WHITESPACE)) != ""
    deduplicated = df.withColumn("text", _remove_spans(spans_col))
    return deduplicated.filter(isnull(spans_col) | has_content).drop(spans_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's ``first`` and ``last`` line and a 128-bit hash split over two columns."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = xxhash64(btrim(line, lit(_WHITESPACE)))
        return struct(line_number.alias("number"), digest.alias("digest"))

    def hash_window(start: Column) -> Column:
        hashed_lines = [col("lines")[start + offset] for offset in range(window_lines)]
        digests = [line.digest for line in hashed_lines]
        return struct(
            hashed_lines[0].number.alias("first"),
            hashed_lines[-1].number.alias("last"),
            xxhash64(*digests).alias("hash"),
            xxhash64(lit(1), *digests).alias("second_hash"),
        )

    blank_hash = xxhash64(lit(""))
    lines = F.filter(
        transform(_split_lines(), hash_line), lambda line: line.digest != blank_hash
    )
    last_start = size("lines") - window_lines
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return docs.select(doc_key(), lines.alias("lines")).select(
        "doc_key", inline(transform(starts, hash_window))
    )


def _with_duplicate_spans(docs: DataFrame, window_lines: int) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary column of duplicate spans (null if none), and its name."""
    spans_col = temp_column_name()
    spans = materialize(find_duplicate_spans(docs, window_lines)).withColumnRenamed(
        "spans", spans_col
    )
    return join_on_doc_key(docs, spans, "left"), spans_col


def _remove_spans(spans_col: str) -> Column:
    """Rebuild the text from the lines outside the spans."""
    starts = array_prepend(transform(spans_col, lambda span: span.last + 1), 0)

    def join_remaining_lines(lines: Column) -> Column:
        ends = array_append(col(spans_col).first, size(lines))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(gaps), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per gap.
    deduplicated_text = transform(array(_split_lines()), join_remaining_lines)[0]
    return when(isnull(spans_col), col("text")).otherwise(deduplicated_text)
