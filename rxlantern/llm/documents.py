"""Document keys, and helpers for joining per-document results back to their rows.

``doc_id`` may be null or duplicated, so documents use a composite key of id and text hash. Rows
that match on both are the same document. Documents are ordered by id with nulls last, then by text
hash.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize

# Keys are fixed-width, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_KEYS = 500_000


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text: Column | str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def doc_key() -> Column:
    """Return the non-null struct key that identifies a document and defines its sort order."""
    has_no_id = col("doc_id").isNull().alias("has_no_id")
    return struct(has_no_id, doc_id(), xxhash64("text").alias("text_hash")).alias(
        "doc_key"
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to the non-key columns of ``results`` on ``doc_key``.

    A shuffle hash join builds on ``results``, so texts are shuffled once and never sorted. Any
    number of rows may share an id or have a null id. These skewed keys are detected by counting on
    the id column alone, then salted across tasks.
    """
    id_hash = temp_column_name()
    left_key = temp_column_name()
    right_key = temp_column_name()
    keyed_docs = docs.withColumns({id_hash: xxhash64(doc_id()), left_key: doc_key()})
    lookup = results.withColumn(id_hash, xxhash64("doc_key.doc_id"))
    lookup = lookup.withColumnRenamed("doc_key", right_key).hint("shuffle_hash")
    key_counts = materialize(keyed_docs.groupBy(id_hash).count().filter("count > 1"))
    keys_match = col(left_key) == col(right_key)
    joined = skew_aware_join(
        keyed_docs, lookup, [id_hash], left_key, how, key_counts, keys_match
    )
    return joined.drop(id_hash, left_key, right_key)


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``doc_keys``, keeping all columns."""
    return _filter_by_doc_key(docs, doc_keys, "left_anti")


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is in ``doc_keys``, keeping all columns."""
    return _filter_by_doc_key(docs, doc_keys, "left_semi")


def _filter_by_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_key``, broadcasting small key sets to avoid shuffling texts."""
    keys = materialize(doc_keys.select("doc_key"))
    key_col = temp_column_name()
    if keys.count() > MAX_BROADCAST_KEYS:
        return join_on_doc_key(docs, keys, how)
    return docs.join(broadcast(keys.toDF(key_col)), doc_key() == col(key_col), how)
