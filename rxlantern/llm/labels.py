"""Classifier label helpers: holdout folds, bounded sampling and the prediction column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from rxlantern.llm.documents import doc_id
from rxlantern.operators.sampling import take_smallest_by_hash
from rxlantern.runtime import materialize


def is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows of ``doc_id`` and binary ``label``.

    Rows with a null id or a label other than 0 or 1 are dropped. If an id has both labels, 1 takes
    precedence.
    """
    valid = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped = materialize(
        valid.groupBy(doc_id()).agg(F.max("label").cast("int").alias("label"))
    )
    return materialize(
        take_smallest_by_hash(deduped, xxhash64("doc_id"), max_rows, "doc_id")
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a ``predicted`` column: 1 if ``score`` is at least 0.5, otherwise 0."""
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
