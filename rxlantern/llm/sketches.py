"""Document fingerprinting with bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles,
truncated to 63 bits so they sort correctly as Spark's signed longs. It is a uniform sample of the
shingles, and a sketch with fewer than ``k`` hashes contains all of them (Broder, "On the
Resemblance and Containment of Documents", 1997). Everything except sketch construction runs in
native Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from rxlantern.llm.documents import doc_id, temp_column_name
from rxlantern.llm.shingles import shingle_hashes
from rxlantern.llm.workers import as_bytes, map_texts
from rxlantern.operators.ranking import top_k_per_group

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches of ``k`` hashes. Estimation error is about ``1 / sqrt(k)``."""

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, merging chunk by chunk for long texts.

        Null texts and texts with no words produce an empty sketch. A text with fewer than
        ``shingle_words`` words is treated as a single shingle.
        """
        return map_texts(self._sketches, pa.list_(pa.int64()), text)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the exact sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Merge the ``sketch`` column within each group. Groups can be arbitrarily large.

        Each task emits at most ``k`` hashes per group. Null sketches are treated as empty.
        """
        hash_col = temp_column_name()
        rank_col = temp_column_name()
        hashes_df = df.select(*by, explode_outer("sketch").alias(hash_col)).distinct()
        bottom_k_df = top_k_per_group(
            hashes_df, by, [asc_nulls_last(hash_col)], self.k, rank_col
        )
        return bottom_k_df.groupBy(*by).agg(
            sort_array(collect_list(hash_col)).alias("sketch")
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts score 1."""
        union = self.merge(left, right)
        intersection = array_intersect(array_intersect(left, right), union)
        return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of shingles in ``part`` that are also in ``whole``.

        Only hashes within the range covered by the ``whole`` sketch are compared. The result is 1
        if ``part`` is empty, and null if it is so much smaller that it has no hashes in that range.
        """
        threshold = coalesce(get(whole, self.k - 1), lit(_MAX_HASH))
        num_comparable = size(F.filter(part, lambda value: value <= threshold))
        num_shared = size(array_intersect(part, whole))
        return when(size(part) == 0, 1.0).otherwise(
            try_divide(num_shared, num_comparable)
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Return the distinct shingle count: exact below ``k``, otherwise an unbiased estimate."""
        estimate = try_divide(
            lit((self.k - 1) * float(_MAX_HASH)), get(sketch, self.k - 1)
        )
        return coalesce(estimate, size(sketch).cast("double"))

    def _sketches(self, texts: pa.StringArray) -> pa.ListArray:
        sketches = [self._sketch(text) for text in as_bytes(texts)]
        offsets = np.cumsum([0, *map(len, sketches)])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(sketches).view(np.int64)
        )

    def _sketch(self, text: bytes) -> np.ndarray:
        bottom_k = np.empty(0, np.uint64)
        for hashes in shingle_hashes(text, self.shingle_words):
            merged = np.sort(np.concatenate([bottom_k, hashes >> 1]))
            bottom_k = merged[np.concatenate([[True], merged[1:] != merged[:-1]])][
                : self.k
            ]
        return bottom_k


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return each row's ``doc_id``, ``sketch`` and estimated ``distinct_shingles`` count.

    Sketches depend only on the text, so identical texts have identical sketches. Duplicate rows
    and rows with null ids are included, and null texts are treated as empty. Other columns are
    ignored, and empty input returns no rows.
    """
    sketches_df = docs.select(doc_id(), sketcher.sketch("text").alias("sketch"))
    return sketches_df.withColumn(
        "distinct_shingles", sketcher.distinct_shingles("sketch")
    )
