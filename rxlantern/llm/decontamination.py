"""Detect benchmark contamination in training texts using spaced-seed hashing.

Texts are compared word by word, ignoring case and punctuation. A text window overlaps a benchmark
item if it matches one of the item's windows with at most a few word substitutions. A seed is the
hash of a window under a mask that ignores some of its positions. For any allowed set of
substitutions, at least one mask ignores all of them, so joining on seeds has no false negatives.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    size,
    sort_array,
    struct,
    zip_with,
)

from rxlantern.llm.characters import WordBatch, hashed_words, mix64
from rxlantern.llm.documents import (
    doc_id,
    doc_key,
    join_on_doc_key,
    text_or_empty,
    exclude_documents,
)
from rxlantern.llm.workers import chunk_bounds, map_batches
from rxlantern.operators.skew import skew_aware_join, join_on_keys
from rxlantern.runtime import materialize

# Broadcast the benchmark seeds if their windows total at most this many 8-byte word hashes.
MAX_BROADCAST_WORDS = 2_000_000

# The Bloom filter uses one byte per slot and 256 slots per benchmark seed, capped at 64 MB.
_EXTRA_SLOT_BITS = 8
_MAX_SLOT_BITS = 26

_WINDOWS_PER_STEP = 1 << 14
_WINDOW_FIELDS = {
    "position": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "words": pa.list_(pa.int64()),
    "seeds": pa.list_(pa.int64()),
}
_DOC_KEY = pa.struct(
    {"has_no_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed scheme that matches ``window`` words with up to ``substitutions`` mismatches.

    A shorter item must match in full, with proportionally fewer substitutions. Items shorter than
    ``min_words`` are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if (
            not 0 <= 2 * self.substitutions < self.window
            or not 2 <= self.min_words <= self.window
        ):
            raise ValueError(
                "Need 2 <= min_words <= window, and under half of it substituted"
            )

    def groups(self, width: int) -> list[range]:
        """Split a window's positions round-robin into (allowed substitutions + 2) groups.

        Each mask keeps two groups and ignores the rest. For 13 words, the six masks are
        ``##--##--##--#``, ``#-#-#-#-#-#-#``, ``#--##--##--##``, ``-##--##--##--``,
        ``-#-#-#-#-#-#-`` and ``--##--##--##-``.
        """
        n_groups = width * self.substitutions // self.window + 2
        return [range(start, width, n_groups) for start in range(n_groups)]

    def seeds(self, words: np.ndarray, width: int) -> np.ndarray:
        """Return a seed matrix with one row per mask and one column per window position."""
        n_windows = len(words) - width + 1
        factors = mix64(np.arange(width) + (width << 32)) | 1
        group_sums = [
            sum(
                words[offset : offset + n_windows] * factors[offset] for offset in group
            )
            for group in self.groups(width)
        ]
        return np.stack(
            [first + second for first, second in combinations(group_sums, 2)]
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find every text span that overlaps an item of ``benchmark`` (``item_id``, ``text``).

    Returns one row per ``doc_key``, ``item_id`` and span. Each span is ``n_words`` long and covers
    the character offsets from ``start`` up to ``end``. Overlapping or adjacent windows that match
    the same item are merged.
    """
    matches = _match_windows(docs, benchmark, scheme, "inner")
    window_spec = Window.partitionBy("doc_key", "item_id").orderBy("position", "after")
    prev_max_end = F.max("after").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.selectExpr(
            "doc_key",
            "item_id",
            "position",
            "position + size(words) AS after",
            "start",
            "end",
        )
        .distinct()
        .withColumn("opens_stretch", col("position") > prev_max_end)
        .withColumn("stretch", count_if("opens_stretch").over(window_spec))
        .groupBy("doc_key", "item_id", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("after") - F.min("position")).alias("n_words"),
        )
        .drop("stretch")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``overlaps`` sorted by item.

    Null and empty texts are clean, and null or empty items match nothing. Every input row produces
    an output row, including duplicates and rows with a null id. Duplicate items count once, and
    items with a null id are treated as one item. Other columns are ignored. Empty input produces no
    rows, and an empty benchmark marks every row as clean.
    """
    overlap = struct("item_id", "start", "end", "n_words")
    overlaps_by_doc = materialize(
        find_overlaps(docs, benchmark, scheme)
        .groupBy("doc_key")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    return join_on_doc_key(
        docs.select(doc_id(), "text"), overlaps_by_doc, "left"
    ).select(
        "doc_id",
        isnotnull("overlaps").alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that ``contamination_report`` marks as clean, keeping all columns.

    One match is enough to flag a window, so a semi join avoids fan-out on text many items share.
    """
    matches = _match_windows(docs, benchmark, scheme, "left_semi")
    return exclude_documents(docs, matches.select("doc_key").distinct())


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds, how: str
) -> DataFrame:
    """Join document windows to benchmark windows that share a seed and enough words.

    Texts are hashed without a shuffle, and only windows with a seed that passes the benchmark's
    Bloom filter reach the join.
    """
    items = benchmark.select(col("item_id").cast("long"), text_or_empty())
    item_seeds = materialize(
        _extract_seeded_windows(
            items, pa.int64(), partial(_select_benchmark_seeds, scheme)
        )
        .select("item_id", col("words").alias("item_words"), "seed")
        .distinct()
    )
    n_seeds, widths = item_seeds.agg(
        count("*"), collect_set(size("item_words"))
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    selector = partial(_select_candidate_seeds, scheme, widths, bloom_filter)
    windows = _extract_seeded_windows(
        docs.select(doc_key(), text_or_empty()), _DOC_KEY, selector
    )
    mismatches = array_remove(
        zip_with("words", "item_words", lambda a, b: a != b), False
    )
    is_match = (col("words") == col("item_words")) | (
        size(mismatches) * scheme.window <= size("words") * scheme.substitutions
    )
    if n_seeds * scheme.window <= MAX_BROADCAST_WORDS:
        return join_on_keys(windows, broadcast(item_seeds), ["seed"], how, is_match)
    salt_key = struct("doc_key", "position")
    return skew_aware_join(
        materialize(windows), item_seeds, ["seed"], salt_key, how, condition=is_match
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a single-hash Bloom filter: a seed's low bits select a byte, its top three a bit."""
    slots = np.zeros(
        1 << min(n_seeds.bit_length() + _EXTRA_SLOT_BITS, _MAX_SLOT_BITS), np.uint8
    )
    # Aggregate eight bytes per row in Spark, so the driver collects at most twice the filter size.
    bitmasks = (
        item_seeds.groupBy(expr(f"(seed & {len(slots) - 1}) div 8"))
        .agg(
            expr(
                "bit_or(shiftleft(1L, int((seed & 7) * 8 + shiftrightunsigned(seed, 61))))"
            )
        )
        .toArrow()
    )
    slots.view("<i8")[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return slots


class _SeedSelection(NamedTuple):
    """Seeds for windows of one width, each paired with the index of its window's first word."""

    width: int
    firsts: np.ndarray
    seeds: np.ndarray


_SeedSelector = Callable[[WordBatch], Iterator[_SeedSelection]]


def _extract_seeded_windows(
    texts: DataFrame, key_type: pa.DataType, choose: _SeedSelector
) -> DataFrame:
    """Return one row per selected window and ``seed``, keyed by the first column of ``texts``."""
    schema = pa.schema({texts.columns[0]: key_type, **_WINDOW_FIELDS})
    windows = map_batches(texts, partial(_emit_windows, choose, schema), schema)
    return windows.withColumn("seed", explode("seeds")).drop("seeds")


def _select_benchmark_seeds(
    scheme: SpacedSeeds, words: WordBatch
) -> Iterator[_SeedSelection]:
    """Yield all seeds of the benchmark items. A short item is a single window of its own length."""
    widths = np.minimum(np.bincount(words.rows), scheme.window)[words.rows]
    for width in np.unique(widths[widths >= scheme.min_words]).tolist():
        seeds = scheme.seeds(words.hashes, width)
        starts = np.flatnonzero(widths[: seeds.shape[1]] == width)
        yield _SeedSelection(
            width, np.tile(starts, len(seeds)), seeds[:, starts].ravel()
        )


def _select_candidate_seeds(
    scheme: SpacedSeeds, widths: Sequence[int], admitted: Broadcast, words: WordBatch
) -> Iterator[_SeedSelection]:
    """Yield the training text seeds that pass the broadcast Bloom filter ``admitted``."""
    slots, step = admitted.value, _WINDOWS_PER_STEP
    for width in widths:
        for start in range(0, len(words.hashes) - width + 1, step):
            seeds = scheme.seeds(words.hashes[start : start + step + width - 1], width)
            slot_bits = slots.take(seeds.view(np.int64).ravel() & (len(slots) - 1))
            hit_idx = np.flatnonzero(slot_bits != 0)
            hit_idx = hit_idx[
                slot_bits[hit_idx] >> (seeds.take(hit_idx) >> 61) & 1 == 1
            ]
            yield _SeedSelection(
                width, start + hit_idx % seeds.shape[1], seeds.take(hit_idx)
            )


def _emit_windows(
    choose: _SeedSelector, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row of word hashes and selected seeds for each window contained in a single text."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"]):
            words = hashed_words(batch["text"][start:end])
            for width, starts, seeds in choose(words):
                valid_idx = np.flatnonzero(
                    words.rows[starts] == words.rows[starts + width - 1]
                )
                if not len(valid_idx):
                    continue
                valid_idx = valid_idx[np.argsort(starts[valid_idx], kind="stable")]
                window_starts, seed_offsets = np.unique(
                    starts[valid_idx], return_index=True
                )
                window_hashes = words.hashes[window_starts[:, None] + np.arange(width)]
                columns = [
                    batch[0]
                    .take(start + words.rows[window_starts])
                    .cast(schema[0].type),
                    window_starts - words.rows.searchsorted(words.rows[window_starts]),
                    words.starts[window_starts],
                    words.ends[window_starts + width - 1],
                    _to_list_array(
                        np.arange(len(window_starts)) * width, window_hashes.ravel()
                    ),
                    _to_list_array(seed_offsets, seeds[valid_idx]),
                ]
                yield pa.record_batch(columns, schema=schema)


def _to_list_array(offsets: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(offsets, len(hashes)), hashes.view(np.int64)
    )
