"""Near-duplicate detection using SimHash and BK-trees.

Fingerprints are deduplicated first, so any number of exact copies costs a single node. Distinct
fingerprints are sharded so that any pair within the Hamming radius shares at least one shard. Each
shard is indexed as a BK-tree and probed with its own fingerprints, and the resulting edges are
grouped into connected components.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from rxlantern.llm.bktree import BKTree
from rxlantern.llm.components import connected_components
from rxlantern.llm.documents import (
    doc_key,
    keep_documents,
    temp_column_name,
    exclude_documents,
)
from rxlantern.llm.shingles import shingle_hashes
from rxlantern.llm.workers import as_bytes, map_batches, map_columns, map_texts
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize, get_shuffle_partitions

SHARD_SIZE = 4096

# Trees use 16 bytes per node. They are broadcast up to this total node count and shuffled above it.
MAX_BROADCAST_NODES = 1_000_000

_BITS = 64
_PROBE_BLOCKS_PER_SHARD = 16
_EDGE_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits that are set in more than half of its shingle hashes.

    Every occurrence of a shingle is counted. Null texts and texts with no words hash to zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), pa.int64(), text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Fingerprints match within a Hamming distance of ``max_distance``, and grouping is transitive.
    Texts with no words share fingerprint zero and are matched normally. Duplicate rows are
    preserved. A row with a null id gets its group's id, which is null only if all ids in the group
    are null. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = _group_near_duplicates(docs, shingle_words, max_distance)
    component_id = coalesce("leader", "doc_key").doc_id.alias("component_id")
    return groups_df.select("doc_key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the lowest id is kept. Ties are broken by the lowest text hash and then, for rows
    with the same id and text, by the sort order of their JSON representation.
    """
    grouped_df = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "leader IS NOT NULL"
    )
    key_counts_df = materialize(grouped_df.groupBy("doc_key", "leader").count())
    unique_df = exclude_documents(
        docs, key_counts_df.filter("doc_key != leader OR count > 1")
    )
    duplicate_keys_df = key_counts_df.filter("doc_key = leader AND count > 1")
    if not duplicate_keys_df.count():
        return unique_df
    row_struct = struct("*")
    row_col = temp_column_name()
    duplicates_df = keep_documents(docs, duplicate_keys_df).select(
        doc_key(), row_struct.alias(row_col)
    )
    deduped_df = duplicates_df.groupBy("doc_key").agg(
        min_by(row_col, to_json(row_col)).alias(row_col)
    )
    return unique_df.union(deduped_df.select(f"{row_col}.*"))


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``left``/``right`` edges that connect all fingerprints within ``radius`` bits.

    The ``fingerprint`` values must be distinct and materialized. Matches are reduced locally to a
    spanning forest, so a dense cluster of fingerprints does not emit every pair.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must lie between 0 and {_BITS - 1}")
    bucketed_df = _assign_buckets(fingerprints_df, radius, shard_size)
    num_nodes = bucketed_df.count()
    shard_id = pmod(
        xxhash64("mask", "bits"), lit(max(1, math.ceil(num_nodes / shard_size)))
    )
    sharded_df = bucketed_df.select(shard_id.alias("shard"), "fingerprint")
    fingerprints_agg = collect_list("fingerprint").alias("fingerprints")
    trees_df = materialize(
        sharded_df.groupBy("shard")
        .agg(fingerprints_agg)
        .select(
            "shard",
            map_columns(_build_trees, pa.binary(), "fingerprints").alias("tree"),
        )
    )
    block_id = pmod(xxhash64("fingerprint"), lit(_PROBE_BLOCKS_PER_SHARD))
    probes_df = (
        sharded_df.withColumn("block", block_id)
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "shard", "block"
        )
        .groupBy("shard", "block")
        .agg(fingerprints_agg)
    )
    joined_df = probes_df.join(
        broadcast(trees_df) if num_nodes <= MAX_BROADCAST_NODES else trees_df, "shard"
    )
    return map_batches(
        joined_df.select("tree", "fingerprints"),
        partial(_search_trees, radius),
        _EDGE_SCHEMA,
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_key``, ``fingerprint`` and ``leader`` (its group's lowest key).

    Most rows are singletons. They get a null leader and are excluded from leader selection.
    """
    hashed_df = materialize(
        docs.select(doc_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    count_agg = count("*").alias("count")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_key").alias("first"), count_agg)
    )
    roots_df = connected_components(find_hamming_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    components_df = roots_df.union(
        roots_df.selectExpr("root AS fingerprint", "root").distinct()
    )
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("root IS NOT NULL OR count > 1")
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    leaders_df = materialize(
        members_df.groupBy("root").agg(F.min("first").alias("leader"), count_agg)
    )
    lookup_df = skew_aware_join(
        members_df, leaders_df.drop("count"), ["root"], "fingerprint", sizes=leaders_df
    )
    lookup_df = materialize(lookup_df.select("fingerprint", "leader"))
    return skew_aware_join(
        hashed_df, lookup_df, ["fingerprint"], "doc_key", "left", sizes=distinct_df
    )


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to buckets keyed by a ``mask`` and the ``bits`` under that mask.

    If the bits outside the mask are split into ``radius + 1`` groups, any two members within the
    radius agree on at least one group. Oversized buckets can therefore be split repeatedly this
    way without losing a matching pair. Singleton buckets produce no edges and are dropped.
    """
    # A bucket with too few unmasked bits to split again has at most this many members.
    is_oversized = col("count") > max(max_size, 2 ** min(radius, 62))
    oversized_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    masks, final_dfs, bucket_cols = [0], [], ["mask", "bits"]
    while masks:
        refined_masks = map_from_arrays(
            lit(masks), lit([_refine_mask(m, radius) for m in masks])
        )
        mask = explode(refined_masks.cast("map<long, array<long>>")[col("mask")])
        members_df = oversized_df.select("fingerprint", mask.alias("mask"))
        members_df = members_df.withColumn("bits", expr("fingerprint & mask"))
        sizes_df = materialize(
            members_df.groupBy(*bucket_cols).count().filter("count > 1")
        )
        joined_df = materialize(
            skew_aware_join(
                members_df, sizes_df, bucket_cols, "fingerprint", sizes=sizes_df
            )
        )
        final_dfs.append(joined_df.filter(~is_oversized))
        oversized_df = joined_df.filter(is_oversized)
        masks = sizes_df.filter(is_oversized).agg(collect_set("mask")).first()[0]
    return reduce(DataFrame.union, final_dfs)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed masks, each extending ``mask`` by one group of unset bits."""
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -1 << _BITS - 1]
    unset_bits = [value for bit, value in enumerate(bit_values) if not mask >> bit & 1]
    return [mask + sum(unset_bits[group :: radius + 1]) for group in range(radius + 1)]


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> np.ndarray:
    votes = np.zeros((len(texts), _BITS), np.int64)
    for text_votes, text in zip(votes, as_bytes(texts), strict=True):
        for hashes in shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, _BITS
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def _build_trees(shards: pa.ListArray) -> pa.BinaryArray:
    trees = (BKTree.build(shard.values.to_numpy()) for shard in shards)
    return pa.array([tree.to_bytes() for tree in trees], pa.binary())


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, probes in zip(batch["tree"], batch["fingerprints"], strict=True):
            matches = BKTree.from_bytes(tree.as_py()).search(
                probes.values.to_numpy(), radius
            )
            yield pa.record_batch(list(_spanning_forest(*matches)), schema=_EDGE_SCHEMA)


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the lowest node in its component."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    neighbors = np.roll(endpoints, len(left))
    labels = np.arange(len(nodes))
    while (labels[endpoints] != labels[neighbors]).any():
        np.minimum.at(labels, endpoints, labels[neighbors])
        labels = labels[labels]
    roots = nodes[labels]
    return nodes[nodes != roots], roots[nodes != roots]
