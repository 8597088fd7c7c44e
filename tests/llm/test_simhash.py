"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rxlantern.llm import queries, simhash
from rxlantern.llm.bktree import BKTree
from rxlantern.llm.components import connected_components
from rxlantern.llm.shingles import shingle_hashes
from rxlantern.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    make_documents_df,
    to_sorted_tuples,
    prose,
    read_texts_by_id,
    words,
)


def reference_shingle_hashes(text: str | None, width: int) -> list[int]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return [
        xxhash.xxh64(" ".join(tokens[i : i + width]), seed=42).intdigest()
        for i in starts
    ]


def reference_simhash(text: str | None) -> int:
    hashes = np.array(reference_shingle_hashes(text, 3), np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate signed fingerprints in a few dense clusters, some of which form chains."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize(
    "text", ["", " ", "A", "a B", "a b c", "É x\x1cy\vZ  q\n", prose(1)]
)
@pytest.mark.parametrize("part_bytes", [1, 7, 1000])
def test_shingle_hashes_are_independent_of_chunk_boundaries(text, part_bytes):
    chunks = shingle_hashes(text.encode(), 3, part_bytes)
    assert [
        int(value) for chunk in chunks for value in chunk
    ] == reference_shingle_hashes(text, 3)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bktree_search_matches_brute_force(radius):
    stored = make_clustered_fingerprints(1, 300)
    probes = make_clustered_fingerprints(1, 400)
    tree = BKTree.from_bytes(BKTree.build(np.array(stored * 2)).to_bytes())
    actual = zip(
        *(side.tolist() for side in tree.search(np.array(probes), radius)), strict=True
    )
    assert sorted(actual) == [
        (p, s) for p in probes for s in stored if hamming_distance(p, s) <= radius
    ]


def test_bktree_children_are_keyed_by_distance_to_parent():
    tree = BKTree.build(np.array(make_clustered_fingerprints(2, 200)))
    nodes = tree.nodes.tolist()
    assert len(set(tree.edges)) == len(nodes) - 1
    for child, edge in zip(nodes[1:], tree.edges.tolist(), strict=True):
        assert hamming_distance(child, nodes[edge // 65]) == edge % 65


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 450)]
    edges += [
        (rng.randrange(-300, -100), rng.randrange(-300, -100)) for _ in range(130)
    ]
    edges += [(900, 900), (1, 0), (1, 0)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "left long, right long")
    ).collect()
    assert to_sorted_tuples(actual) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast"), [(2, 25, 0), (3, 4096, 10**6)]
)
def test_sharded_buckets_and_shuffled_trees_preserve_connectivity(
    spark, monkeypatch, radius, shard_size, broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast)
    fingerprints = make_clustered_fingerprints(4, 500)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_hamming_edges(fingerprints_df, radius, shard_size).collect()
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_simhash_groups_match_brute_force_on_corpus_with_near_duplicates(
    spark, small, tmp_path
):
    texts = read_texts_by_id(small)
    texts |= {-1 - i: f"{texts[i % 40]} {word}" for i, word in enumerate(words(1, 400))}
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    data_dir = write_data_dir(tmp_path, documents=(schema, texts.items()))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    group_ids = reference_connected_components(fingerprints, pairs)
    expected = sorted(
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        to_sorted_tuples(queries.simhash_groups(spark, data_dir).collect()) == expected
    )


def test_keeps_one_document_per_large_group_of_exact_or_near_duplicates(spark):
    base_words = words(1, 4000)
    variants = [" ".join([*base_words, suffix]) for suffix in words(2, 30)]
    variants = [
        text
        for text in variants
        if hamming_distance(reference_simhash(text), reference_simhash(variants[0]))
        <= 2
    ]
    rows = list(enumerate([prose(7), *variants, *[prose(8, 20)] * 500, prose(9)]))
    deduplicated = simhash.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        0,
        1,
        1 + len(variants),
        len(rows) - 1,
    ]


def test_near_duplicate_groups_handles_edge_case_rows(odd_docs):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in with_ids
                    if other_value == value
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    assert to_sorted_tuples(
        (a, value % 2**64, b) for a, value, b in groups
    ) == to_sorted_tuples(expected)


def test_deduplicates_edge_case_rows_and_preserves_schema(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    ids = [row[0] for row in to_sorted_tuples(deduplicated_df.collect())]
    assert ids == [-(2**63), 1, 2, 2, 3, 6, 7, 8, 2**63 - 1, None]


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
