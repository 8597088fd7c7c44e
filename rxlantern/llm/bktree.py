"""A BK-tree of 64-bit fingerprints, stored as two flat arrays that Spark can serialise."""

from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A tree in which each child is keyed by its Hamming distance to its parent.

    ``nodes`` holds the fingerprints in breadth-first order. ``edges[i]`` points to node ``i + 1``
    and is encoded as ``65 * parent + distance``. Edges are sorted, so a parent's edges within a
    distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from a non-empty array, inserting one level per vectorised pass."""
        pending = np.unique(fingerprints)
        nodes = pending[:1]
        edges = np.empty(0, np.int64)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, inserted_idx, edge_idx = np.unique(edge_keys, True, True)
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, fingerprint) pairs within ``radius`` bits, as two parallel arrays.

        By the triangle inequality, only edges within ``radius`` of a probe's distance to their
        parent can lead to a match, so all other edges are pruned.
        """
        matched_probes = [probes[:0]]
        matched_nodes = [probes[:0]]
        node_idx = np.zeros(len(probes), np.int64)
        while len(probes):
            distances = hamming_distance(probes, self.nodes[node_idx])
            is_match = distances <= radius
            matched_probes.append(probes[is_match])
            matched_nodes.append(self.nodes[node_idx[is_match]])
            base = node_idx * _NUM_DISTANCES
            start = self.edges.searchsorted(base + np.maximum(distances - radius, 0))
            end = self.edges.searchsorted(
                base + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            )
            n_children = end - start
            probes = np.repeat(probes, n_children)
            node_idx = np.repeat(
                end + 1 - np.cumsum(n_children), n_children
            ) + np.arange(len(probes))
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)

    def to_bytes(self) -> bytes:
        return np.append(self.nodes, self.edges).astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BKTree":
        return cls(*np.array_split(np.frombuffer(data, "<i8"), 2))
