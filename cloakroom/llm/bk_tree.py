"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each edge is keyed by the Hamming distance between parent and child, and every node in the child's
subtree is at that distance from the parent. By the triangle inequality, a query at distance d from
a node only needs to follow the edges from d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cloakroom.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_ROOT = -1

# Queries are processed in batches to bound the number of nodes visited at once.
_SEARCH_BATCH_SIZE = 512


class Forest(NamedTuple):
    """One BK-tree per distinct key. ``edges`` holds parent index * 65 + distance for each node."""

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Insert each fingerprint into the tree for its key, building all trees level by level."""
        edges = np.full(len(keys), _ROOT)
        pending, slots = np.arange(len(keys)), keys
        while len(pending):
            # The first node assigned to a slot occupies it; the rest become its descendants.
            _, first_idx, inverse = np.unique(
                slots, return_index=True, return_inverse=True
            )
            parent = pending[first_idx][inverse]
            pending, parent = pending[pending != parent], parent[pending != parent]
            distance = hamming(fingerprints[pending], fingerprints[parent])
            edges[pending] = slots = parent * _NUM_DISTANCES + distance
        return cls(keys, fingerprints, edges)

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node indices) for matches with the same key within ``radius``."""
        children = np.lexsort((self.keys, self.edges))
        edges = self.edges[children]
        roots = children[edges == _ROOT]
        queries = np.flatnonzero(np.isin(keys, self.keys[roots]))
        for offset in range(0, len(queries), _SEARCH_BATCH_SIZE):
            query = queries[offset : offset + _SEARCH_BATCH_SIZE]
            node = roots[np.searchsorted(self.keys[roots], keys[query])]
            while len(query):
                distance = hamming(fingerprints[query], self.fingerprints[node])
                yield query[distance <= radius], node[distance <= radius]
                min_edge = node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
                max_edge = node * _NUM_DISTANCES + np.minimum(
                    distance + radius, _NUM_DISTANCES - 1
                )
                start = edges.searchsorted(min_edge)
                stop = edges.searchsorted(max_edge, "right")
                query_idx, edge_idx = expand_ranges(start, stop - start)
                query, node = query[query_idx], children[edge_idx]


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)
