"""A BK-tree (Burkhard and Keller, 1973) of 64-bit values under the Hamming distance, stored in two arrays."""

from typing import NamedTuple

import numpy as np

from cardmart.llm.arrays import expand_ranges

_NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree rooted at node 0. Each edge holds the distance from its parent to every value in its subtree."""

    values: np.ndarray
    edges: np.ndarray
    """`parent * 65 + distance` for each non-root node. Sorted ascending, so a node's children are contiguous."""

    @staticmethod
    def build(values: np.ndarray) -> "BkTree":
        """Build the tree level by level, equivalent to inserting `values` in order. Duplicates are stored once."""
        node_values = values[:1]
        edges = np.empty(0, np.int64)
        pending = values
        parents = np.zeros(len(values), np.int64)
        while len(pending):
            distances = hamming_distance(pending, node_values[parents])
            is_distinct = distances > 0
            pending = pending[is_distinct]
            edge_keys = (parents * _NUM_DISTANCES + distances)[is_distinct]
            new_edges, first_indices, child_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = len(node_values) + child_indices
            node_values = np.append(node_values, pending[first_indices])
            edges = np.append(edges, new_edges)
        return BkTree(node_values, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance `radius`. The tree must not be empty.

        By the triangle inequality, a query at distance d from a node only needs to follow edges within `radius` of d.
        """
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        matched_queries = [query_ids[:0]]
        matched_nodes = [node_ids[:0]]
        while len(query_ids):
            distances = hamming_distance(queries[query_ids], self.values[node_ids])
            matched_queries.append(query_ids[distances <= radius])
            matched_nodes.append(node_ids[distances <= radius])
            starts = np.searchsorted(
                self.edges,
                node_ids * _NUM_DISTANCES + np.maximum(distances - radius, 0),
            )
            ends = np.searchsorted(
                self.edges,
                node_ids * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            range_indices, node_ids = expand_ranges(starts + 1, ends - starts)
            query_ids = query_ids[range_indices]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
