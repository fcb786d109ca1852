"""Vectorised BK-trees over 64-bit values (Burkhard and Keller, 1973), batched in flat arrays.

Every node has a parent and an edge label, its Hamming distance to that parent. Siblings have
distinct labels. A tree's first node is its root, which is its own parent with label 0.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.batches import expand_ranges

_EDGES_PER_NODE = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree for each list of distinct values and return the parents and edge labels.

    Values are inserted together, level by level. The first value to reach an edge becomes that
    child node, and the others with the same edge descend into its subtree.
    """
    parents = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.zeros(len(values), np.int64)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edges[pending] = hamming_distance(values[pending], values[parents[pending]])
        edge_keys = parents[pending] * _EDGES_PER_NODE + edges[pending]
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        still_pending = children != pending
        pending = pending[still_pending]
        parents[pending] = children[still_pending]
    return parents, edges


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Search each probe's tree and return ``(probe, value)`` pairs within Hamming ``radius``.

    At distance d from a node, only subtrees labelled d - radius to d + radius can contain a match.
    """
    edge_keys = parents * _EDGES_PER_NODE + edges
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    nodes = roots
    matches = [np.empty((0, 2), np.int64)]
    while len(nodes):
        distance = hamming_distance(probes, values[nodes])
        is_match = distance <= radius
        matches.append(np.column_stack([probes[is_match], values[nodes[is_match]]]))
        min_keys = nodes * _EDGES_PER_NODE + np.maximum(distance - radius, 1)
        max_keys = nodes * _EDGES_PER_NODE + np.minimum(
            distance + radius, _EDGES_PER_NODE - 1
        )
        probe_indices, child_indices = expand_ranges(
            edge_keys.searchsorted(min_keys), edge_keys.searchsorted(max_keys + 1)
        )
        probes = probes[probe_indices]
        nodes = children[child_indices]
    return np.concatenate(matches)
