"""Prune redundant edges within a task before the shuffle."""

import numpy as np


def spanning_links(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of node pairs with the same connected components as `edges`.

    `edges` holds pairs of indices into `nodes`. The result has at most one pair per index,
    regardless of how dense the graph is.
    """
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
