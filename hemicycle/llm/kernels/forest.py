"""Local connected-component contraction of the edges in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into star graphs rooted at each component's smallest node."""
    for batch in batches:
        edges = np.stack([column.to_numpy() for column in batch.columns])
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = _find_roots(node_indices.reshape(edges.shape), len(nodes))
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_leaf], nodes[roots[is_leaf]]], names=batch.schema.names
        )


def _find_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    parents = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    return parents
