"""Pivot permutations, footrule distances and exact reranking, for one tile of a search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 512


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix."""
    return np.stack(lists.to_numpy(zero_copy_only=False), dtype=dtype)


def pivot_permutations(
    vectors: np.ndarray, pivots: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    # Centre on the pivots' median to preserve precision for vectors far from the origin.
    centre = np.median(pivots, axis=0)
    pivots = pivots - centre
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    permutations = [
        np.argsort(
            half_sq_norms
            - (vectors[start : start + _ROWS_PER_BATCH] - centre) @ pivots.T
        )[:, :depth].astype(np.int16)
        for start in range(0, len(vectors), _ROWS_PER_BATCH)
    ]
    return np.concatenate(permutations)


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the rank of every pivot in each vector's permutation."""
    return np.argsort(pivot_permutations(vectors, pivots), kind="stable").astype(
        np.int32
    )


def footrule_distances(query_ranks: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule from each query to each vector, over the vector's nearest pivots.

    Builds an inverted index with one posting list of (vector, rank) entries per pivot, then
    accumulates each list's absolute rank differences for all queries at once.
    """
    postings = np.argsort(permutations, axis=None, kind="stable")
    pivots, starts = np.unique(permutations.ravel()[postings], return_index=True)
    distances = np.zeros((len(permutations), len(query_ranks)), np.int32)
    for pivot, posting_list in zip(
        pivots, np.split(postings.astype(np.int32), starts[1:])
    ):
        vector_indices, ranks = np.divmod(posting_list, permutations.shape[1])
        distances[vector_indices] += np.abs(query_ranks[:, pivot] - ranks[:, None])
    return distances.T


def candidate_masks(distances: np.ndarray, radius: float, at_least: int) -> np.ndarray:
    """Return a mask per query of the vectors within ``radius`` or among its ``at_least`` nearest."""
    kth = min(at_least, distances.shape[1]) - 1
    return distances <= np.maximum(np.partition(distances, kth)[:, [kth]], radius)


def rerank(
    queries: pa.Table, candidates: pa.Table, masks: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """Yield each query's ``k`` nearest candidates selected by its mask, excluding self-matches."""
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    for query_id, query, mask in zip(
        queries["id"].to_pylist(), to_matrix(queries["vector"]), masks
    ):
        rows = np.flatnonzero(mask & (ids != query_id))
        distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        for index in np.lexsort((ids[rows], distances))[:k]:
            yield query_id, ids[rows[index]], distances[index]
