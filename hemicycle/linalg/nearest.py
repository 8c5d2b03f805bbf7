"""Nearest-neighbour search for a tile of query vectors within the cells that each query probes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hemicycle.linalg.sparse import SparseRows, pop_top_n

# Queries are processed in chunks so that neither their vectors nor their matches exceed this size.
_MAX_BLOCK_ELEMENTS = 2**21

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def sort_by_cell(members: pa.Table) -> pa.RecordBatch:
    """Return ``members`` as one batch sorted by cell, adding the ``item`` rank as ``order``."""
    ranked = members.sort_by("item").append_column("order", [np.arange(len(members))])
    return ranked.sort_by("cell").combine_chunks().to_batches()[0]


def group_values_by_row(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by row index. ``rows`` must be sorted ascending."""
    return pa.ListArray.from_arrays(rows.searchsorted(np.arange(n_rows + 1)), values)


def top_matches_in_cells(
    queries: pa.RecordBatch,
    cells: pa.Array,
    members: pa.RecordBatch,
    width: int,
    n: int,
    block: int,
    *,
    own: np.ndarray | None = None,
    decimals: int | None = None,
) -> Matches:
    """Find the top ``n`` matches for each query within its ``cells``.

    Returns query row indices, member row indices and dot products. ``members`` must come from
    :func:`sort_by_cell`, and ties go to the lower item. ``own`` gives the member row to exclude
    for each query, to avoid self-matches. Each product uses at most ``block`` rows per side.
    """
    member_cells = members["cell"].to_numpy()
    item_ranks = members["order"].to_numpy()

    def search_chunk(start: int, stop: int) -> Matches:
        query_vectors = _to_dense(queries, start, stop, width)
        query_cells = cells[start:stop]
        probe_cells = query_cells.flatten().to_numpy()
        probe_rows = np.repeat(
            np.arange(len(query_cells)), query_cells.value_lengths().to_numpy()
        )
        cell_ids, n_probes = np.unique(probe_cells, return_counts=True)
        query_groups = np.split(
            probe_rows[probe_cells.argsort(kind="stable")], n_probes.cumsum()[:-1]
        )
        cell_ranges = zip(
            member_cells.searchsorted(cell_ids),
            member_cells.searchsorted(cell_ids, "right"),
        )
        thresholds = np.full(len(query_cells), -np.inf)
        matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for query_group, (cell_start, cell_stop) in zip(query_groups, cell_ranges):
            for member_start in range(cell_start, cell_stop, block):
                candidates = _to_dense(
                    members, member_start, min(member_start + block, cell_stop), width
                )
                for query_start in range(0, len(query_group), block):
                    rows = query_group[query_start : query_start + block]
                    scores = query_vectors[rows] @ candidates.T
                    if decimals is not None:
                        scores.round(decimals, out=scores)
                    if own is not None:
                        scores[
                            own[start + rows, None]
                            == member_start + np.arange(len(candidates))
                        ] = -np.inf
                    top_rows, member_rows, top_scores = pop_top_n(scores, n)
                    matches.append(
                        (rows[top_rows], member_start + member_rows, top_scores)
                    )
                    if len(top_scores) == n * len(rows):
                        # Scores below the n-th best match can be pruned before sorting.
                        thresholds[rows] = np.maximum(
                            thresholds[rows], top_scores[-len(rows) :]
                        )
        rows, member_rows, scores = map(np.concatenate, zip(*matches))
        top_idx = np.flatnonzero(scores >= thresholds[rows])
        top_idx = top_idx[
            np.lexsort(
                (item_ranks[member_rows[top_idx]], -scores[top_idx], rows[top_idx])
            )
        ]
        top_idx = top_idx[
            np.arange(len(top_idx)) - rows[top_idx].searchsorted(rows[top_idx]) < n
        ]
        return start + rows[top_idx], member_rows[top_idx], scores[top_idx]

    max_matches = min(n * int(cells.value_lengths().to_numpy().max()), len(members))
    chunk_size = max(_MAX_BLOCK_ELEMENTS // max(width, max_matches, 1), 1)
    results = (
        search_chunk(start, start + chunk_size)
        for start in range(0, len(queries), chunk_size)
    )
    return tuple(map(np.concatenate, zip(*results)))


def _to_dense(tile: pa.RecordBatch, start: int, stop: int, width: int) -> np.ndarray:
    columns, values = (tile[name][start:stop] for name in ("columns", "values"))
    return SparseRows.from_lists(columns, values).dense(width)
