"""Vectorised token counting over document batches, without exploding to one row per token."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lookup_term_indices(
    tokens: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each token found in ``terms``."""
    term_indices = pc.index_in(tokens.flatten(), terms).fill_null(-1).to_numpy()
    in_vocabulary = term_indices >= 0
    return _parent_indices(tokens)[in_vocabulary], term_indices[in_vocabulary]


def count_cells(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and count of each distinct cell, in row-major order."""
    flat_indices, counts = np.unique(rows * width + columns, return_counts=True)
    return *np.divmod(flat_indices, width), counts


def count_terms(batch: pa.RecordBatch, by: Sequence[str]) -> pa.RecordBatch:
    """Compute per-group collection and document frequencies of the terms in ``_tokens``.

    Each document is weighted by ``_weight``. Returns the ``by`` columns plus (term, cf, df).
    """
    term_ids, terms = _dictionary_encode(batch["_tokens"].flatten())
    width = max(len(terms), 1)
    rows, term_ids, counts = count_cells(
        _parent_indices(batch["_tokens"]), term_ids, width
    )
    cell_indices, cells = _dictionary_encode(
        pa.array(_group_first_indices(batch, by)[rows] * width + term_ids)
    )
    first_indices, term_ids = np.divmod(cells.to_numpy(), width)
    weights = batch["_weight"].to_numpy()[rows]
    cf, df = np.zeros((2, len(cells)), weights.dtype)
    np.add.at(cf, cell_indices, weights * counts)
    np.add.at(df, cell_indices, weights)
    group_keys = {name: batch[name].take(first_indices) for name in by}
    return pa.record_batch(
        group_keys | {"term": terms.take(term_ids), "cf": cf, "df": df}
    )


def _parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` as (indices, dictionary), treating null as a distinct value."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def _group_first_indices(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    """For each row, return the index of the first row with the same ``by`` values."""
    group_ids = np.zeros(len(batch), np.int64)
    for name in by:
        composite_keys = group_ids * len(batch) + _dictionary_encode(batch[name])[0]
        _, first_indices, inverse = np.unique(
            composite_keys, return_index=True, return_inverse=True
        )
        group_ids = first_indices[inverse]
    return group_ids
