"""Sparse row blocks and their products with a small number of dense vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class SparseRows:
    """A sparse matrix in coordinate (COO) format. Dense operands hold one vector per row."""

    def __init__(
        self, n_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ):
        self.n_rows = n_rows
        self.rows = rows.astype(np.intp, copy=False)
        self.columns = columns.astype(np.intp, copy=False)
        self.values = values

    @classmethod
    def from_lengths(cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        """Build a block from entries ordered by row and the number of entries in each row."""
        return cls(
            len(lengths), np.repeat(np.arange(len(lengths)), lengths), columns, values
        )

    @classmethod
    def from_lists(cls, columns: pa.Array, values: pa.Array) -> SparseRows:
        """Build a block from Arrow list arrays of column indices and values, one list per row."""
        return cls.from_lengths(
            columns.value_lengths().to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @classmethod
    def from_cells(
        cls, keys: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        """Build one row per distinct key from unordered entries, summing duplicate entries."""
        distinct_keys, rows = np.unique(keys, return_inverse=True)
        width = int(columns.max()) + 1
        flat_idx, inverse = np.unique(rows * width + columns, return_inverse=True)
        return cls(
            len(distinct_keys),
            flat_idx // width,
            flat_idx % width,
            np.bincount(inverse, values),
        )

    @classmethod
    def unpack(cls, block: dict[str, bytes | pa.Buffer]) -> SparseRows:
        return cls.from_lengths(
            np.frombuffer(block["lengths"], np.int32),
            np.frombuffer(block["columns"], np.int32),
            np.frombuffer(block["values"], np.float64),
        )

    def pack(self) -> dict[str, bytes]:
        """Serialise the block to three byte strings that pass through the JVM as opaque data."""
        return {
            "lengths": np.bincount(self.rows, minlength=self.n_rows)
            .astype(np.int32)
            .tobytes(),
            "columns": self.columns.astype(np.int32).tobytes(),
            "values": self.values.tobytes(),
        }

    def squared_norms(self) -> np.ndarray:
        return self._row_sums(self.values**2)

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, width))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def dots(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of every row with every vector."""
        products = np.empty((self.n_rows, len(vectors)))
        for i, vector in enumerate(vectors):
            products[:, i] = self._row_sums(self.values * vector[self.columns])
        return products

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Compute the squared Euclidean distance from every row to every point."""
        norms = self.squared_norms()[:, None] + (points**2).sum(axis=1)
        return np.maximum(norms - 2 * self.dots(points), 0.0)

    def gram_times(
        self, vectors: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Compute ``A.T @ (weights * (A @ v))`` for each vector ``v``, where ``A`` is this block."""
        products = np.empty_like(vectors)
        for i, vector in enumerate(vectors):
            scores = weights * self._row_sums(self.values * vector[self.columns])
            products[i] = np.bincount(
                self.columns, self.values * scores[self.rows], len(vector)
            )
        return products

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.n_rows).astype(float, copy=False)


def iter_packed_blocks(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Buffer]]:
    """Yield the binary columns of each row as zero-copy views into the batch."""
    names = [
        field.name
        for field in batch.schema
        if field.type in (pa.binary(), pa.large_binary())
    ]
    for row in range(len(batch)):
        yield {name: _bytes_at(batch[name], row) for name in names}


def _bytes_at(column: pa.Array, row: int) -> pa.Buffer:
    # Slice the buffer directly, because indexing an Arrow array copies the value.
    _, offsets, data = column.buffers()
    offset_dtype = np.int32 if column.type == pa.binary() else np.int64
    start, stop = np.frombuffer(offsets, offset_dtype, column.offset + row + 2)[
        -2:
    ].tolist()
    return data[start:stop]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length ``lists`` to a dense matrix with one row per list."""
    values = lists.combine_chunks().flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def pop_top_n(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the top ``n`` finite scores per row.

    Ties go to the lowest column index. The selected scores are set to ``-inf`` in place.
    """
    rows = np.arange(len(scores))
    columns = np.empty((min(n, scores.shape[1]), len(scores)), np.intp)
    values = np.empty(columns.shape)
    for rank in range(len(columns)):
        columns[rank] = scores.argmax(axis=1)
        values[rank] = scores[rows, columns[rank]]
        scores[rows, columns[rank]] = -np.inf
    is_finite = np.isfinite(values)
    return np.nonzero(is_finite)[1], columns[is_finite], values[is_finite]
