"""Test the linear algebra used within tasks against NumPy's dense routines."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from hemicycle.linalg import batches
from hemicycle.linalg.eigen import SingularVectorSolver
from hemicycle.linalg.sparse import SparseRows, iter_packed_blocks, pop_top_n

COUNT_MATRICES = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, min_side=0, max_side=40),
    elements=st.sampled_from([0, 0, 0, 1, 2, 50]),
)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def decompose(matrix: np.ndarray, n_components: int = 10):
    return SingularVectorSolver(matrix.shape[1], n_components).run(
        to_sparse_rows(matrix).gram_times
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(COUNT_MATRICES)
def test_solver_finds_leading_singular_pairs(matrix):
    values, vectors = decompose(matrix)
    exact = np.linalg.svdvals(matrix)[:10]
    assert values == pytest.approx(exact[exact > 1e-6 * exact.max(initial=0)], rel=1e-6)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)))
    assert np.allclose(
        vectors @ matrix.T @ matrix, values[:, None] ** 2 * vectors, atol=1e-6
    )


def test_solver_finds_all_repeated_singular_values():
    values, _ = decompose(np.diag([3.0] * 7 + [2.0] * 100))
    assert values == pytest.approx([3] * 7 + [2] * 3)


def test_solver_converges_across_restarts_on_flat_spectrum():
    matrix = np.random.default_rng(0).normal(size=(900, 800))
    solver = SingularVectorSolver(800, 10)
    values, _ = solver.run(lambda probe: probe @ matrix.T @ matrix)
    assert solver.passes > 24
    assert values == pytest.approx(np.linalg.svdvals(matrix)[:10])


def test_solver_converges_despite_accumulated_rounding_error():
    rng = np.random.default_rng(0)
    values = np.r_[100.0, 1 / np.arange(1, 500)]
    matrix = values[:, None] * np.linalg.qr(rng.normal(size=(500, 500)))[0]

    def noisy_product(probe: np.ndarray) -> np.ndarray:
        return probe @ matrix.T @ matrix * rng.normal(1, 1e-12, probe.shape)

    solver = SingularVectorSolver(500, 10)
    assert solver.run(noisy_product)[0] == pytest.approx(values[:10])
    assert solver.passes < 20


def test_sign_convention_makes_first_of_tied_largest_weights_positive():
    _, vectors = decompose(np.array([[2.0, 1.0], [1.0, 2.0]]))
    assert np.sign(vectors).tolist() == [[1, 1], [1, -1]]


def test_from_cells_sums_unsorted_duplicate_entries():
    rows = SparseRows.from_cells(
        np.array([9, 4, 9, 9]), np.array([2, 0, 1, 2]), np.ones(4)
    )
    assert SparseRows.unpack(rows.pack()).dense(3).tolist() == [[1, 0, 0], [0, 1, 2]]


def test_pop_top_n_skips_masked_scores_and_breaks_ties_by_lowest_index():
    scores = np.array([[0.5, 0.5, 0.9], [-np.inf, -np.inf, 0.1]])
    assert sorted(zip(*pop_top_n(scores, 2))) == [(0, 0, 0.5), (0, 2, 0.9), (1, 2, 0.1)]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_packed_blocks_are_zero_copy_views(kind):
    values = pa.array([b"abc", b"", b"de"], kind)
    empty, last = iter_packed_blocks(
        pa.record_batch({"block": [0, 1, 2], "values": values})[1:]
    )
    assert (bytes(empty["values"]), bytes(last["values"])) == (b"", b"de")
    assert last["values"].address == values.buffers()[2].address + 3


@pytest.mark.parametrize("limit", [1, 2**20], ids=["in a file", "in memory"])
def test_spool_batches_consumes_all_input_before_yielding(monkeypatch, limit):
    monkeypatch.setattr(batches, "MAX_BYTES_IN_MEMORY", limit)
    input_batches = [pa.record_batch({"terms": [["a"] * n, None]}) for n in range(1, 4)]
    source = iter(input_batches)
    results = batches.spool_batches(source)
    first = next(results)
    assert next(source, None) is None
    assert [first, *results] == input_batches and not list(batches.spool_batches([]))
