"""Tests comparing permutation index nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from hemicycle.llm import queries
from hemicycle.llm.kernels import permutations
from hemicycle.llm.permutation_index import (
    IndexConfig,
    PermutationIndex,
    SearchParams,
    select_valid_vectors,
)
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows, rows


def make_vector_df(spark, vector_rows):
    df = create_local_df(spark, vector_rows, "vec_id bigint, embedding array<double>")
    return select_valid_vectors(with_clashing_columns(df), "vec_id", "embedding")


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], vec), vec_id)
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_footrule_distances_match_reference():
    pivots, indexed_vectors, query_vectors = np.split(
        np.random.default_rng(15).normal(size=(60, 5)), [20, 55]
    )
    prefixes = permutations.pivot_permutations(indexed_vectors, pivots, 6)
    pivot_orders = (
        np.linalg.norm(query_vectors[:, None] - pivots, axis=2).argsort().tolist()
    )
    expected = [
        [
            sum(abs(order.index(pivot) - rank) for rank, pivot in enumerate(prefix))
            for prefix in prefixes
        ]
        for order in pivot_orders
    ]
    actual = permutations.footrule_distances(
        permutations.pivot_ranks(query_vectors, pivots), prefixes
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("noise", [0.1, 50], ids=["clustered", "shapeless"])
def test_meets_recall_target_with_duplicate_vectors(spark, noise):
    rng = np.random.default_rng(16)
    matrix = np.tile(rng.normal(size=(40, 16)), (45, 1)) + noise * rng.normal(
        size=(1800, 16)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    query_ids = range(0, 1800, 20)
    vectors_df = make_vector_df(spark, vectors.items())
    index = PermutationIndex.build(
        vectors_df, IndexConfig(tile_vectors=100, tile_queries=40)
    )
    search_params = index.calibrate(10)
    actual = rows(index.search(vectors_df.filter("id % 20 = 0"), 10, search_params))
    expected = brute_force_neighbours(vectors, query_ids, 10)
    assert index.postings.count() == 1800 and recall(actual, expected) >= 0.95
    assert all(
        math.isclose(dist, math.dist(vectors[a], vectors[b]))
        for a, _, b, dist in actual
    )
    assert_same_rows(
        *([row for row in side if row[0] % 3 == 0] for side in (actual, expected))
    )
    if noise < 1:
        assert search_params.n_files < index.n_files / 3


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        -7: [1.0, 0.0],
        4: [1e150, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vector_rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (1, [5.0, 5.0]),
    ]
    vectors_df = make_vector_df(spark, vector_rows)
    index = PermutationIndex.build(vectors_df, IndexConfig(tile_vectors=2))
    assert_same_rows(
        index.search(vectors_df, 10, SearchParams(1, 0)),
        brute_force_neighbours(valid, valid, 10),
    )


@pytest.mark.parametrize("listed", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, listed):
    vectors_df = make_vector_df(spark, listed)
    assert PermutationIndex.build(vectors_df).search(vectors_df, 10).isEmpty()


@pytest.mark.tables("sf0.1")
def test_query_meets_recall_target(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in plain.table(data_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual_df = queries.nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(rows(actual_df), expected) >= 0.9
