"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank a set of pivots in a similar order (Chávez et al., 2008; Amato and Savino, 2008).
Every vector is stored with the permutation of its nearest pivots, in the posting list (``file``) of
its nearest pivot among the first ``n_files``. A query probes its nearest posting lists, ranks their
vectors by the footrule distance between permutations, and reranks only the best candidates by
exact distance.

The number of lists to probe and the footrule threshold depend on the data distribution. Both are
therefore calibrated against brute-force search to meet a target recall at any dataset size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
    xxhash64,
)

from hemicycle.functions.numbers import hash_bucket
from hemicycle.llm.kernels import permutations
from hemicycle.llm.kernels.permutations import to_matrix
from hemicycle.llm.storage import store
from hemicycle.operators.joins import LookupTable
from hemicycle.operators.ranking import top_k
from hemicycle.sources.workspace import create_local_df

TARGET_RECALL = 0.98
N_TRIAL_QUERIES = 200

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_ARROW_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

CandidateSelector = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class IndexConfig:
    """Sizing parameters for an index.

    The index uses ``pivots_per_root * sqrt(n_vectors)`` pivots, capped at ``max_pivots``; they are
    the only vectors collected to the driver. A permutation lists the ``depth`` nearest pivots. A
    task processes a tile of about ``tile_vectors`` by ``tile_queries``, however skewed the posting
    lists are.
    """

    pivots_per_root: float = 4.0
    max_pivots: int = 4096
    depth: int = 32
    tile_vectors: int = 2048
    tile_queries: int = 512

    def __post_init__(self):
        if not 1 <= self.max_pivots <= np.iinfo(np.int16).max:
            raise ValueError("max_pivots must be between 1 and 32,767")


@dataclass(frozen=True)
class SearchParams:
    """The number of posting lists to probe and the footrule distance threshold for reranking."""

    n_files: int
    radius: float


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, deduplicated by id.

    Drops null ids, and vectors that are null, empty, all zero, or contain a null or non-finite
    component. For a duplicate id, the lexicographically smallest vector is kept.
    """
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        df.select(
            col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
        )
        .filter(col("id").isNotNull() & is_finite & exists(vector, lambda x: x != 0))
        .groupBy("id")
        .agg(F.min(vector).alias("vector"))
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An approximate nearest neighbour index based on pivot permutations.

    ``postings`` has the ``file``, ``id``, ``vector`` and ``permutation`` of every vector.
    """

    postings: DataFrame
    pivots: Broadcast
    n_files: int
    shape: IndexConfig
    _contenders_by_k: dict[int, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def build(cls, vectors: DataFrame, config: IndexConfig = IndexConfig()) -> Self:
        """Build an index from the output of :func:`select_valid_vectors`.

        If dimensions differ, only vectors of the most common dimension are indexed.
        """
        vectors = store(vectors)
        dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimension, n_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        vectors = vectors.filter(size("vector") == dimension)
        n_pivots = min(
            math.ceil(config.pivots_per_root * math.sqrt(n_vectors)), config.max_pivots
        )
        sampled = _sample_vectors(vectors, n_pivots, "pivot").toArrow()["vector"]
        points = to_matrix(sampled) if len(sampled) else np.zeros((1, 0))
        # Deduplicate so that a frequently repeated vector does not take up many pivot slots.
        points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
        pivots = vectors.sparkSession.sparkContext.broadcast(points)
        n_files = min(math.ceil(max(n_vectors, 1) / config.tile_vectors), len(points))
        postings = vectors.withColumns(
            {
                "file": _nearest_pivots(pivots, 1, among=n_files)[0],
                "permutation": _nearest_pivots(pivots, config.depth),
            }
        )
        return cls(store(postings), pivots, n_files, config)

    def calibrate(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        n_trials: int = N_TRIAL_QUERIES,
    ) -> SearchParams:
        """Find search parameters that meet ``target_recall`` at ``k`` on ``n_trials`` sampled vectors.

        The allowed misses are split evenly between unprobed posting lists and the footrule radius.
        """
        trials = store(
            _sample_vectors(self.postings, n_trials, "trial").select("id", "vector")
        )
        ground_truth = self.exact_search(trials, k).join(
            trials, col("query_id") == col("id")
        )
        true_neighbours = LookupTable.stored(
            ground_truth.selectExpr("vec_id AS id", "vector AS query")
        )
        pairs = true_neighbours.join(
            self.postings.drop("vector"), ["id"], spread_by=None
        ).toArrow()
        if not len(pairs):
            return SearchParams(self.n_files, math.inf)
        queries = to_matrix(pairs["query"])
        pivots = self.pivots.value
        pivot_ids = to_matrix(pairs["permutation"], np.int32)
        ranks = np.take_along_axis(
            permutations.pivot_ranks(queries, pivots), pivot_ids, axis=1
        )
        footrules = np.abs(ranks - np.arange(pivot_ids.shape[1])).sum(axis=1)
        file_ranks = permutations.pivot_ranks(queries, pivots[: self.n_files])
        probe_ranks = file_ranks[np.arange(len(pairs)), pairs["file"].to_numpy()]
        max_probe_rank, radius = np.quantile(
            [probe_ranks, footrules], (1 + target_recall) / 2, axis=1, method="higher"
        )
        return SearchParams(int(max_probe_rank) + 1, float(radius))

    def search(
        self, queries: DataFrame, k: int, params: SearchParams | None = None
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance
        in double precision. Ties are broken by the smaller id.

        ``queries`` must come from :func:`select_valid_vectors`; a query whose dimension differs from
        the index's has no results. A query never matches its own id, and has fewer than ``k``
        results only if the index has no more. If ``params`` is omitted, calibration runs first.
        """
        params = params or self.calibrate(k)
        pivots = self.pivots
        radius = params.radius

        def select_by_footrule(
            query_batch: pa.Table, posting_batch: pa.Table
        ) -> np.ndarray:
            ranks = permutations.pivot_ranks(
                to_matrix(query_batch["vector"]), pivots.value
            )
            distances = permutations.footrule_distances(
                ranks, to_matrix(posting_batch["permutation"], np.int16)
            )
            return permutations.candidate_masks(distances, radius, at_least=k + 1)

        return self._search(queries, k, params.n_files, select_by_footrule)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the brute-force equivalent of :meth:`search`, as ground truth for measuring recall."""
        return self._search(
            queries,
            k,
            self.n_files,
            lambda probes, postings: np.ones((len(probes), len(postings)), bool),
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the postings that can rank in the top ``k``: the lowest ``k + 1`` ids per vector."""
        if k not in self._contenders_by_k:
            candidates = top_k(self.postings, k + 1, ["vector"], ["id"], spread_by="id")
            self._contenders_by_k[k] = store(candidates.drop("rank"))
        return self._contenders_by_k[k]

    def _search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        select_candidates: CandidateSelector,
    ) -> DataFrame:
        postings = self._contenders(k)
        list_sizes = dict(postings.groupBy("file").count().collect())
        # Probe enough posting lists that even the smallest ones hold k + 1 vectors in total.
        cumulative_sizes = np.cumsum(
            sorted(list_sizes.get(file, 0) for file in range(self.n_files))
        )
        n_probes = max(n_probes, int(np.searchsorted(cumulative_sizes, k + 1)) + 1)
        routed_queries = store(
            queries.filter(size("vector") == self.pivots.value.shape[1]).select(
                "id",
                "vector",
                _nearest_pivots(self.pivots, n_probes, self.n_files).alias("files"),
            )
        )
        probes = routed_queries.select("id", "vector", explode("files").alias("file"))
        tile_counts = create_local_df(
            queries.sparkSession,
            [
                (
                    file,
                    math.ceil(list_sizes[file] / self.shape.tile_vectors),
                    math.ceil(n_queries / self.shape.tile_queries),
                )
                for file, n_queries in probes.groupBy("file").count().collect()
                if file in list_sizes
            ],
            "file smallint, n_parts int, n_blocks int",
        )

        def search_tile(query_batch: pa.Table, posting_batch: pa.Table) -> pa.Table:
            matches = []
            if len(query_batch) and len(posting_batch):
                matches = permutations.rerank(
                    query_batch,
                    posting_batch,
                    select_candidates(query_batch, posting_batch),
                    k,
                )
            return pa.Table.from_struct_array(pa.array(matches, _RESULT_ARROW_TYPE))

        matches = (
            _group_by_tile(probes, tile_counts, own="block", every="part")
            .cogroup(_group_by_tile(postings, tile_counts, own="part", every="block"))
            .applyInArrow(search_tile, _RESULT_SCHEMA)
        )
        nearest = top_k(
            matches, k, ["query_id"], ["score", "vec_id"], spread_by="vec_id"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")


def _sample_vectors(vectors: DataFrame, n_rows: int, salt: str) -> DataFrame:
    return vectors.orderBy(xxhash64("id", lit(salt))).limit(n_rows)


def _nearest_pivots(pivots: Broadcast, depth: int, among: int | None = None) -> Column:
    """Return the ``depth`` pivots nearest to ``vector``, in order, out of the first ``among``."""

    @arrow_udf("array<smallint>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        pivot_ids = permutations.pivot_permutations(
            to_matrix(vectors), pivots.value[:among], depth
        )
        return pa.array(list(pivot_ids), pa.list_(pa.int16()))

    return find_nearest("vector")


def _group_by_tile(
    df: DataFrame, tile_counts: DataFrame, own: str, every: str
) -> GroupedData:
    """Group one side by tile, hash-bucketing rows along ``own`` and replicating along ``every``."""
    return (
        df.join(broadcast(tile_counts), "file")
        .withColumn(own, hash_bucket("id", col(f"n_{own}s")))
        .withColumn(every, explode(sequence(lit(0), col(f"n_{every}s") - 1)))
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        .select(*(col(name).alias(name) for name in (*df.columns, "part", "block")))
        .groupBy("file", "part", "block")
    )
