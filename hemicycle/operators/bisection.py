"""Bisecting k-means over ``features`` vectors, with Euclidean distance."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, when

from hemicycle.operators.centres import Centres
from hemicycle.settings import CLUSTER_ITERATIONS, CLUSTER_SEED, N_CLUSTERS
from hemicycle.sources.workspace import shared_folder

# A new leaf and the leaf it was split from.
Split = tuple[int, int]


def bisect(
    vectors: DataFrame, k: int = N_CLUSTERS, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Add a ``cluster`` label, numbered consecutively from 0, to materialised vectors.

    There are fewer than ``k`` clusters only if none of them can be split any further.
    """
    if vectors.isEmpty():
        return vectors.withColumn("cluster", lit(0))
    tree = ClusterTree(vectors, k, seed)
    return tree.clustered.withColumn(
        "cluster", tree.column(np.arange(len(tree.leaves)))
    )


class ClusterTree:
    """A cluster hierarchy built by repeated bisection, which also yields every coarser clustering.

    ``clustered`` holds each vector's leaf in ``cluster``, and ``leaves`` lists the non-empty ones.
    """

    def __init__(self, vectors: DataFrame, k: int, seed: int = CLUSTER_SEED):
        self._seed = seed
        self._model = self._fit(vectors, k, "cluster")
        self._late_splits: list[Split] = []
        self.clustered = self._model.transform(vectors)
        self.leaves = np.flatnonzero(self._model.summary.clusterSizes).tolist()
        # MLlib counts a failed split of identical vectors towards k, so it can stop too early.
        for new_leaf in range(k, 2 * k - len(self.leaves)):
            if not self._split_largest(new_leaf):
                break

    def column(self, labels: np.ndarray) -> Column:
        """Map each row's leaf to its entry in ``labels``, which is aligned with ``leaves``."""
        label_by_leaf = map_from_arrays(lit(self.leaves), lit(labels.tolist()))
        return label_by_leaf[col("cluster")]

    def groupings(self) -> dict[int, np.ndarray]:
        """Return the cluster labels of the ``leaves`` for each possible number of clusters."""
        merged = np.array(self.leaves)
        groupings = {len(merged): np.arange(len(merged))}
        for leaf, source_leaf in reversed([*self._first_splits(), *self._late_splits]):
            merged[merged == leaf] = source_leaf
            clusters, labels = np.unique(merged, return_inverse=True)
            groupings.setdefault(len(clusters), labels)
        return groupings

    def _fit(self, vectors: DataFrame, k: int, output_col: str) -> BisectingKMeansModel:
        points = vectors.select("features")
        # MLlib seeds its splits in an order that depends on the partitioning, unless there is a
        # partition for every cluster.
        if points.rdd.getNumPartitions() < k:
            points = points.repartition(k)
        estimator = BisectingKMeans(k=k, maxIter=CLUSTER_ITERATIONS, seed=self._seed)
        return estimator.setPredictionCol(output_col).fit(points)

    def _split_largest(self, new_leaf: int) -> bool:
        centres = Centres.measure(self.clustered)
        divisible = centres.only(centres.have_spread())
        for leaf in divisible.labels[
            np.argsort(-divisible.sizes, kind="stable")
        ].tolist():
            is_member = col("cluster") == leaf
            split_model = self._fit(self.clustered.filter(is_member), 2, "_half")
            if all(split_model.summary.clusterSizes):
                in_new_leaf = is_member & (col("_half") == 1)
                cluster = when(in_new_leaf, new_leaf).otherwise(col("cluster"))
                predictions = split_model.transform(self.clustered)
                self.clustered = predictions.withColumn("cluster", cluster).drop(
                    "_half"
                )
                self.leaves.append(new_leaf)
                self._late_splits.append((new_leaf, leaf))
                return True
        return False

    def _first_splits(self) -> list[Split]:
        """Return MLlib's splits in the order it made them: breadth-first, larger clusters first."""
        # MLlib only exposes the tree structure through the saved model.
        with shared_folder(self.clustered.sparkSession).staging() as model_dir:
            self._model.save(model_dir.path)
            tree = (model_dir / "data/data").read(
                "index int, size bigint, children array<int>"
            )
            nodes = tree.collect()
        sizes = {index: size for index, size, _ in nodes}
        children = {index: child_ids for index, _, child_ids in nodes}

        def first_leaf(node: int) -> int:
            return first_leaf(children[node][0]) if children[node] else node

        splits = []
        level = children.keys() - {
            child for child_ids in children.values() for child in child_ids
        }
        while level:
            level = sorted(level, key=lambda node: (-sizes[node], first_leaf(node)))
            for node in level:
                splits += [
                    (first_leaf(right), first_leaf(node))
                    for right in children[node][1:]
                ]
            level = [child for node in level for child in children[node]]
        return splits
