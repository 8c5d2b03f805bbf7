"""Per-cluster summary statistics and the distances derived from them.

A cluster's size, mean and mean squared norm determine the mean squared distance from any point
to its members. The silhouette therefore needs two passes and no pairwise document comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    element_at,
    get,
    lit,
    spark_partition_id,
)

from hemicycle.functions.numbers import array_argmin
from hemicycle.functions.vectors import map_vector_batches
from hemicycle.linalg.sparse import SparseRows, to_list_array, from_lists

# Tolerance for treating distances as equal, relative to the squared norms they are computed from.
_NOISE_TOLERANCE = 1e-12

# Salt buckets per cluster, so that a single reducer does not merge all of its partial sums.
_PARTS_PER_CLUSTER = 16


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster statistics: one element, or row of ``means``, per label, in ascending label order."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    mean_squares: np.ndarray

    @classmethod
    def measure(
        cls,
        clustered: DataFrame,
        vector_col: str = "features",
        weight: Column | float = 1.0,
    ) -> Centres:
        """Aggregate the vectors of each ``cluster``, weighted by ``weight``.

        The sums are collected to the driver, so the number of clusters must be small.
        """
        sums = Summarizer.metrics("sum", "normL2").summary(col(vector_col), lit(weight))
        partials = (
            clustered.withColumn("part", spark_partition_id() % _PARTS_PER_CLUSTER)
            .groupBy("cluster", "part")
            .agg(F.sum(lit(weight)).alias("size"), sums.alias("sums"))
            .select("cluster", "part", "size", "sums.*")
            .collect()
        )
        labels = np.unique([row.cluster for row in partials]).astype(int)
        sizes, sum_squares = np.zeros((2, len(labels)))
        totals = np.zeros((len(labels), len(partials[0].sum) if partials else 0))
        for cluster, _, size, total, norms in sorted(partials):
            index = np.searchsorted(labels, cluster)
            sizes[index] += size
            totals[index] += total.toArray()
            sum_squares[index] += norms.dot(norms)
        return cls(labels, sizes, totals / sizes[:, None], sum_squares / sizes)

    @classmethod
    def pool(cls, *parts: Centres) -> Centres:
        """Merge all clusters of ``parts`` that have the same label."""
        labels, inverse = np.unique(
            np.hstack([part.labels for part in parts]), return_inverse=True
        )
        weights = np.eye(len(labels))[:, inverse] * np.hstack(
            [part.sizes for part in parts]
        )
        sizes = weights.sum(axis=1)
        weights /= sizes[:, None]
        means = weights @ np.vstack([part.means for part in parts])
        return cls(
            labels,
            sizes,
            means,
            weights @ np.hstack([part.mean_squares for part in parts]),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Centres:
        table = df.toArrow().sort_by("cluster")
        labels, sizes, squares = (
            table[c].to_numpy() for c in ("cluster", "size", "mean_square")
        )
        return cls(labels, sizes, from_lists(table["mean"]), squares)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame with columns (cluster, size, mean[], mean_square)."""
        columns = {
            "cluster": pa.array(self.labels, pa.int32()),
            "size": self.sizes,
            "mean": to_list_array(self.means),
            "mean_square": self.mean_squares,
        }
        return spark.createDataFrame(pa.table(columns))

    def __len__(self) -> int:
        return len(self.labels)

    def have_spread(self) -> np.ndarray:
        """Return a mask of the clusters with non-zero variance (not all vectors identical)."""
        return (self.means**2).sum(axis=1) < (1 - _NOISE_TOLERANCE) * self.mean_squares

    def only(self, mask: np.ndarray) -> Centres:
        return Centres(
            self.labels[mask],
            self.sizes[mask],
            self.means[mask],
            self.mean_squares[mask],
        )

    def relabelled(self, labels: np.ndarray) -> Centres:
        """Give the clusters new ``labels``, merging those that get the same one."""
        return Centres.pool(replace(self, labels=labels))

    def reweighted(self, factor: float) -> Centres:
        return replace(self, sizes=self.sizes * factor)

    def squared_distances(self) -> Column:
        """Return the array of squared distances from a row's ``features`` to every cluster mean."""
        means = self.means
        return map_vector_batches(
            lambda rows: rows.squared_distances(means), "array<double>", "features"
        )

    def own_squared_distance(self) -> Column:
        """Return the squared distance from a row's ``features`` to the mean of its ``cluster``."""
        position = array_position(self._label_array(), col("cluster"))
        return element_at(self.squared_distances(), position.cast("int"))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and its ``squared_distance``. Ties go to the lowest label."""
        nearest = {
            "cluster": get(self._label_array(), array_argmin("_distances")),
            "squared_distance": array_min("_distances"),
        }
        with_distances = vectors.withColumn("_distances", self.squared_distances())
        return with_distances.withColumns(nearest).drop("_distances")

    def silhouette(self, cluster: str | Column = "cluster") -> Column:
        """Return each row's silhouette, ``(b - a) / max(a, b)``; null if fewer than two clusters.

        ``a`` is the row's mean squared distance to the other members of its ``cluster``, and ``b``
        is the smallest such mean for any other cluster. A document in a singleton cluster scores 0.
        """
        if len(self) < 2:
            return lit(None).cast("double")
        labels = self.labels
        sizes = self.sizes
        means = self.means
        mean_squares = self.mean_squares

        def score_batch(rows: SparseRows, clusters: np.ndarray) -> np.ndarray:
            own_idx = np.arange(rows.n_rows), np.searchsorted(labels, clusters)
            magnitudes = rows.squared_norms()[:, None] + mean_squares
            distances = np.maximum(magnitudes - 2 * rows.dots(means), 0.0)
            size = sizes[own_idx[1]]
            within = distances[own_idx] * size / np.maximum(size - 1, 1)
            distances[own_idx] = np.inf
            between = distances.min(axis=1)
            valid = (size > 1) & (
                np.abs(between - within) > _NOISE_TOLERANCE * magnitudes[own_idx]
            )
            scores = np.zeros(rows.n_rows)
            return np.divide(
                between - within, np.maximum(within, between), scores, where=valid
            )

        return map_vector_batches(score_batch, "double", "features", cluster)

    def _label_array(self) -> Column:
        return lit(self.labels.tolist()).cast("array<int>")
