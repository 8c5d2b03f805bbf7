"""Document clustering and per-document cluster quality metrics.

Input vectors must be checkpointed. Cluster assignments are recomputed on each pass, which is
cheaper than checkpointing the vectors a second time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from hemicycle.operators.bisection import ClusterTree, bisect
from hemicycle.operators.centres import Centres
from hemicycle.operators.vocabulary import Vocabulary, vectorise
from hemicycle.settings import CLUSTER_VOCABULARY, N_CLUSTERS


def cluster_documents(
    documents: DataFrame, keep_cols: Sequence[str], k: int = N_CLUSTERS
) -> tuple[DataFrame, Vocabulary]:
    """Run the standard clustering of speeches on their unnormalised TF-IDF vectors."""
    vectors, vocabulary = vectorise(documents, CLUSTER_VOCABULARY, keep_cols)
    return bisect(vectors, k), vocabulary


def with_distances(clustered_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols``, ``cluster`` and the ``squared_distance`` to the cluster centroid."""
    distance = Centres.measure(clustered_df).own_squared_distance()
    return clustered_df.select(
        *keep_cols, "cluster", distance.alias("squared_distance")
    )


def with_silhouettes(clustered_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols``, ``cluster`` and each document's squared-Euclidean ``silhouette``."""
    silhouette = Centres.measure(clustered_df).silhouette()
    return clustered_df.select(*keep_cols, "cluster", silhouette.alias("silhouette"))


def sweep_cluster_counts(
    vectors: DataFrame, key: str, k_values: Sequence[int]
) -> DataFrame:
    """Return (k, key, cluster, mean_silhouette) for each cluster count in ``k_values``.

    Bisecting is hierarchical, so a single fit at the largest k yields every smaller clustering.
    """
    if vectors.isEmpty():
        empty_df = vectors.select(lit(0), key, lit(0), lit(0.0))
        return empty_df.toDF("k", key, "cluster", "mean_silhouette")
    tree = ClusterTree(vectors, max(k_values))
    leaf_centres = Centres.measure(tree.clustered)
    label_maps_by_k = tree.groupings()
    label_maps = [label_maps_by_k[min(k, len(leaf_centres))] for k in k_values]
    cluster_cols = list(map(tree.column, label_maps))
    silhouettes = [
        leaf_centres.relabelled(label_map).silhouette(cluster_col)
        for label_map, cluster_col in zip(label_maps, cluster_cols)
    ]
    mean_silhouettes = tree.clustered.agg(*map(avg, silhouettes)).first()
    result_structs = [
        struct(
            lit(k).alias("k"),
            col(key),
            cluster_col.alias("cluster"),
            lit(mean_silhouette).cast("double").alias("mean_silhouette"),
        )
        for k, cluster_col, mean_silhouette in zip(
            k_values, cluster_cols, mean_silhouettes
        )
    ]
    return tree.clustered.select(inline(array(*result_structs)))


@dataclass(frozen=True)
class ClusterModel:
    """A fitted vocabulary and centroids for assigning new documents to existing clusters."""

    vocabulary: Vocabulary
    centres: Centres

    @classmethod
    def fit(cls, documents: DataFrame, k: int = N_CLUSTERS) -> ClusterModel:
        clustered_df, vocabulary = cluster_documents(documents, [], k)
        return cls(vocabulary, Centres.measure(clustered_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        vocabulary = Vocabulary.from_table(
            spark.read.parquet(f"{path}/vocabulary").toArrow()
        )
        return cls(
            vocabulary, Centres.from_frame(spark.read.parquet(f"{path}/centres"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.to_frame(spark).coalesce(1).write.parquet(f"{path}/vocabulary")
        self.centres.to_frame(spark).coalesce(1).write.parquet(f"{path}/centres")

    def assign(self, documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the nearest ``cluster`` and its centroid's ``squared_distance``."""
        assigned_df = self.centres.assign(self.vocabulary.transform(documents))
        return assigned_df.select(*keep_cols, "cluster", "squared_distance")
