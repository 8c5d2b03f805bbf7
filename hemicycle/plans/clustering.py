"""Speech and member clustering, with cluster quality metrics and membership reports."""

from pyspark.sql import DataFrame, SparkSession

from hemicycle.functions.parties import party_index
from hemicycle.functions.vectors import norm
from hemicycle.operators import cluster_reports
from hemicycle.operators.bisection import bisect
from hemicycle.operators.clustering import (
    sweep_cluster_counts,
    with_distances,
    with_silhouettes,
)
from hemicycle.operators.features import minmax_scale, l2_normalise
from hemicycle.operators.keywords import vectorise_groups
from hemicycle.operators.similarity import nearest_neighbours
from hemicycle.operators.vocabulary import vectorise
from hemicycle.plans.inputs import InputTables
from hemicycle.plans.topics import fit_archive_topics
from hemicycle.settings import CLUSTER_VOCABULARY, MEMBER_VOCABULARY, SPEAKER
from hemicycle.sources import sinks
from hemicycle.sources.workspace import checkpoint, output_folder


def speech_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cluster assignment and silhouette score of each speech.

    Also appends the distinct cluster IDs and the mean silhouette score to a JSON report.
    """
    clustered = _cluster_speeches(spark, data_dir, *SPEAKER)
    scored = checkpoint(with_silhouettes(clustered, ["speech_id", *SPEAKER]))
    output = output_folder(spark, output_dir, "cluster-quality")
    cluster_reports.summarise_quality(scored).write.json(
        output.path, mode="append", ignoreNullFields=False
    )
    return scored


def cluster_member_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count speeches by cluster and member, and append the counts as CSV per cluster."""
    return _publish_counts(spark, data_dir, "member_name", output_dir)


def cluster_party_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count named members' speeches by cluster and party, and append the counts as CSV."""
    return _publish_counts(spark, data_dir, "political_party", output_dir)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, number of speeches with a party, and dispersion."""
    return cluster_reports.summary(
        _cluster_speeches(spark, data_dir, "political_party")
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cluster and overall mean silhouette scores to find poorly separated clusters."""
    scored = with_silhouettes(_cluster_speeches(spark, data_dir), [])
    return cluster_reports.mean_silhouettes(scored, "cluster")


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked terms of each centroid, for labelling the clusters."""
    vectors, vocabulary = InputTables(spark, data_dir).speech_vectors()
    return cluster_reports.centre_terms(bisect(vectors), vocabulary)


def cluster_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct members and parties in each cluster."""
    return cluster_reports.list_members_and_parties(
        _cluster_speeches(spark, data_dir, *SPEAKER)
    )


def cluster_speech_listing(
    spark: SparkSession, data_dir: str, cluster: int | None = None
) -> DataFrame:
    """List clustered speeches globally sorted by party, optionally filtered to one ``cluster``."""
    return cluster_reports.list_speeches(
        _cluster_speeches(spark, data_dir, *SPEAKER), cluster
    )


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, max_k: int = 8
) -> DataFrame:
    """Return the clusterings and silhouette scores for k from 2 to ``max_k``, for tuning k."""
    vectors, _ = InputTables(spark, data_dir).speech_vectors()
    return sweep_cluster_counts(vectors, "speech_id", range(2, max_k + 1))


def unit_length_speech_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster L2-normalised speech vectors, so clusters reflect subject rather than length."""
    vectors, _ = InputTables(spark, data_dir).speech_vectors()
    normalised = l2_normalise(vectors.withColumn("norm", norm("features")))
    return with_distances(bisect(normalised), ["speech_id", "norm"])


def scaled_speech_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster speeches on features min-max scaled to [-1, 1], so no single term dominates."""
    vectors, vocabulary = InputTables(spark, data_dir).speech_vectors()
    return with_distances(
        bisect(minmax_scale(vectors, vocabulary.width)), ["speech_id"]
    )


def concept_space_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster speeches by their normalised embeddings in the archive's topic space."""
    vectors, model = fit_archive_topics(InputTables(spark, data_dir))
    return bisect(checkpoint(model.bearings(vectors, ["speech_id"]))).drop("features")


def party_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline silhouette scores by treating each focus party as a cluster."""
    inputs = InputTables(spark, data_dir)
    vectors, _ = vectorise(
        inputs.party_documents(), CLUSTER_VOCABULARY, ["political_party"]
    )
    party_clusters = vectors.withColumn("cluster", party_index(inputs.parties))
    scored = with_silhouettes(party_clusters, ["political_party"])
    return cluster_reports.mean_silhouettes(scored, "political_party")


def member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster named speakers by term usage, for comparison with party affiliation."""
    documents = (
        InputTables(spark, data_dir)
        .model_documents(*SPEAKER)
        .dropna(subset="member_name")
    )
    vectors, _ = vectorise_groups(documents, SPEAKER, MEMBER_VOCABULARY)
    return with_distances(bisect(l2_normalise(vectors)), [*SPEAKER, "n_speeches"])


def similar_members(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return up to ``n`` nearest neighbours per member by cosine similarity of term vectors."""
    documents = (
        InputTables(spark, data_dir)
        .model_documents("member_name")
        .dropna(subset="member_name")
    )
    vectors, vocabulary = vectorise_groups(
        documents, ["member_name"], MEMBER_VOCABULARY
    )
    member_vectors = l2_normalise(vectors.filter(norm("counts") > 0))
    neighbours = nearest_neighbours(member_vectors, "member_name", vocabulary.width, n)
    matches = neighbours.filter(neighbours.similarity > 0)
    return matches.withColumnRenamed("neighbour", "similar_member")


def _cluster_speeches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    vectors, _ = InputTables(spark, data_dir).speech_vectors(*columns)
    return bisect(vectors)


def _publish_counts(
    spark: SparkSession, data_dir: str, column: str, output_dir: str | None
) -> DataFrame:
    clustered = _cluster_speeches(spark, data_dir, *SPEAKER)
    report = checkpoint(cluster_reports.count_speeches_by(clustered, column))
    sinks.write_cluster_report(
        report, output_folder(spark, output_dir, "cluster-report").path
    )
    return report
