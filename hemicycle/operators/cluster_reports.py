"""Cluster membership and quality reports. Inputs have a low-cardinality ``cluster`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    rint,
    row_number,
    sort_array,
)

from hemicycle.functions.vectors import array_norm
from hemicycle.operators.centres import Centres
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vocabulary import Vocabulary
from hemicycle.settings import SPEAKER
from hemicycle.sources.workspace import checkpoint


def count_speeches_by(clustered_df: DataFrame, column: str) -> DataFrame:
    """Count speeches with a non-null member name (``n_speeches``) by cluster and ``column``."""
    return clustered_df.groupBy("cluster", column).agg(
        count("member_name").alias("n_speeches")
    )


def list_members_and_parties(clustered_df: DataFrame) -> DataFrame:
    """Return the distinct members and parties of each cluster as (cluster, kind, name)."""
    name_by_kind = create_map(
        lit("member"), "member_name", lit("party"), "political_party"
    )
    return clustered_df.select(
        "cluster", explode(name_by_kind).alias("kind", "name")
    ).distinct()


def party_counts(clustered_df: DataFrame) -> DataFrame:
    """Count speeches with a non-null party (``n_with_party``) by cluster."""
    return clustered_df.groupBy("cluster").agg(
        count("political_party").alias("n_with_party")
    )


def list_speeches(clustered_df: DataFrame, cluster: int | None = None) -> DataFrame:
    """Return speeches with :func:`party_counts`, sorted by party, optionally for one cluster.

    The counts use a join rather than a window, and the speech id is a secondary sort key, to
    avoid skew from a large cluster or party landing in a single task.
    """
    if cluster is not None:
        clustered_df = clustered_df.filter(col("cluster") == cluster)
    speeches = checkpoint(clustered_df.select("speech_id", *SPEAKER, "cluster"))
    joined_df = lookup_join(
        speeches, party_counts(speeches), ["cluster"], spread_by="speech_id"
    )
    return joined_df.orderBy(asc_nulls_first("political_party"), "speech_id")


def summarise_quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with ``n_documents``, the distinct ``clusters`` and ``mean_silhouette``."""
    return scored_df.agg(
        count("*").alias("n_documents"),
        sort_array(collect_set("cluster")).alias("clusters"),
        avg("silhouette").alias("mean_silhouette"),
    )


def mean_silhouettes(scored_df: DataFrame, by: str) -> DataFrame:
    """Return ``n_documents`` and mean ``silhouette`` per group, plus ``overall_silhouette``."""
    groups = checkpoint(
        scored_df.groupBy(by).agg(
            count("*").alias("n_documents"), avg("silhouette").alias("silhouette")
        )
    )
    overall = groups.agg(
        F.sum(col("silhouette") * col("n_documents")) / F.sum("n_documents")
    )
    return groups.withColumn("overall_silhouette", overall.scalar())


def summary(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid norm and within-cluster sum of squares."""
    features_df = checkpoint(
        clustered_df.select("cluster", "political_party", "features")
    )
    centres = Centres.measure(features_df).to_frame(features_df.sparkSession)
    centres = centres.withColumn("centre_norm", array_norm(col("mean")))
    variance = greatest(col("mean_square") - col("centre_norm") ** 2, lit(0.0))
    return centres.join(party_counts(features_df), "cluster").select(
        "cluster",
        col("size").cast("bigint").alias("n_documents"),
        "n_with_party",
        "centre_norm",
        (col("size") * variance).alias("within_ss"),
    )


def centre_terms(clustered_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the mean TF-IDF ``value`` and its ``rank`` for each cluster and vocabulary term."""
    centres = Centres.measure(clustered_df, "counts").to_frame(
        clustered_df.sparkSession
    )
    term_means = centres.select(
        "cluster",
        col("size").cast("bigint").alias("n_documents"),
        posexplode("mean").alias("term_id", "mean_count"),
    )
    # Round back to integer counts so floating-point error from averaging does not break ties.
    occurrences = rint(term_means.mean_count * term_means.n_documents)
    mean_tfidf = occurrences * col("idf") / term_means.n_documents
    terms = vocabulary.look_up(term_means, "term_id").withColumn("value", mean_tfidf)
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("value"), "term_id")
    )
    return terms.select("cluster", "term", "n_documents", "value", rank.alias("rank"))
