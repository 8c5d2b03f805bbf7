"""Vocabularies and feature vectors of the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, inline, lit, size

from hemicycle.functions.vectors import vector_entries
from hemicycle.operators import features
from hemicycle.operators.coverage import compare_vocabularies
from hemicycle.operators.vocabulary import fit_vocabularies, term_statistics, vectorise
from hemicycle.plans.inputs import InputTables
from hemicycle.settings import CLUSTER_VOCABULARY, TOPIC_VOCABULARY


def shard_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic vocabulary per shard and return its terms with their frequencies and IDF."""
    documents = InputTables(spark, data_dir).topic_documents("shard")
    statistics = term_statistics(documents, ["shard"])
    vocabularies, _ = fit_vocabularies(statistics, TOPIC_VOCABULARY, ["shard"])
    return vocabularies.select("shard", "term", "term_id", "cf", "df", "idf")


def speech_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts and TF-IDF weights per speech, using one archive-wide vocabulary."""
    vectors, vocabulary = InputTables(spark, data_dir).speech_vectors()
    return features.tfidf_rows(vectors, vocabulary, "speech_id")


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the TF-IDF weights to [-1, 1] per term.

    Terms absent from a speech are implicitly -1 and are omitted from the output.
    """
    vectors, vocabulary = InputTables(spark, data_dir).speech_vectors()
    return features.minmax_rows(vectors, vocabulary, "speech_id")


def assembled_speech_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per speech: token count, distinct term count, then TF-IDF weights.

    Returns one row per non-zero vector entry.
    """
    count_features = {
        "n_tokens": size("tokens"),
        "n_terms": size(array_distinct("tokens")),
    }
    documents = (
        InputTables(spark, data_dir).model_documents().withColumns(count_features)
    )
    vectors, vocabulary = vectorise(
        documents, CLUSTER_VOCABULARY, ["speech_id", *count_features]
    )
    assembled = features.assemble(vectors, [*count_features, "features"], "assembled")
    return assembled.select(
        "speech_id",
        inline(vector_entries("assembled", "position", "value")),
        lit(len(count_features) + len(vocabulary)).alias("n_features"),
    ).filter(col("value") != 0)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each speech's terms using feature hashing, which needs no fitted vocabulary."""
    hashed = features.hash_counts(InputTables(spark, data_dir).model_documents())
    entries = hashed.select(
        "speech_id", inline(vector_entries("counts", "bucket", "tf"))
    )
    return entries.withColumn("tf", entries.tf.cast("bigint"))


def term_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's hash bucket and collisions, for mapping hashed features back to terms."""
    return features.term_buckets(InputTables(spark, data_dir).model_documents())


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary settings by token coverage and number of speeches with empty vectors."""
    return compare_vocabularies(
        InputTables(spark, data_dir).model_documents(),
        "speech_id",
        sizes=(100, 2000, 5000, 8000),
        max_df_percents=(20, 30, 50),
    )
