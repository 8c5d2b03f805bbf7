"""Selecting, cleaning and profiling the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size, when

from hemicycle.functions.draws import is_training
from hemicycle.operators import cleaning, profiling, selection
from hemicycle.plans.inputs import InputTables
from hemicycle.settings import MIN_MODEL_TOKEN_LENGTH, SPEAKER, UNUSED_METADATA
from hemicycle.sources.workspace import checkpoint


def prepare_topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the corpus for topic modelling, dropping stop words and near-empty speeches."""
    return _select_token_columns(
        InputTables(spark, data_dir).topic_documents("shard", *SPEAKER)
    )


def prepare_model_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the corpus for classification and clustering.

    Drops stop words, short tokens and near-empty speeches.
    """
    return _select_token_columns(
        InputTables(spark, data_dir).model_documents("shard", *SPEAKER)
    )


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode documents into one row per token, including stop words, with position and speaker."""
    documents = InputTables(spark, data_dir).topic_documents("member_name")
    return documents.select(
        "speech_id", posexplode("spoken").alias("position", "term"), "member_name"
    )


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each stop word, to find unused and duplicate stop-list entries."""
    inputs = InputTables(spark, data_dir)
    return cleaning.stop_word_usage(inputs.texts(), inputs.stop_list)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and speeches removed by each cleaning rule, per shard."""
    inputs = InputTables(spark, data_dir)
    return cleaning.count_removed_by_rule(
        inputs.texts("shard"), inputs.stop_list, ["shard"]
    )


def sampled_shard_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first shard in full and a deterministic 10% sample of the remaining shards."""
    speeches = InputTables(spark, data_dir).speeches(
        "speech_id", "shard", *SPEAKER, "cleaned_speech"
    )
    return selection.sample_shards(speeches)


def labelled_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign label indices and a 75/25 train/test split to the focus parties' documents."""
    inputs = InputTables(spark, data_dir)
    documents = checkpoint(
        inputs.party_documents().select("speech_id", "political_party")
    )
    split = when(is_training(), "train").otherwise("test")
    return selection.index_parties(documents, inputs.parties).withColumn("split", split)


def complete_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeches with no missing values, ignoring metadata columns that no model uses."""
    return selection.drop_incomplete(
        InputTables(spark, data_dir).speeches(), ignore=UNUSED_METADATA
    )


def member_name_search(
    spark: SparkSession, data_dir: str, pattern: str = "%ντορ %"
) -> DataFrame:
    """Return speeches whose full member name matches the case-sensitive LIKE ``pattern``."""
    columns = ("speech_id", *SPEAKER, "parliamentary_period", "speech")
    return (
        InputTables(spark, data_dir)
        .speeches(*columns)
        .filter(col("member_name").like(pattern))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and null-like values in each column of the archive."""
    return profiling.count_missing(InputTables(spark, data_dir).speeches())


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per party, per member and for the whole archive."""
    return profiling.estimate_distinct_terms(
        InputTables(spark, data_dir).model_documents(*SPEAKER)
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of a party's tokens.

    An estimate would suffice, but exact counting is faster than a sketch and parallelises better.
    """
    documents = InputTables(spark, data_dir).model_documents("political_party")
    frequent_terms = profiling.frequent_terms(documents, ["political_party"], min_share)
    return frequent_terms.withColumnRenamed("cf", "approx_count")


def approx_speech_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speech length quantiles per party, as long speeches dominate unnormalised models."""
    inputs = InputTables(spark, data_dir)
    tokenised = cleaning.tokenise(
        inputs.texts("political_party"), inputs.stop_list, MIN_MODEL_TOKEN_LENGTH
    )
    quantiles = profiling.length_quantiles(
        tokenised, ["political_party"], (10, 25, 50, 75, 90, 99)
    )
    return quantiles.withColumnRenamed("length", "approx_length")


def _select_token_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "speech_id", "shard", *SPEAKER, "tokens", size("tokens").alias("n_tokens")
    )
