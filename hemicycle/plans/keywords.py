"""Keyword extraction for members, parties and individual speeches."""

from pyspark.sql import DataFrame, SparkSession

from hemicycle.operators import keywords
from hemicycle.operators.vocabulary import vectorise
from hemicycle.plans.inputs import InputTables
from hemicycle.settings import KEYWORD_VOCABULARY, SPEAKER, TOPIC_VOCABULARY
from hemicycle.sources import sinks
from hemicycle.sources.workspace import cached, checkpoint, output_folder


def shard_member_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract low TF-IDF keywords per shard and speaker, and write them as CSV and JSON Lines.

    Stop words are excluded when filtering speeches, but kept in each speaker's bag of words.
    """
    documents = InputTables(spark, data_dir).topic_documents("shard", *SPEAKER)
    bags = checkpoint(
        keywords.build_group_bags(documents, ["shard", *SPEAKER], tokens="spoken")
    )
    report = checkpoint(keywords.threshold_keywords(bags, SPEAKER, by=["shard"]))
    output = output_folder(spark, output_dir, "keywords")
    # Write the CSV first, so no JSON is appended if the CSV output directory is rejected.
    sinks.write_keywords_csv(report, (output / "csv").path)
    sinks.write_json(report, (output / "json").path, by="shard")
    return report


def member_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each speaker's high TF-IDF keywords across the whole archive."""
    documents = InputTables(spark, data_dir).topic_documents(*SPEAKER)
    bags = checkpoint(keywords.build_group_bags(documents, SPEAKER))
    return keywords.threshold_keywords(bags, SPEAKER, keep="above")


def member_party_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeches into one bag of words per member and party, including stop words."""
    documents = InputTables(spark, data_dir).topic_documents(*SPEAKER)
    bags = checkpoint(keywords.build_group_bags(documents, SPEAKER, tokens="spoken"))
    return keywords.with_bag_sizes(bags, SPEAKER)


def speech_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each speech that appear in no other speech by the same speaker.

    For a frequent speaker, a high proportion indicates a new subject or a misattributed speech.
    """
    documents = InputTables(spark, data_dir).topic_documents(*SPEAKER)
    with cached(documents.select("speech_id", *SPEAKER, "tokens")) as tokenised:
        return checkpoint(
            keywords.compare_terms_to_group(tokenised, "speech_id", SPEAKER)
        )


def party_period_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords by TF-IDF for each party and parliamentary period."""
    keys = ["political_party", "parliamentary_period"]
    documents = InputTables(spark, data_dir).topic_documents(*keys).dropna(subset=keys)
    bags = checkpoint(keywords.build_group_bags(documents, keys))
    return keywords.top_group_keywords(bags, keys, n, KEYWORD_VOCABULARY.max_df)


def speech_top_keywords(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` keywords by TF-IDF for each speech."""
    documents = InputTables(spark, data_dir).topic_documents()
    vectors, vocabulary = vectorise(documents, TOPIC_VOCABULARY, ["speech_id"])
    return keywords.top_document_keywords(vectors, vocabulary, "speech_id", n)
