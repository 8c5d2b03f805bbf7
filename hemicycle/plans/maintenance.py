"""Entry points that run the restartable batch jobs on the standard input tables.

If ``output_dir`` is omitted, each run writes to a new location under the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from hemicycle.jobs import (
    classify_and_cluster,
    corpus_statistics,
    merge_feed,
    topics_and_keywords,
)
from hemicycle.operators.versions import CORRECTED_COLUMNS
from hemicycle.plans.inputs import InputTables
from hemicycle.sources.workspace import output_folder


def topics_and_keywords_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the topics and member keywords of each shard, and return a per-shard summary."""
    paths = map(InputTables(spark, data_dir).path, ("speeches", "stop_words"))
    output = output_folder(spark, output_dir, "topics-and-keywords")
    return topics_and_keywords.run(spark, *paths, output.path)


def classify_and_cluster_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample: bool = False,
) -> DataFrame:
    """Evaluate both party classifiers, cluster all speeches and publish the cluster reports."""
    paths = map(
        InputTables(spark, data_dir).path, ("speeches", "stop_words", "focus_parties")
    )
    output = output_folder(spark, output_dir, "classify-and-cluster")
    return classify_and_cluster.run(spark, *paths, output.path, sample)


def merge_speech_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the archive. ``origin`` is 'kept', 'updated' or 'inserted'."""
    paths = map(InputTables(spark, data_dir).path, ("speeches", "speech_feed"))
    merged = merge_feed.run(
        spark, *paths, output_folder(spark, output_dir, "archive").path
    )
    return merged.select("speech_id", "shard", *CORRECTED_COLUMNS, "origin")


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored term statistics from the feed, and return the vocabulary diff."""
    paths = map(
        InputTables(spark, data_dir).path, ("speeches", "speech_feed", "stop_words")
    )
    output = output_folder(spark, output_dir, "term-statistics")
    return corpus_statistics.run(spark, *paths, output.path)
