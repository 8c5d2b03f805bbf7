"""Evaluate both party classifiers and publish speech clusters from a shared cleaned corpus.

Each output is published atomically, and a restart computes only the missing ones:

- ``corpus/``: the cleaned documents (Parquet)
- ``scores/``: hold-out counts and scores per model and party (Parquet)
- ``clusters/``: each document's cluster and silhouette (Parquet)
- ``members/`` and ``parties/``: speech counts per member and party (CSV, one folder per cluster)
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    when,
)

from hemicycle.concurrency import run_all
from hemicycle.functions.draws import is_training
from hemicycle.operators import cluster_reports
from hemicycle.operators.cleaning import StopList, prepare_documents
from hemicycle.operators.clustering import cluster_documents, with_silhouettes
from hemicycle.operators.evaluation import compare_classifiers
from hemicycle.operators.selection import filter_by_parties, sample_shards
from hemicycle.settings import MIN_MODEL_TOKEN_LENGTH, SPEAKER
from hemicycle.sources import sinks, tables
from hemicycle.sources.folders import Folder
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.shards import read_archive
from hemicycle.sources.workspace import ensure_min_parallelism

_ID_COLUMNS = ("speech_id", *SPEAKER)


def run(
    spark: SparkSession,
    speeches_path: str,
    stop_words_path: str,
    parties_path: str,
    output_dir: str,
    sample: bool = False,
) -> DataFrame:
    """Compute any missing outputs and return a single-row summary of the scores.

    The speeches can be a single table or one path per shard. With ``sample``, the corpus is
    shard 0 plus 10% of each remaining shard. An output folder created with different inputs or
    settings is rejected.
    """
    columns = (*_ID_COLUMNS, "cleaned_speech", *(["shard"] if sample else []))
    speeches = read_archive(spark, speeches_path, columns)
    stop_list = StopList(tables.read_stop_words(spark, stop_words_path))
    parties = tables.read_parties(spark, parties_path)
    output = Folder(spark, output_dir)
    inputs = {
        "speeches": speeches_path,
        "stop_words": stop_words_path,
        "parties": parties_path,
    }
    claim_output(output, inputs, sample=sample)

    def build_corpus() -> DataFrame:
        input_df = ensure_min_parallelism(
            sample_shards(speeches) if sample else speeches, "speech_id"
        )
        documents = prepare_documents(input_df, stop_list, MIN_MODEL_TOKEN_LENGTH)
        return documents.select(*_ID_COLUMNS, "tokens")

    corpus = _table(output / "corpus", build_corpus)
    scores, clusters = run_all(
        spark,
        lambda: _table(
            output / "scores",
            lambda: compare_classifiers(filter_by_parties(corpus, parties), parties),
        ),
        lambda: _publish_clusters(corpus, output),
    )
    return _summarise(scores, clusters, parties)


def _table(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read the table in ``folder``, computing and publishing it first if it does not exist."""
    folder.publish(lambda path: compute().write.parquet(path))
    return folder.read()


def _publish_clusters(corpus: DataFrame, output: Folder) -> DataFrame:
    def compute_clusters() -> DataFrame:
        clustered, _ = cluster_documents(corpus, _ID_COLUMNS)
        return with_silhouettes(clustered, _ID_COLUMNS)

    def publish_report(name: str, column: str) -> None:
        counts = cluster_reports.count_speeches_by(clusters, column)
        (output / name).publish(lambda path: sinks.write_cluster_report(counts, path))

    clusters = _table(output / "clusters", compute_clusters)
    publish_report("members", "member_name")
    publish_report("parties", "political_party")
    return clusters


def _summarise(
    scores: DataFrame, clusters: DataFrame, parties: Sequence[str]
) -> DataFrame:
    def get_metric(model: str, metric: str) -> Column:
        return F.max(when(scores.model == model, scores[metric]))

    classifier_metrics = struct(
        get_metric("naive_bayes", "accuracy").alias("nb_accuracy"),
        get_metric("naive_bayes", "weighted_f1").alias("nb_f1"),
        get_metric("linear_svm", "accuracy").alias("svm_accuracy"),
        get_metric("linear_svm", "weighted_f1").alias("svm_f1"),
    )
    is_labelled = col("political_party").isin(list(parties))
    counts = clusters.agg(
        count_if(is_labelled & is_training()).alias("n_train"),
        count_if(is_labelled & ~is_training()).alias("n_test"),
        count("*").alias("n_clustered"),
        size(collect_set("cluster")).alias("n_clusters"),
        avg("silhouette").alias("silhouette"),
    )
    return counts.withColumn(
        "classifiers", scores.agg(classifier_metrics).scalar()
    ).select(
        "n_train", "n_test", "classifiers.*", "n_clustered", "n_clusters", "silhouette"
    )
