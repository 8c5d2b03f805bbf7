"""Run both analysis jobs on one archive and report their results per shard.

Within the output folder, :mod:`~hemicycle.jobs.topics_and_keywords` writes to ``shards/`` and
:mod:`~hemicycle.jobs.classify_and_cluster` writes to ``models/``. Each job resumes independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hemicycle.concurrency import run_all
from hemicycle.jobs import classify_and_cluster, topics_and_keywords
from hemicycle.sources.folders import Folder
from hemicycle.sources.shards import read_archive

_PER_SHARD_COLUMNS = ("n_topics", "top_singular_value", "n_keyword_groups")
_OVERALL_COLUMNS = ("n_train", "n_test", "nb_accuracy", "svm_accuracy", "silhouette")


def run(
    spark: SparkSession,
    speeches_path: str,
    stop_words_path: str,
    parties_path: str,
    output_dir: str,
    sample: bool = False,
) -> DataFrame:
    """Run both jobs and return one row per shard with its counts and the overall model scores.

    The speeches can be a single table or one path per shard. ``sample`` applies to the models only.
    """
    output = Folder(spark, output_dir)
    input_paths = (speeches_path, stop_words_path)
    models_folder = output / "models"
    shard_summary, scores = run_all(
        spark,
        lambda: topics_and_keywords.run(spark, *input_paths, (output / "shards").path),
        lambda: classify_and_cluster.run(
            spark, *input_paths, parties_path, models_folder.path, sample
        ),
    )
    clustered_counts = (
        read_archive(spark, speeches_path, ("speech_id", "shard"))
        .join((models_folder / "clusters").read(), "speech_id", "left_semi")
        .groupBy("shard")
        .count()
    )
    overall_scores = scores.first()
    dtypes = dict(scores.dtypes)
    return shard_summary.join(clustered_counts, "shard", "left").select(
        "shard",
        "n_speeches",
        "n_documents",
        coalesce("count", lit(0)).alias("n_clustered"),
        *_PER_SHARD_COLUMNS,
        *(
            lit(overall_scores[name]).cast(dtypes[name]).alias(name)
            for name in _OVERALL_COLUMNS
        ),
    )
