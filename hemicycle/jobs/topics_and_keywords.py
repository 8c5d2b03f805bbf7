"""Publish the topics and member keywords of every archive shard.

Results are written as JSON Lines to ``topics/``, ``keywords/`` and ``summary/``, each partitioned
into ``shard=<n>`` folders. A shard's summary is published last as its completion marker, so an
interrupted run resumes with the remaining shards. Resuming fails if the inputs have changed.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, get, lit

from hemicycle.concurrency import run_all
from hemicycle.functions.numbers import total
from hemicycle.functions.tokens import is_document_marker
from hemicycle.operators.cleaning import StopList, prepare_documents
from hemicycle.operators.group_topics import fit_group_topics
from hemicycle.operators.keywords import build_group_bags, threshold_keywords
from hemicycle.operators.topics import top_concept_terms, topic_records
from hemicycle.settings import SPEAKER
from hemicycle.sources import sinks, tables
from hemicycle.sources.folders import Folder
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.shards import read_archive
from hemicycle.sources.workspace import (
    cached,
    checkpoint,
    create_local_df,
    ensure_min_parallelism,
)

MAX_SHARDS_PER_BATCH = 24
MAX_SPEECHES_PER_BATCH = 10_000_000

SUMMARY_SCHEMA = (
    "shard int, n_speeches bigint, n_documents bigint, n_terms int, n_topics int,"
    " top_singular_value double, n_groups bigint, n_keyword_groups bigint"
)


def run(
    spark: SparkSession,
    speeches_path: str,
    stop_words_path: str,
    output_dir: str,
    shards_at_once: int = MAX_SHARDS_PER_BATCH,
    speeches_at_once: int = MAX_SPEECHES_PER_BATCH,
) -> DataFrame:
    """Analyse the pending shards and return the summary for all shards.

    The speeches can be a single table or one path per shard. Shards are analysed and published in
    batches limited by ``shards_at_once`` and ``speeches_at_once``; an oversized shard gets its
    own batch. An interruption loses only the batch in progress.
    """
    columns = ("speech_id", "shard", *SPEAKER, "cleaned_speech")
    speeches = read_archive(spark, speeches_path, columns)
    stop_list = StopList(tables.read_stop_words(spark, stop_words_path))
    output = Folder(spark, output_dir)
    claim_output(output, {"speeches": speeches_path, "stop_words": stop_words_path})
    pending = [
        (shard, n_speeches)
        for shard, n_speeches in sorted(speeches.groupBy("shard").count().collect())
        if not (output / "summary" / f"shard={shard}").exists()
    ]
    for sizes in _batch_shards(pending, shards_at_once, speeches_at_once):
        with output.staging() as staging:
            _analyse_shards(speeches, sizes, stop_list, staging)
            for shard in sizes:
                _publish_shard(shard, staging, output)
    return read_summary(output)


def read_summary(output: Folder) -> DataFrame:
    """Return one summary row per completed shard."""
    empty_df = create_local_df(output.spark, [], SUMMARY_SCHEMA)
    if not (output / "summary").children():
        return empty_df
    return output.spark.read.json((output / "summary").path, SUMMARY_SCHEMA).select(
        *empty_df.columns
    )


def _batch_shards(
    sizes: Iterable[tuple[int, int]], max_shards: int, max_speeches: int
) -> Iterator[dict[int, int]]:
    batch: dict[int, int] = {}
    for shard, n_speeches in sizes:
        if batch and (
            len(batch) >= max_shards or sum(batch.values()) + n_speeches > max_speeches
        ):
            yield batch
            batch = {}
        batch[shard] = n_speeches
    if batch:
        yield batch


def _analyse_shards(
    speeches: DataFrame, sizes: dict[int, int], stop_list: StopList, staging: Folder
) -> None:
    """Stage all results for the shards in ``sizes``, a mapping of shard to speech count."""
    spark = speeches.sparkSession
    batch_df = ensure_min_parallelism(
        speeches.filter(col("shard").isin(list(sizes))), "speech_id"
    )

    def extract_topics() -> DataFrame:
        topics = fit_group_topics(documents, "shard", stop_list=stop_list)
        records = topic_records(top_concept_terms(topics, ["shard"]), ["shard"])
        sinks.write_json(records, (staging / "topics").path, "shard")
        return topics

    def extract_keywords() -> tuple[DataFrame, DataFrame]:
        bags = checkpoint(build_group_bags(documents, ["shard", *SPEAKER]))
        keywords = checkpoint(threshold_keywords(bags, SPEAKER, by=["shard"]))
        sinks.write_json(keywords, (staging / "keywords").path, "shard")
        return bags, keywords

    # Keep stop words: keyword extraction needs them, and topics can drop them after term counting.
    tokenised_df = prepare_documents(batch_df, stop_list).select(
        "speech_id", "shard", *SPEAKER, col("spoken").alias("tokens")
    )
    with cached(tokenised_df) as documents:
        topics, (bags, keywords) = run_all(spark, extract_topics, extract_keywords)
    shards = create_local_df(spark, sizes.items(), "shard int, n_speeches bigint")
    sinks.write_json(
        _summarise(shards, topics, bags, keywords), (staging / "summary").path, "shard"
    )


def _publish_shard(shard: int, staging: Folder, output: Folder) -> None:
    for dataset in ("topics", "keywords", "summary"):
        source, target = (
            root / dataset / f"shard={shard}" for root in (staging, output)
        )
        if not target.exists():
            # A shard too small for topics or keywords gets an empty folder.
            source.create()
            source.move_to(target)


def _summarise(
    shards: DataFrame, topics: DataFrame, bags: DataFrame, keywords: DataFrame
) -> DataFrame:
    one = lit(1)
    combined_df = shards
    for metrics_df in (
        topics.select("shard", one.alias("term"), "singular_values"),
        bags.filter(is_document_marker()).select(
            "shard", one.alias("group"), col("tf").alias("documents")
        ),
        keywords.select("shard", one.alias("keyword_group")),
    ):
        combined_df = combined_df.unionByName(metrics_df, allowMissingColumns=True)
    return combined_df.groupBy("shard").agg(
        total("n_speeches").alias("n_speeches"),
        total("documents").alias("n_documents"),
        total("term").alias("n_terms"),
        coalesce(F.max(array_size("singular_values")), lit(0)).alias("n_topics"),
        F.max(get("singular_values", 0)).alias("top_singular_value"),
        total("group").alias("n_groups"),
        total("keyword_group").alias("n_keyword_groups"),
    )
