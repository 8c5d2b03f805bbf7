"""Topic modelling for the whole archive, per shard and per parliamentary period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from hemicycle.operators import topics
from hemicycle.operators.cleaning import prepare_documents
from hemicycle.operators.group_topics import fit_group_topics, group_document_weights
from hemicycle.operators.similarity import nearest_neighbours
from hemicycle.operators.topics import TopicModel
from hemicycle.operators.versions import latest_versions
from hemicycle.operators.vocabulary import vectorise
from hemicycle.plans.inputs import InputTables
from hemicycle.settings import SPEAKER, TOPIC_VOCABULARY
from hemicycle.sources import sinks
from hemicycle.sources.folders import Folder
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.workspace import cached, checkpoint, output_folder


def shard_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Fit ten topics per shard and return the top eight terms of each.

    Also writes them as JSON Lines, one record per topic, partitioned by shard.
    """
    group_topics = _fit_topics_by_group(InputTables(spark, data_dir), "shard")
    top_terms = checkpoint(topics.top_concept_terms(group_topics, ["shard"]))
    output = output_folder(spark, output_dir, "topics")
    sinks.write_json(
        topics.topic_records(top_terms, ["shard"]), output.path, "shard", mode
    )
    return top_terms


def period_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics per parliamentary period and label each with its top terms."""
    period = "parliamentary_period"
    top_terms = topics.top_concept_terms(
        _fit_topics_by_group(InputTables(spark, data_dir), period), [period]
    )
    return topics.topic_labels(top_terms, [period])


def cross_shard_topic_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shard's topics to those of the next shard, to track them across the archive."""
    group_topics = _fit_topics_by_group(InputTables(spark, data_dir), "shard")
    return topics.match_successive_topics(group_topics, "shard")


def shard_speech_concept_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each speech into its own shard's topic space."""
    documents = InputTables(spark, data_dir).topic_documents("shard")
    with cached(documents.select("shard", "speech_id", "tokens")) as tokenised:
        group_topics = fit_group_topics(tokenised, "shard")
        return group_document_weights(tokenised, group_topics, "shard")


def corpus_topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ten-topic model on the archive, save it for reuse and return its term weights."""
    _, model = fit_archive_topics(InputTables(spark, data_dir))
    model.save(spark, (output_folder(spark, output_dir, "topic-model") / "model").path)
    return topics.concept_terms(model.to_frame(spark)).drop("term_id")


def approx_wide_topic_model(
    spark: SparkSession, data_dir: str, n_topics: int = 100
) -> DataFrame:
    """Fit an approximate higher-rank topic model, trading a little captured energy for few passes.

    A component's ``energy`` is the exact sum of the documents' squared scores on it.
    """
    vectors, vocabulary = vectorise(
        InputTables(spark, data_dir).topic_documents(), TOPIC_VOCABULARY, []
    )
    model = TopicModel.fit(vectors, vocabulary, n_topics, min_gain=0.02)
    return topics.concept_terms(model.to_frame(spark)).select(
        "concept", "term", "weight", (col("singular_value") ** 2).alias("energy")
    )


def speech_concept_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each speech into the archive's topic space."""
    vectors, model = fit_archive_topics(InputTables(spark, data_dir))
    return model.weights(vectors, ["speech_id"])


def topic_top_speeches(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` speeches for each archive topic."""
    vectors, model = fit_archive_topics(InputTables(spark, data_dir), *SPEAKER)
    return model.strongest(vectors, ["speech_id", *SPEAKER], n)


def party_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and mean score by parliamentary period, party and archive topic."""
    keys = ["parliamentary_period", "political_party"]
    vectors, model = fit_archive_topics(InputTables(spark, data_dir), *keys)
    return (
        model.scores(vectors, keys)
        .groupBy(*keys, "concept")
        .agg(count("*").alias("n_documents"), avg("score").alias("mean_score"))
    )


def related_terms(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each term's ``n`` nearest neighbours in the archive's topic space."""
    _, model = fit_archive_topics(InputTables(spark, data_dir))
    return topics.nearest_terms(model, spark, n)


def fold_in_new_speeches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the latest version of each feed speech into the archive's topic space.

    Reuses the model in ``output_dir`` without refitting. If none exists, fits and saves one first.
    """
    inputs = InputTables(spark, data_dir)
    model_dir = _model_folder(inputs, output_dir, "topic-model") / "model"
    model_dir.publish(lambda path: fit_archive_topics(inputs)[1].save(spark, path))
    model = TopicModel.load(spark, model_dir.path)
    documents = prepare_documents(latest_versions(inputs.feed()), inputs.stop_list)
    return model.weights(model.vocabulary.transform(documents), ["speech_id"])


def search_archive_by_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Find the ``n`` most similar archived speeches for the latest version of each feed speech.

    Uses cosine similarity between embeddings in the archive's topic space, excluding zero vectors.
    Reuses the model and archive embeddings in ``output_dir``, computing and saving them first if
    they do not exist.
    """
    inputs = InputTables(spark, data_dir)

    def embed_speeches(model: TopicModel, vectors: DataFrame) -> DataFrame:
        return model.bearings(vectors, ["speech_id"]).filter(col("norm") > 0)

    def save_index(path: str) -> None:
        vectors, fitted_model = fit_archive_topics(inputs)
        fitted_model.save(spark, f"{path}/model")
        embed_speeches(fitted_model, vectors).write.parquet(f"{path}/positions")

    index_dir = _model_folder(inputs, output_dir, "topic-index") / "index"
    index_dir.publish(save_index)
    model = TopicModel.load(spark, (index_dir / "model").path)
    documents = prepare_documents(latest_versions(inputs.feed()), inputs.stop_list)
    queries = embed_speeches(model, model.vocabulary.transform(documents))
    n_dims = max(len(model.singular_values), 1)
    matches = nearest_neighbours(
        queries, "speech_id", n_dims, n, (index_dir / "positions").read()
    )
    return matches.withColumnRenamed("neighbour", "match_id")


def fit_archive_topics(
    inputs: InputTables, *columns: str
) -> tuple[DataFrame, TopicModel]:
    """Fit a topic model on the whole archive.

    Returns the TF-IDF vectors, with ``speech_id`` and ``columns``, and the fitted model.
    """
    documents = inputs.topic_documents(*columns)
    vectors, vocabulary = vectorise(
        documents, TOPIC_VOCABULARY, ["speech_id", *columns]
    )
    return vectors, TopicModel.fit(vectors, vocabulary)


def _model_folder(inputs: InputTables, output_dir: str | None, label: str) -> Folder:
    """Return the model directory after checking that it holds no model from a different archive."""
    folder = output_folder(inputs.spark, output_dir, label)
    claim_output(
        folder, {table: inputs.path(table) for table in ("speeches", "stop_words")}
    )
    return folder


def _fit_topics_by_group(inputs: InputTables, by: str) -> DataFrame:
    documents = inputs.topic_documents(by).dropna(subset=by)
    with cached(documents.select(by, "speech_id", "tokens")) as tokenised:
        return fit_group_topics(tokenised, by)
