"""Latent semantic analysis (LSA): a topic, or concept, is a singular vector of the TF-IDF matrix.

Fitted topics are represented as a *topic table*, with one row per vocabulary term containing the
term's ``weights`` in every concept and the concepts' ``singular_values``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hemicycle.functions.numbers import SCORE_DECIMALS, fast_round, array_argmax
from hemicycle.functions.tokens import concat_ordered_terms
from hemicycle.functions.vectors import array_norm, map_vector_batches, project
from hemicycle.linalg.sparse import SparseRows, to_list_array, from_lists
from hemicycle.operators import svd
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.ranking import top_k
from hemicycle.operators.similarity import exact_neighbours
from hemicycle.operators.vocabulary import Vocabulary
from hemicycle.settings import N_TOPIC_TERMS, N_TOPICS

# A topic-space vector with a norm below this threshold has no meaningful direction.
MIN_PROFILE_LENGTH = 0.001

# Fitting takes about a dozen passes. Below this many cells, task startup costs more than the work.
_MIN_CELLS_PER_TASK = 300_000


@dataclass(frozen=True, eq=False)
class TopicModel:
    """LSA model of one corpus. ``directions`` has one row per concept and one column per term."""

    vocabulary: Vocabulary
    singular_values: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        vocabulary: Vocabulary,
        n_topics: int = N_TOPICS,
        min_gain: float = 0.0,
    ) -> TopicModel:
        """Fit an exact truncated SVD, or stop early if ``min_gain`` is set.

        ``min_gain`` is the minimum relative gain in captured energy per pass needed to continue.
        """
        coalesced = vectors.coalesce(
            2 + int(vocabulary.df.sum()) // _MIN_CELLS_PER_TASK
        )
        return cls(
            vocabulary,
            *svd.compute_truncated_svd(coalesced, len(vocabulary), n_topics, min_gain),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        table = spark.read.parquet(path).toArrow().sort_by("term_id")
        singular_values = from_lists(table["singular_values"])[:1].ravel()
        directions = from_lists(table["weights"]).T.copy()
        return cls(Vocabulary.from_table(table), singular_values, directions)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the topic table, including the vocabulary, to a new Parquet directory."""
        self.to_frame(spark).coalesce(1).write.parquet(path)

    def to_table(self) -> pa.Table:
        tiled_singular_values = np.tile(self.singular_values, (len(self.vocabulary), 1))
        return (
            self.vocabulary.to_table()
            .append_column("weights", to_list_array(self.directions.T))
            .append_column("singular_values", to_list_array(tiled_singular_values))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the topic table as a DataFrame."""
        return spark.createDataFrame(self.to_table())

    def scores(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Project ``features`` onto each ``concept``, giving a ``score`` per document and concept."""
        scores = project("features", self.directions)
        return vectors.select(*keep, posexplode(scores).alias("concept", "score"))

    def strongest(self, vectors: DataFrame, keep: Sequence[str], n: int) -> DataFrame:
        """Return the top ``n`` documents per concept by ``score``, rounded to six decimals.

        Ties are broken by the ``keep`` columns.
        """
        directions = self.directions

        def score_candidates(batch: SparseRows) -> np.ndarray:
            """Score a batch, masking scores below each concept's top ``n`` to shrink the sort."""
            scores = batch.dots(directions).round(SCORE_DECIMALS) + 0.0
            return np.where(scores >= np.sort(scores, axis=0)[-n:][:1], scores, np.nan)

        scores = posexplode(
            map_vector_batches(score_candidates, "array<double>", "features")
        )
        candidates = vectors.select(*keep, scores.alias("concept", "score")).dropna(
            subset="score"
        )
        top_documents = top_k(
            candidates, n, ["concept"], [desc("score"), *keep], spread_by=keep[0]
        )
        return top_documents.select("concept", "rank", *keep, "score")

    def weights(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the left singular vectors (scores divided by singular values) as ``weight``."""
        weights = project("features", self.directions / self.singular_values[:, None])
        return vectors.select(*keep, posexplode(weights).alias("concept", "weight"))

    def bearings(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Project documents into topic space as unit ``features`` with their original ``norm``."""
        # MLlib requires at least one feature, even if there are no topics.
        axes = (
            self.directions
            if len(self.directions)
            else np.zeros((1, self.vocabulary.width))
        )
        profiles = vectors.select(*keep, project("features", axes).alias("profile"))
        return _with_unit_features(profiles)


def concept_terms(topics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode a topic table into rows of (by, concept, term_id, term, weight, singular_value)."""
    cells = posexplode(arrays_zip("weights", "singular_values")).alias(
        "concept", "cell"
    )
    return topics.select(*by, "term_id", "term", cells).select(
        *by,
        "concept",
        "term_id",
        "term",
        col("cell.weights").alias("weight"),
        col("cell.singular_values").alias("singular_value"),
    )


def top_concept_terms(
    topics: DataFrame, by: Sequence[str] = (), n: int = N_TOPIC_TERMS
) -> DataFrame:
    """Rank the top ``n`` terms per concept by signed weight, rounded to six decimals."""
    terms = concept_terms(topics, by).withColumn("weight", fast_round(col("weight")))
    top_terms = top_k(terms, n, [*by, "concept"], [desc("weight"), "term_id"])
    return top_terms.select(*by, "concept", "rank", "term", "weight", "singular_value")


def topic_records(top_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect :func:`top_concept_terms` into rank-ordered (term, weight) ``terms`` per concept."""
    ranked = sort_array(collect_list(struct("rank", "term", "weight")))
    terms = transform(ranked, lambda entry: entry.dropFields("rank"))
    return top_terms.groupBy(*by, "concept", "singular_value").agg(terms.alias("terms"))


def topic_labels(top_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate :func:`top_concept_terms` into one comma-separated ``label`` per concept."""
    label = concat_ordered_terms("rank").alias("label")
    return top_terms.groupBy(*by, "concept", "singular_value").agg(label)


def nearest_terms(model: TopicModel, spark: SparkSession, n: int) -> DataFrame:
    """Return each term's ``n`` nearest neighbours by cosine similarity of their profiles.

    A term's profile is its weight in each concept times that concept's singular value. Ties are
    broken by vocabulary order.
    """
    profile = zip_with(
        "weights", "singular_values", lambda weight, value: weight * value
    )
    profiles = model.to_frame(spark).select("term_id", profile.alias("profile"))
    unit_vectors = _with_unit_features(profiles).filter(col("norm") > 0)
    pairs = exact_neighbours(
        unit_vectors, "term_id", len(model.singular_values), n, SCORE_DECIMALS
    )
    pairs_with_term = model.vocabulary.look_up(pairs, "term_id").select(
        col("term").alias("own_term"),
        "rank",
        col("neighbour").alias("term_id"),
        "similarity",
    )
    return model.vocabulary.look_up(pairs_with_term, "term_id").select(
        col("own_term").alias("term"),
        "rank",
        col("term").alias("related_term"),
        "similarity",
    )


def match_successive_topics(
    topics: DataFrame, by: str, n_topics: int = N_TOPICS
) -> DataFrame:
    """Match each concept in a materialised topic table to the most similar one in the next group.

    ``similarity`` is the absolute dot product over the terms shared by both vocabularies, rounded
    to six decimals. Ties go to the lower ``next_concept``, and several concepts may share a match.
    """
    next_group_col = f"next_{by}"
    # Use the first term of each vocabulary to get one row per group.
    window = Window.partitionBy("term_id").orderBy(by)
    group_pairs = topics.filter(col("term_id") == 0).select(
        by, lead(by).over(window).alias(next_group_col)
    )
    next_topics = topics.select(by, "term", "weights").toDF(
        next_group_col, "term", "next_weights"
    )
    aligned = (
        lookup_join(topics, group_pairs.dropna(), [by], spread_by=None)
        .join(next_topics.hint("merge"), [next_group_col, "term"], "left")
        .select(
            by,
            next_group_col,
            "next_weights",
            posexplode("weights").alias("concept", "weight"),
        )
    )
    dot_products = [
        F.sum(aligned.weight * get("next_weights", i)) for i in range(n_topics)
    ]
    similarities = transform(
        array(*dot_products), lambda dot: fast_round(F.abs(coalesce(dot, lit(0.0))))
    )
    scored = aligned.groupBy(by, "concept", next_group_col).agg(
        similarities.alias("similarities")
    )
    return scored.select(
        by,
        "concept",
        next_group_col,
        array_argmax("similarities").alias("next_concept"),
        array_max("similarities").alias("similarity"),
    )


def _with_unit_features(profiles: DataFrame) -> DataFrame:
    """Replace the ``profile`` array with its ``norm`` and the unit vector ``features``.

    Both are set to zero if the norm is below ``MIN_PROFILE_LENGTH``.
    """

    def normalise(value: Column) -> Column:
        return when(col("norm") > 0, value / col("norm")).otherwise(0.0)

    norm = array_norm(col("profile"))
    return (
        profiles.withColumn(
            "norm", when(norm >= MIN_PROFILE_LENGTH, norm).otherwise(0.0)
        )
        .withColumn("features", array_to_vector(transform("profile", normalise)))
        .drop("profile")
    )
