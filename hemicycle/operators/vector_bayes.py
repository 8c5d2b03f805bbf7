"""A single multinomial naive Bayes model over hashed or vocabulary-based ``counts`` vectors.

Fitting takes one aggregation over the vectors, and scoring takes one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    exp,
    lit,
    posexplode_outer,
    try_divide,
)

from hemicycle.functions.numbers import array_argmax
from hemicycle.functions.parties import party_at, party_index
from hemicycle.functions.vectors import project
from hemicycle.linalg.sparse import from_lists

# Subtracted from a party's score once per party ahead of it in tie-break order. This breaks exact
# ties despite floating-point noise, and has a negligible effect on probabilities.
TIE_MARGIN = 1e-11


@dataclass(frozen=True, eq=False)
class VectorNaiveBayes:
    """A fitted naive Bayes model, with ``parties`` in tie-break order.

    Each party has a log prior and a row of ``weights``, which give the contribution of one
    occurrence of each feature to its log score.
    """

    parties: Sequence[str]
    log_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        parties: Sequence[str],
        width: int,
        is_train: Column | bool = True,
    ) -> VectorNaiveBayes:
        """Train on the TF-IDF weights of the ``is_train`` rows, with add-one smoothing.

        IDF is computed over all rows, each of which must belong to one of ``parties``.
        """
        summary = Summarizer.metrics("count", "sum", "numNonZeros").summary(
            col("counts")
        )
        group_stats = (
            vectors.groupBy(
                party_index(parties).alias("label"), lit(is_train).alias("trains")
            )
            .agg(summary.alias("sums"))
            .select("label", "trains", "sums.*")
            .withColumns(
                {name: vector_to_array(col(name)) for name in ("sum", "numNonZeros")}
            )
            .toArrow()
        )
        sizes = group_stats["count"].to_numpy()
        cf, df = (
            from_lists(group_stats[name]).reshape(-1, width)
            for name in ("sum", "numNonZeros")
        )
        idf = np.log((sizes.sum() + 1) / (df.sum(axis=0) + 1))
        party_mask = np.arange(len(parties))[:, None] == group_stats["label"].to_numpy()
        train_mask = party_mask & group_stats["trains"].to_numpy()
        smoothed_tfidf = train_mask @ cf * idf + 1
        log_likelihoods = np.log(
            smoothed_tfidf / smoothed_tfidf.sum(axis=1, keepdims=True)
        )
        return cls.of(
            parties, party_mask @ sizes, train_mask @ sizes, log_likelihoods * idf
        )

    @classmethod
    def of(
        cls,
        parties: Sequence[str],
        n_documents: Sequence[int],
        n_train: Sequence[int],
        weights: np.ndarray,
    ) -> VectorNaiveBayes:
        """Build a model from the parties that have training documents.

        Parties are sorted by descending document count, then by name in code point order.
        """
        order = sorted(
            np.flatnonzero(n_train), key=lambda i: (-n_documents[i], parties[i])
        )
        smoothed = np.array([n_train[i] + 1.0 for i in order])
        return cls(
            [parties[i] for i in order],
            np.log(smoothed / smoothed.sum()),
            weights[order],
        )

    def predict(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``predicted_party`` and ``probability``.

        Both are null if the model had no training data.
        """
        intercepts = self.log_priors - TIE_MARGIN * np.arange(len(self.parties))
        scores = project("counts", self.weights, intercepts).alias("scores")
        return with_predicted_party(vectors.select(*keep, scores), self.parties)

    def scores(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``log_score`` and ``probability`` per document and trained ``scored_party``."""
        scores = project("counts", self.weights, self.log_priors).alias("scores")
        return (
            _with_odds(vectors.select(*keep, scores))
            .select("*", posexplode_outer("scores").alias("label", "log_score"))
            .dropna(subset="label")
            .select(
                *keep,
                party_at(self.parties, col("label")).alias("scored_party"),
                "log_score",
                (exp(col("log_score") - col("best")) / col("odds")).alias(
                    "probability"
                ),
            )
        )


def with_predicted_party(scored: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Replace the per-party log ``scores`` with ``predicted_party`` and its ``probability``."""
    prediction_cols = {
        "predicted_party": party_at(parties, array_argmax("scores")),
        "probability": try_divide(lit(1.0), "odds"),
    }
    return (
        _with_odds(scored).withColumns(prediction_cols).drop("scores", "best", "odds")
    )


def _with_odds(scored: DataFrame) -> DataFrame:
    """Add the maximum score as ``best`` and the softmax denominator as ``odds``.

    Scores are shifted by their maximum so that the sum cannot underflow.
    """
    sum_exp = aggregate("scores", lit(0.0), lambda acc, x: acc + exp(x - col("best")))
    return scored.withColumn("best", array_max("scores")).withColumn("odds", sum_exp)
