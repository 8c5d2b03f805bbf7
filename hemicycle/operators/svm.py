"""One-vs-rest linear support vector machines for party classification."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, when, xxhash64

from hemicycle.concurrency import run_concurrently
from hemicycle.functions.numbers import array_argmax
from hemicycle.functions.parties import party_at
from hemicycle.functions.vectors import project
from hemicycle.operators.selection import count_documents_by_party
from hemicycle.operators.vocabulary import Vocabulary
from hemicycle.settings import SVM_ITERATIONS, SVM_PENALTY
from hemicycle.sources.workspace import cached

# Training takes dozens of passes, so tasks must be large enough to justify the scheduling overhead.
# Task count and task size both grow with the square root of the row count.
_ROWS_IN_FIRST_TASK = 10_000


@dataclass(frozen=True, eq=False)
class PartySvm:
    """One-vs-rest model with a hyperplane per party: a row of ``coefficients`` and an intercept."""

    parties: Sequence[str]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def margins(self) -> Column:
        """Return an array of margins for the ``features`` vector, one per party."""
        return project("features", self.coefficients, self.intercepts)

    def predicted_party(self) -> Column:
        """Return the party with the largest margin, or null if no party had training documents."""
        return party_at(self.parties, array_argmax(self.margins()))

    def predict(self, vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score ``vectors`` and return ``keep_cols`` with ``margins`` and ``predicted_party``."""
        prediction = party_at(self.parties, array_argmax("margins"))
        scored = vectors.select(*keep_cols, self.margins().alias("margins"))
        return scored.withColumn("predicted_party", prediction)


def fit_svm(
    training: DataFrame, parties: Sequence[str], penalty: float = SVM_PENALTY
) -> PartySvm:
    """Fit a one-vs-rest classifier for each of ``parties`` that has training documents."""
    return fit_svms(training, parties, [penalty])[penalty]


def fit_svms(
    training: DataFrame,
    parties: Sequence[str],
    penalties: Sequence[float],
    iterations: int = SVM_ITERATIONS,
) -> dict[float, PartySvm]:
    """Fit a :func:`fit_svm` model for each L2 penalty concurrently, on standardised features."""
    counts = count_documents_by_party(training, parties)
    present_parties = [party for party in parties if party in counts]
    param_grid = list(product(penalties, present_parties))

    with cached(
        _repartition_deterministically(training, sum(counts.values()))
    ) as examples:

        def train(params: tuple[float, str]) -> LinearSVCModel:
            penalty, party = params
            label = col("political_party").eqNullSafe(party).cast("double")
            estimator = LinearSVC(maxIter=iterations, regParam=penalty)
            return estimator.fit(examples.withColumn("label", label))

        models = dict(
            zip(param_grid, run_concurrently(training.sparkSession, train, param_grid))
        )
    return {
        penalty: PartySvm(
            present_parties,
            np.array(
                [
                    models[penalty, party].coefficients.toArray()
                    for party in present_parties
                ]
            ),
            np.array([models[penalty, party].intercept for party in present_parties]),
        )
        for penalty in penalties
    }


def _repartition_deterministically(training: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by ``speech_id`` and sort, so row order is independent of the input layout.

    The optimiser reaches non-differentiable points of the hinge loss, where floating-point
    rounding in a sum determines its next step.
    """
    repartitioned = training.select(
        "speech_id", "political_party", "features"
    ).repartition(math.ceil(math.sqrt((n_rows + 1) / _ROWS_IN_FIRST_TASK)), "speech_id")
    return repartitioned.drop("speech_id").sortWithinPartitions(
        xxhash64("political_party", "features")
    )


def explain_hyperplane(
    vectors: DataFrame, vocabulary: Vocabulary, party: str, penalty: float = SVM_PENALTY
) -> DataFrame:
    """Fit ``party`` against the rest and return each term's ``feature_sd`` and ``coefficient``.

    Every row repeats the ``intercept`` and the final ``objective``: the mean hinge loss plus
    half the penalty times the squared L2 norm of the standardised coefficients.
    """
    model = fit_svm(vectors, [party], penalty)
    signed_label = when(col("political_party") == party, 1).otherwise(-1)
    hinge_loss = greatest(lit(0.0), 1 - signed_label * model.margins()[0])
    feature_sd, mean_loss = vectors.agg(
        Summarizer.std(vectors.features), avg(hinge_loss)
    ).first()
    feature_sd = feature_sd.toArray()
    coefficients = model.coefficients[0]
    objective = mean_loss + penalty / 2 * np.sum((coefficients * feature_sd) ** 2)
    terms = (
        vocabulary.to_table()
        .select(["term"])
        .append_column("feature_sd", [feature_sd[: len(vocabulary)]])
        .append_column("coefficient", [coefficients[: len(vocabulary)]])
    )
    return vectors.sparkSession.createDataFrame(terms).withColumns(
        {
            "intercept": lit(float(model.intercepts[0])),
            "objective": lit(float(objective)),
        }
    )
