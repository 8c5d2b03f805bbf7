"""Holdout evaluation, cross-validation and hyperparameter search for party classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
)

from hemicycle.concurrency import run_all
from hemicycle.functions.draws import assign_fold, is_training
from hemicycle.operators import metrics
from hemicycle.operators.features import hash_counts
from hemicycle.operators.naive_bayes import NaiveBayes, party_statistics
from hemicycle.operators.svm import fit_svm, fit_svms
from hemicycle.operators.vector_bayes import VectorNaiveBayes
from hemicycle.operators.vocabulary import vectorise
from hemicycle.settings import CLASSIFIER_VOCABULARY, HASH_BUCKETS
from hemicycle.sources.workspace import cached, checkpoint, create_local_df

LABELLED_COLUMNS = ("speech_id", "political_party")

# Fraction of all documents used for fitting when the rest of the training set is for validation.
FITTING_FRACTION = 0.6


@dataclass(frozen=True)
class Holdout:
    """Checkpointed vectors of labelled documents, reusable for training and testing classifiers."""

    vectors: DataFrame
    width: int
    parties: Sequence[str]

    @classmethod
    def of_terms(cls, documents: DataFrame, parties: Sequence[str]) -> Self:
        """Vectorise with the classifier vocabulary, fitted on both training and test documents."""
        vectors, vocabulary = vectorise(
            documents, CLASSIFIER_VOCABULARY, LABELLED_COLUMNS
        )
        return cls(vectors, vocabulary.width, parties)

    @classmethod
    def of_buckets(cls, documents: DataFrame, parties: Sequence[str]) -> Self:
        """Vectorise with feature hashing, which needs no vocabulary. Produces ``counts`` only."""
        hashed_df = hash_counts(documents, HASH_BUCKETS).select(
            *LABELLED_COLUMNS, "counts"
        )
        return cls(checkpoint(hashed_df), HASH_BUCKETS, parties)

    @property
    def tested(self) -> DataFrame:
        return self.vectors.filter(~is_training())

    def naive_bayes(self) -> VectorNaiveBayes:
        return VectorNaiveBayes.fit(
            self.vectors, self.parties, self.width, is_training()
        )

    def naive_bayes_predictions(self) -> DataFrame:
        """Return the most likely party and its probability for each test document."""
        return self.naive_bayes().predict(self.tested, LABELLED_COLUMNS)

    def svm_predictions(self) -> DataFrame:
        """Return one-vs-rest margins and predictions for the test documents."""
        model = fit_svm(self.vectors.filter(is_training()), self.parties)
        return model.predict(self.tested, LABELLED_COLUMNS)


def compare_classifiers(documents: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Return test counts by ``model`` and party, plus model ``accuracy`` and ``weighted_f1``."""

    def count_predictions(model_name: str, predictions: DataFrame) -> DataFrame:
        counts = metrics.party_counts(predictions, parties=parties)
        return checkpoint(counts.select(lit(model_name).alias("model"), "*"))

    holdout = Holdout.of_terms(documents, parties)
    bayes_counts, svm_counts = run_all(
        documents.sparkSession,
        lambda: count_predictions("naive_bayes", holdout.naive_bayes_predictions()),
        lambda: count_predictions("linear_svm", holdout.svm_predictions()),
    )
    model_window = Window.partitionBy("model")
    scores = metrics.overall_scores(lambda value: F.sum(value).over(model_window))
    return bayes_counts.unionByName(svm_counts).select("*", *scores)


def cross_validate(
    documents: DataFrame, parties: Sequence[str], n_folds: int
) -> DataFrame:
    """Run k-fold cross-validation and return :func:`score_models` results per ``fold``.

    Features and naive Bayes are fitted on the other folds. Terms are counted once, grouped by
    fold, and every model is built from those counts.
    """
    with cached(
        documents.select(
            *LABELLED_COLUMNS, "tokens", assign_fold(n_folds).alias("fold")
        )
    ) as folds_df:
        fold_stats = (
            party_statistics(folds_df, parties, ["fold"])
            .withColumnRenamed("fold", "own_fold")
            .withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
            .withColumn("is_train", col("fold") != col("own_fold"))
        )
        models = NaiveBayes.from_statistics(
            fold_stats, parties, ["fold"], fit_on="train"
        )
        return checkpoint(score_models(models, folds_df))


def score_models(models: NaiveBayes, test_df: DataFrame) -> DataFrame:
    """Score each group with its own model, omitting groups that lack training or test documents.

    ``majority_share`` is the baseline accuracy of always predicting the test set's majority party.
    """
    counts = metrics.party_counts(models.predict(test_df, LABELLED_COLUMNS), models.by)
    return (
        counts.unionByName(models.sizes(), allowMissingColumns=True)
        .groupBy(*models.by)
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_actual").alias("n_test"),
            *metrics.overall_scores(),
            try_divide(F.max("n_actual"), F.sum("n_actual")).alias("majority_share"),
        )
        .filter((col("n_train") > 0) & (col("n_test") > 0))
    )


def search_penalties(
    documents: DataFrame, parties: Sequence[str], exponents: Sequence[int]
) -> DataFrame:
    """Return the SVM's validation and test accuracy for each penalty ``10**exponent``.

    The validation set is split from the training set, so test data does not influence which
    penalty is ``chosen``. Ties go to the larger penalty.
    """
    vectors, _ = vectorise(documents, CLASSIFIER_VOCABULARY, LABELLED_COLUMNS)
    in_fit_set = is_training(FITTING_FRACTION)
    models = fit_svms(
        vectors.filter(in_fit_set), parties, [10.0**exponent for exponent in exponents]
    )
    accuracy_cols = [
        avg((model.predicted_party() == col("political_party")).cast("double"))
        for model in models.values()
    ]
    scores_df = (
        vectors.filter(~in_fit_set)
        .groupBy(is_training().alias("validates"))
        .agg(count("*"), array(*accuracy_cols))
    )
    scores = {
        is_validation: (n, values) for is_validation, n, values in scores_df.collect()
    }
    empty_scores = (0, [None] * len(exponents))
    n_validation, val_scores = scores.get(True, empty_scores)
    n_test, test_scores = scores.get(False, empty_scores)
    n_train = vectors.filter(in_fit_set).count()
    _, best_exponent = max(zip((accuracy or 0.0 for accuracy in val_scores), exponents))
    return create_local_df(
        documents.sparkSession,
        [
            (
                exponent,
                n_train,
                n_validation,
                n_test,
                val_acc,
                test_acc,
                exponent == best_exponent,
            )
            for exponent, val_acc, test_acc in zip(exponents, val_scores, test_scores)
        ],
        "penalty_exponent int, n_train bigint, n_validation bigint, n_test bigint,"
        " validation_accuracy double, test_accuracy double, chosen boolean",
    )
