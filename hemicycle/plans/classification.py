"""Text classification analyses that predict the political party of a speech."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode

from hemicycle.functions.draws import is_training
from hemicycle.functions.numbers import fast_round
from hemicycle.operators import evaluation, metrics
from hemicycle.operators.evaluation import LABELLED_COLUMNS, Holdout
from hemicycle.operators.naive_bayes import NaiveBayes
from hemicycle.operators.ranking import top_k
from hemicycle.operators.selection import filter_by_parties, parties_by_size
from hemicycle.operators.svm import explain_hyperplane
from hemicycle.operators.vocabulary import vectorise
from hemicycle.plans.inputs import InputTables
from hemicycle.settings import CLASSIFIER_VOCABULARY, SPEAKER
from hemicycle.sources.workspace import output_folder, create_local_df


def party_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes and a linear SVM by holdout accuracy and weighted F1."""
    inputs = InputTables(spark, data_dir)
    return evaluation.compare_classifiers(inputs.party_documents(), inputs.parties)


def naive_bayes_party_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted party and its posterior probability for each held-out speech."""
    return _with_predicted_party(
        _build_holdout(spark, data_dir).naive_bayes_predictions()
    )


def naive_bayes_party_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out speech's log score and probability for every party in the model."""
    holdout = _build_holdout(spark, data_dir)
    return holdout.naive_bayes().scores(holdout.tested, LABELLED_COLUMNS)


def hashed_party_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out speeches with naive Bayes, using feature hashing and no vocabulary."""
    inputs = InputTables(spark, data_dir)
    holdout = Holdout.of_buckets(inputs.party_documents(), inputs.parties)
    return _with_predicted_party(holdout.naive_bayes_predictions())


def svm_party_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out speech's per-party SVM margins and the party with the largest one."""
    return _with_predicted_party(_build_holdout(spark, data_dir).svm_predictions())


def naive_bayes_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the party model, and return its priors and term likelihoods."""
    inputs = InputTables(spark, data_dir)
    model = NaiveBayes.fit(inputs.party_documents(), inputs.parties, is_training())
    model.save((output_folder(spark, output_dir, "party-model") / "model").path)
    return model.describe().drop("term_id", "lead")


def party_telling_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most discriminative terms for each party."""
    inputs = InputTables(spark, data_dir)
    terms = NaiveBayes.fit(inputs.party_documents(), inputs.parties).describe()
    order = [fast_round(col("lead")).desc(), "term_id"]
    top_terms = top_k(terms.dropna(subset="lead"), n, ["political_party"], order)
    return top_terms.select("political_party", "rank", "term", "lead")


def naive_bayes_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes confusion matrix for the held-out speeches."""
    holdout = _build_holdout(spark, data_dir)
    return metrics.confusion_matrix(holdout.naive_bayes_predictions(), holdout.parties)


def leak_free_party_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per party, with features fitted on training data only."""
    inputs = InputTables(spark, data_dir)
    documents = inputs.party_documents()
    model = NaiveBayes.fit(documents, inputs.parties, is_training(), fit_on="train")
    predictions = model.predict(documents.filter(~is_training()), LABELLED_COLUMNS)
    return metrics.with_party_scores(
        metrics.party_counts(predictions, parties=inputs.parties)
    )


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 4
) -> DataFrame:
    """Cross-validate naive Bayes and return the metrics for each fold."""
    inputs = InputTables(spark, data_dir)
    scores = evaluation.cross_validate(
        inputs.party_documents(), inputs.parties, n_folds
    )
    return scores.drop("majority_share")


def period_party_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a separate party classifier for each parliamentary period."""
    inputs = InputTables(spark, data_dir)
    period_col = "parliamentary_period"
    documents = inputs.party_documents(period_col).dropna(subset=period_col)
    models = NaiveBayes.fit(documents, inputs.parties, is_training(), by=[period_col])
    return evaluation.score_models(models, documents.filter(~is_training()))


def member_party_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speaker's distribution of predicted focus parties, excluding training data."""
    inputs = InputTables(spark, data_dir)
    documents = inputs.model_documents(*SPEAKER)
    model = NaiveBayes.fit(
        filter_by_parties(documents, inputs.parties), inputs.parties, is_training()
    )
    is_train = col("political_party").isin(inputs.parties) & is_training()
    counts = (
        _with_predicted_party(
            model.predict(
                documents.filter(~is_train.eqNullSafe(True)), ["speech_id", *SPEAKER]
            )
        )
        .groupBy(*SPEAKER, "predicted_party")
        .agg(count("*").alias("n_speeches"))
    )
    n_predicted = F.sum("n_speeches").over(Window.partitionBy(*SPEAKER))
    return counts.withColumn("share", counts.n_speeches / n_predicted)


def binary_party_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term coefficients of a one-vs-rest linear SVM for the largest focus party."""
    inputs = InputTables(spark, data_dir)
    documents = inputs.party_documents()
    vectors, vocabulary = vectorise(documents, CLASSIFIER_VOCABULARY, LABELLED_COLUMNS)
    if not vocabulary.terms:
        numeric_cols = ("feature_sd", "coefficient", "intercept", "objective")
        return create_local_df(
            spark,
            [],
            "term string, " + ", ".join(f"{name} double" for name in numeric_cols),
        )
    return explain_hyperplane(
        vectors, vocabulary, parties_by_size(vectors, inputs.parties)[0]
    )


def svm_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the SVM regularisation penalty on the validation set and evaluate on the test set."""
    inputs = InputTables(spark, data_dir)
    return evaluation.search_penalties(
        inputs.party_documents(), inputs.parties, (-2, -1, 0)
    )


def _build_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    inputs = InputTables(spark, data_dir)
    return Holdout.of_terms(inputs.party_documents(), inputs.parties)


def _with_predicted_party(predictions: DataFrame) -> DataFrame:
    # Drop null predictions with explode: a filter would be pushed down and run the scoring twice.
    party = explode(array_compact(array("predicted_party")))
    return predictions.withColumn("predicted_party", party)
