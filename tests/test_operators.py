"""Test operators on examples small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, array_join, avg, col, when

from hemicycle.functions.draws import assign_fold, is_sampled, is_training
from hemicycle.operators import cluster_reports, features, keywords, metrics
from hemicycle.operators.bisection import bisect
from hemicycle.operators.centres import Centres
from hemicycle.operators.cleaning import StopList, prepare_documents
from hemicycle.operators.topics import TopicModel
from hemicycle.operators.vocabulary import Vocabulary, vectorise
from hemicycle.settings import VocabularyRule
from hemicycle.sources.workspace import create_local_df
from tests.support.compare import assert_same_rows

HALF_MAX_DF_RULE = VocabularyRule(100, 0.5)


@pytest.fixture
def five_documents(spark):
    rows = [
        (0, "ann", "A", "tax tax law all".split(), 0),
        (1, "ann", "A", "tax bank all".split(), 0),
        (2, "bob", "B", "farm water all".split(), 1),
        (3, "cy", "B", "farm farm law all".split(), 1),
        (4, None, "C", "ship port all".split(), 1),
    ]
    schema = "id int, member_name string, political_party string, tokens array<string>, cluster int"
    return create_local_df(spark, rows, schema)


def make_points_df(spark, *values: float):
    return spark.createDataFrame(
        [(x, Vectors.dense(x)) for x in values], ["x", "features"]
    )


@pytest.mark.parametrize(
    ("min_length", "expected"),
    [
        (0, {1: "tax,law", 4: "a,b,c", 5: "tax,", 6: "νομος,βουλή", 7: "tax,tax"}),
        (3, {1: "tax,law", 6: "νομος,βουλή", 7: "tax,tax"}),
    ],
)
def test_cleaning_accepts_arrays_and_strings_and_is_idempotent(
    spark, min_length, expected
):
    texts = [
        ["Tax", "LAW"],
        [],
        None,
        ["a,b", None, "C"],
        ["tax", ""],
        ["ΝΟΜΟΣ", "Βουλή"],
    ]
    texts += [["The", "tax", "TAX"], ["the", "tax"]]
    speeches = create_local_df(
        spark, enumerate(texts, 1), "id int, cleaned_speech array<string>"
    )
    stop_list = StopList(create_local_df(spark, [("THE",)], "word string"))
    for _ in range(2):
        documents = prepare_documents(speeches, stop_list, min_length)
        speeches = documents.select(
            "id", array_join("tokens", ",").alias("cleaned_speech")
        )
        assert dict(speeches.collect()) == expected


@pytest.mark.parametrize(
    ("rule", "terms"),
    [
        (VocabularyRule(100, 0.4), "farm tax law bank port ship water"),
        (VocabularyRule(100, 0.3), "bank port ship water"),
        (VocabularyRule(100, 1), "bank port ship water"),
        (VocabularyRule(100, 0.1), ""),
        (VocabularyRule(2), "all farm"),
    ],
)
def test_vocabulary_rules(five_documents, rule, terms):
    assert Vocabulary.fit(five_documents, rule).terms == terms.split()


def test_max_document_frequency_bound_is_exact(spark):
    assert 0.29 * 100 < 29
    tokens = array(when(col("id") < 29, "on").otherwise("off"))
    documents = spark.range(100).select(tokens.alias("tokens"))
    assert Vocabulary.fit(documents, VocabularyRule(5, 0.29)).terms == ["on"]


def test_tfidf_weights_and_singular_values(five_documents):
    vectors, vocabulary = vectorise(five_documents, HALF_MAX_DF_RULE, ["id"])
    first_doc_weights = features.tfidf_rows(vectors, vocabulary, "id").filter("id = 0")
    assert_same_rows(
        first_doc_weights,
        [(0, "tax", 1, 2, 1.386294), (0, "law", 2, 1, 0.693147)],
        1e-6,
    )
    values = TopicModel.fit(vectors, vocabulary).singular_values
    assert values == pytest.approx(
        [1.848423, 1.665123, 1.553672, 1.073989, 0.914647], abs=1e-6
    )


def test_minmax_scales_constant_feature_to_midpoint(five_documents):
    vectors, vocabulary = vectorise(five_documents, VocabularyRule(2), ["id"])
    scaled = features.minmax_rows(vectors, vocabulary, "id").select(
        "id", "term", "scaled"
    )
    assert_same_rows(
        scaled, [(n, "all", 0) for n in range(5)] + [(2, "farm", 0), (3, "farm", 1)]
    )


def test_keywords_below_and_above_threshold(five_documents):
    bags = keywords.build_group_bags(five_documents, ["member_name"])
    below_df = keywords.threshold_keywords(bags, ["member_name"])
    assert_same_rows(below_df, [("ann", "tax,bank", 2), (None, "port,ship", 2)])
    above_df = keywords.threshold_keywords(
        bags, ["member_name"], keep="above", threshold=0.9, rule=HALF_MAX_DF_RULE
    )
    assert_same_rows(above_df, below_df)


def test_cluster_speech_counts_exclude_null_members(five_documents):
    members = cluster_reports.count_speeches_by(five_documents, "member_name")
    assert_same_rows(
        members, [(0, "ann", 2), (1, "bob", 1), (1, "cy", 1), (1, None, 0)]
    )
    parties = cluster_reports.count_speeches_by(five_documents, "political_party")
    assert_same_rows(parties, [(0, "A", 2), (1, "B", 2), (1, "C", 0)])


def test_centre_terms_break_ties_by_vocabulary_order(spark):
    rng = np.random.default_rng(5)
    counts = {f"t{n:02}": rng.permutation(300) % 4 for n in range(40)}
    rows = [
        (0, [t for t in counts for _ in range(counts[t][row])]) for row in range(300)
    ]
    documents = create_local_df(spark, rows, "cluster int, tokens array<string>")
    terms = cluster_reports.centre_terms(
        *vectorise(documents, VocabularyRule(40), ["cluster"])
    )
    assert_same_rows(terms.select("rank", "term"), enumerate(counts, 1))


def test_accuracy_and_weighted_f1(spark):
    pairs = map(tuple, "aa aa ab bb ba cb".split())
    predictions = create_local_df(
        spark, pairs, "political_party string, predicted_party string"
    )
    scores = metrics.party_counts(predictions).agg(*metrics.overall_scores())
    assert_same_rows(scores, [(0.5, 7 / 15)])


def test_bisect_splits_four_pairs_into_four_clusters(spark):
    clustered = bisect(
        make_points_df(spark, 1, 2, 11, 12, 101, 102, 111, 112).checkpoint()
    )
    assert sorted(Centres.measure(clustered).means.ravel()) == [1.5, 11.5, 101.5, 111.5]


def test_clusters_do_not_depend_on_partitioning(spark):
    matrix = np.random.default_rng(4).normal(size=(200, 12))
    vectors = spark.createDataFrame(
        enumerate(map(Vectors.dense, matrix)), ["id", "features"]
    )
    single_partition_df, multi_partition_df = (
        bisect(vectors.repartition(n).checkpoint()).drop("features") for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_silhouette_matches_mllib_and_singleton_cluster_scores_zero(spark):
    clustered = make_points_df(spark, 0, 1, 4, 5, 10).withColumn(
        "cluster", (col("x") / 4).cast("int")
    )
    scores = dict(
        clustered.select("x", Centres.measure(clustered).silhouette()).collect()
    )
    assert scores[10] == 0
    mllib_score = ClusteringEvaluator(predictionCol="cluster").evaluate(clustered)
    assert np.mean(list(scores.values())) == pytest.approx(mllib_score) == 0.748488


def test_splits_and_samples_have_expected_fractions_and_are_independent(spark):
    speeches = spark.range(40_000).toDF("speech_id")
    conditions = [
        is_training(),
        is_sampled(),
        is_training() & is_sampled(),
        assign_fold(4) == 3,
    ]
    fractions = speeches.agg(
        *(avg(condition.cast("int")) for condition in conditions)
    ).first()
    assert tuple(fractions) == pytest.approx((0.75, 0.1, 0.075, 0.25), abs=0.006)


@pytest.mark.parametrize(
    "mistake",
    [lambda: VocabularyRule(0), lambda: VocabularyRule(5, 0), lambda: is_sampled(1.5)],
)
def test_invalid_settings_raise_value_error(spark, mistake):
    with pytest.raises(ValueError):
        mistake()
