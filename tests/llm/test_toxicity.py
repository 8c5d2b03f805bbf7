"""Tests for the toxicity model's held-out accuracy. Insults and group names are nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hemicycle.llm import queries
from hemicycle.llm.kernels.factorization import FactorizationMachine, TrainingConfig
from hemicycle.llm.rows import keyed_texts
from hemicycle.llm.sampling import MIN_BYTES_PER_TEXT, bounded_sample
from hemicycle.llm.toxicity import ToxicityModel
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import plain
from tests.support.compare import collect_records, rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_comments(n_texts: int) -> list[tuple[int, str, int]]:
    """Generate comments labelled toxic if they insult a group or threaten a place.

    No single word predicts the label, so the model must learn feature interactions.
    """
    rng, comments = random.Random(7), []
    for doc_id in range(n_texts):
        is_insult = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        words = (
            "grob" if is_insult else "zap",
            "blorps" if targets_group else "town",
            generate_text(rng, 10),
        )
        comments.append((doc_id, " ".join(words), int(is_insult == targets_group)))
    return comments


def test_learns_term_interactions_where_linear_model_fails(spark):
    comments = make_labelled_comments(900)
    docs_df = create_local_df(spark, comments, "doc_id bigint, text string, toxic int")

    def evaluate_accuracy(config: TrainingConfig) -> float:
        model = ToxicityModel.fit(
            docs_df, docs_df.filter("doc_id < 700"), training=config
        )
        scored_rows = rows(
            model.score(docs_df.filter("doc_id >= 700")).select("toxic", "score")
        )
        return np.mean([toxic == (score >= 0.5) for toxic, score in scored_rows])

    assert evaluate_accuracy(TrainingConfig()) > 0.95
    assert evaluate_accuracy(TrainingConfig(n_factors=0)) < 0.65


def test_margin_sums_linear_terms_and_pairwise_interactions():
    weights = np.random.default_rng(8).normal(0, 0.4, (4, 9))
    terms = np.array([1, 4, 5, 8])
    interactions = np.triu(weights[1:, terms].T @ weights[1:, terms], 1).sum()
    margins = np.array([0.3, 0.3 + weights[0, terms].sum() + interactions / 2, 0.3])
    actual = FactorizationMachine(0.3, weights).probabilities(
        [terms[:0], terms, terms[:0]]
    )
    assert np.allclose(actual, 1 / (1 + np.exp(-margins)))


def test_scores_edge_cases_without_truncating_long_texts(spark):
    rng = random.Random(9)
    texts = [
        generate_text(rng, 30) + " grobnik" * (doc_id % 5 == 0) for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    long_text = generate_text(rng, 50_000)
    edge_cases = [
        (200, None),
        (201, ""),
        (202, long_text),
        (203, f"{long_text} GROBNIK"),
        *[(None, "grobnik")] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, [*enumerate(texts), *edge_cases]))
    labels += [(0, 1), (1, None), (2, 7), (None, 0), (200, 1), (999, 1)]
    model = ToxicityModel.fit(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    scored_df = model.score(docs_df)
    assert scored_df.columns == [*docs_df.columns, "score"]
    scores = rows(scored_df.select("doc_id", "score"))
    flagged_ids = [doc_id for doc_id, score in scores if score >= 0.5]
    assert flagged_ids == [*range(0, 200, 5), 203, None, None]
    assert len(scores) == 206 and dict(scores)[200] == dict(scores)[201] > 0
    inflected_score = model.score(documents(spark, [(1, "grobniks")])).first().score
    assert inflected_score > 20 * dict(scores)[201]


@pytest.mark.parametrize("labels, is_toxic", [([], False), ([(1, 1)], True)])
def test_handles_insufficient_training_labels(spark, labels, is_toxic):
    docs_df = documents(spark, [(1, "some text"), (2, "more")])
    model = ToxicityModel.fit(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert [row.score >= 0.5 for row in model.score(docs_df).collect()] == [
        is_toxic
    ] * 2
    assert model.score(docs_df.limit(0)).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    texts_df = keyed_texts(
        documents(spark, ((n, f"text {n}") for n in range(3000))), "doc_id", "text"
    )
    labels_df = texts_df.select(
        "key", (col("key.id") < 20).alias("label"), lit(9).alias("n_bytes")
    )
    sample, repartitioned = (
        sorted(
            rows(
                bounded_sample(
                    texts_df, labels_df.repartition(n), 200 * MIN_BYTES_PER_TEXT
                )
            )
        )
        for n in (1, 5)
    )
    n_minority = sum(label for label, _ in sample)
    assert (
        sample == repartitioned
        and n_minority == 20
        and 170 < len(sample) - n_minority <= 200
    )


@pytest.mark.tables("sf0.1")
def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in plain.table(data_dir, "labels")}
    held_out = [
        row
        for row in collect_records(queries.toxicity_scores(spark, data_dir))
        if row["held_out"]
    ]
    predictions_by_label = [
        [r["predicted"] for r in held_out if labels.get(r["doc_id"]) == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.8
    )
