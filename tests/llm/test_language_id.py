"""Test language identification accuracy on held-out text in synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from hemicycle.llm import queries
from hemicycle.llm.kernels import ngrams
from hemicycle.llm.language_id import LanguageModel
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model in which language "two" uses two scripts with no letters in common."""
    rng = random.Random(10)
    script_labels = [("aa", "one"), ("bb", "two"), ("cc", "two")] * 80
    rows = [
        (doc_id, generate_text(rng, rng.randint(5, 300), script), label)
        for doc_id, (script, label) in enumerate(script_labels)
    ]
    rows += [
        (None, generate_text(rng, 20), "one"),
        (1, None, "mute"),
        (2, "12", "mute"),
        (3, "x", None),
    ]
    return LanguageModel.fit(
        with_clashing_columns(create_local_df(spark, rows + rows[:3], LABELLED_SCHEMA))
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    rng = random.Random(11)
    unknown_text = "Why, my fuzzy dog would quickly jump by the gawky ox " * 20
    cases = [
        (generate_text(rng, 6), "one", False),
        (generate_text(rng, 300_000), "one", False),
        (generate_text(rng, 40, "bb").title(), "two", False),
        (generate_text(rng, 40, "cc"), "two", False),
        (generate_text(rng, 20) + " " + generate_text(rng, 2000, "cc"), "two", False),
        (None, "und", True),
        ("", "und", True),
        ("12 + 30 = 42\u0301", "und", True),
    ]
    rows = [
        *enumerate(text for text, *_ in cases),
        (None, unknown_text),
        (None, unknown_text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    actual = collect_records(
        model.predict(docs.withColumn("score", docs.text)).drop("text")
    )
    assert [(row["lang_pred"], row["rejected"]) for row in actual[:8]] == [
        c[1:] for c in cases
    ]
    assert all(
        row["rejected"] and row["lang_pred"] in ("one", "two") for row in actual[8:]
    )
    assert all(0 <= row["score"] <= 1 for row in actual) and len(actual) == 10

    accepted = model.accepted(docs)
    assert accepted.columns == docs.columns
    assert_same_rows(accepted.select("doc_id"), zip(range(5)))


def test_language_has_separate_centroids_per_script(spark, model):
    rng = random.Random(12)
    docs = documents(
        spark, enumerate(generate_text(rng, 3000, script) for script in ("bb", "cc"))
    )
    assert all(row.score > 0.95 for row in model.predict(docs).collect())


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(random.Random(13), 200, "bb")
    unchunked = ngrams.count_ngrams(text)
    assert unchunked[1].sum() == 3 * len(text) - 3
    monkeypatch.setattr(ngrams, "_CHUNK", 97)
    assert all(map(np.array_equal, ngrams.count_ngrams(text), unchunked))


def test_empty_training_set(spark):
    model = LanguageModel.fit(create_local_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words")])
    assert_same_rows(model.predict(docs), [(1, "words", "und", 0.0, True)])
    assert model.predict(docs.limit(0)).isEmpty()


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = create_local_df(
        spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA
    )
    predictions = LanguageModel.fit(docs).predict(docs)
    assert_same_rows(predictions.select("lang_pred", "rejected"), [("yy", False)] * 2)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageModel.fit(docs, max_languages=1)


@pytest.mark.tables("sf0.01")
def test_query_is_accurate_and_keeps_high_quality_documents(spark, data_dir):
    expected = {
        row["doc_id"]: row["lang"] for row in plain.table(data_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"] for row in plain.table(data_dir, "labels") if row["quality"]
    }
    actual = collect_records(queries.language_predictions(spark, data_dir))
    correct = Counter(
        row["lang_pred"] == expected[row["doc_id"]] for row in actual if row["held_out"]
    )
    assert len(actual) == len(expected) and correct[True] > 0.98 * correct.total()
    assert (
        np.mean(
            [row["rejected"] for row in actual if row["doc_id"] in high_quality_ids]
        )
        < 0.01
    )
