"""Check that batched term counting matches per-token counting."""

import pytest

from hemicycle.operators import group_topics, vocabulary
from hemicycle.settings import VocabularyRule
from tests.support.compare import assert_same_rows
from tests.test_at_scale import spy_on_calls, get_query_plan


@pytest.fixture
def documents(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    texts = [
        ["α", "β", "α"],
        [],
        ["", "😀", ""],
        ["β", None, "γ"],
        ["δ"],
        ["α"] * 9,
        ["γ", "β"],
    ]
    rows = [(n, [None, 1, 2][n % 3], texts[n % len(texts)]) for n in range(30)]
    return session.createDataFrame(
        rows, "id int, shard int, tokens array<string>"
    ).coalesce(2)


@pytest.mark.parametrize("by", [[], ["shard"]], ids=["whole", "grouped"])
def test_bulk_statistics_match_per_token_counts_without_explode(documents, capsys, by):
    statistics = vocabulary.bulk_term_statistics(documents, by)
    assert "explode" not in get_query_plan(statistics, capsys)
    assert_same_rows(statistics, vocabulary.term_statistics(documents, by).collect())


@pytest.mark.parametrize(
    "rule", [VocabularyRule(4), VocabularyRule(4, 1)], ids=["some", "none"]
)
def test_vectorise_uses_bulk_counts_and_matches_mllib(documents, monkeypatch, rule):
    slow_path_calls = [
        spy_on_calls(monkeypatch, vocabulary, n)
        for n in ("term_statistics", "_counting_model")
    ]
    vectors, model = vocabulary.vectorise(documents, rule, ["id", "shard"])
    assert slow_path_calls == [[], []]
    expected = model.transform(documents)
    assert vectors.dtypes == expected.dtypes
    for name in ("counts", "features"):
        assert vectors.schema[name].metadata["ml_attr"]["num_attrs"] == model.width
    assert sorted(vectors.collect()) == sorted(expected.collect())


def test_shard_topics_use_bulk_term_counts(documents, monkeypatch, capsys):
    fit_calls = spy_on_calls(monkeypatch, group_topics, "fit_vocabularies")
    topics = group_topics.fit_group_topics(
        documents, "shard", "id", rule=VocabularyRule(1)
    )
    assert_same_rows(topics.select("shard", "term"), [(None, "α"), (1, "α"), (2, "α")])
    [(statistics, *_)] = fit_calls
    assert "explode" not in get_query_plan(statistics, capsys)
