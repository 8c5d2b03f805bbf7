"""Test that bag-of-words aggregation keeps task size bounded as the archive grows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from hemicycle.functions.tokens import DOCUMENT_MARKER
from hemicycle.operators import keywords
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("n_speeches", [2000, 8000])
def test_tokens_per_task_stay_bounded_as_archive_grows(spark, monkeypatch, n_speeches):
    monkeypatch.setattr(keywords, "TOKENS_PER_TASK", 1000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    documents = session.range(0, n_speeches, 1, 2).selectExpr(
        "id DIV 4 AS speaker", "array(string(id), 'x') AS tokens"
    )
    bags = keywords.build_group_bags(documents, ["speaker"]).checkpoint()
    tokens_per_partition = [
        n for _, n in bags.groupBy(spark_partition_id()).sum("tf").collect()
    ]
    assert (
        sum(tokens_per_partition) == 3 * n_speeches
        and max(tokens_per_partition) < 2 * 1000
    )


@pytest.mark.parametrize("weight", [None, "sign"])
def test_term_counts_are_exact_for_split_and_unsplit_groups(spark, monkeypatch, weight):
    monkeypatch.setattr(keywords, "TOKENS_PER_TASK", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    names = [None, "", "a", "b", "c"]
    texts = [["α", "", "α"], [], None, ["β", None], ["γ"] * 4]
    rows = [
        (names[n % 5], names[n // 5 % 5], texts[n % 7 % 5], 1 if n % 3 else -1)
        for n in range(300)
    ]
    rows += [("chair", None, ["α", "δ"], 1)] * 200
    expected = Counter()
    for member, party, tokens, sign in rows:
        for term in [] if tokens is None else [DOCUMENT_MARKER, *tokens]:
            expected[member, party, term] += sign if weight else 1

    schema = "member string, party string, said array<string>, sign int"
    documents = session.createDataFrame(rows, schema)
    bags = keywords.build_group_bags(documents, ["member", "party"], "said", weight)
    assert_same_rows(bags, [(*key, tf) for key, tf in expected.items()])
