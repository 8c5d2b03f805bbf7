"""Test error bounds of approximate statistics and check hash buckets against the standard hash."""

import math
from collections import Counter

import pytest

from hemicycle.plans import corpus, features
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records

pytestmark = pytest.mark.tables("parliament", "sf0.01")


def test_hashed_term_counts(spark, data_dir):
    expected = [
        (row["speech_id"], bucket, count)
        for row in plain.documents(data_dir, 3)
        for bucket, count in Counter(map(plain.hash_bucket, row["tokens"])).items()
    ]
    assert_same_rows(features.hashed_term_counts(spark, data_dir), expected)


def test_term_hash_buckets(spark, data_dir):
    counts = Counter(
        token for row in plain.documents(data_dir, 3) for token in row["tokens"]
    )
    n_terms = Counter(map(plain.hash_bucket, counts))
    n_tokens = Counter(map(plain.hash_bucket, counts.elements()))
    expected = [
        (term, bucket, counts[term], n_terms[bucket], counts[term] / n_tokens[bucket])
        for term, bucket in zip(counts, map(plain.hash_bucket, counts))
    ]
    assert_same_rows(features.term_hash_buckets(spark, data_dir), expected)


def test_distinct_terms(spark, data_dir):
    documents = [row | {"archive": None} for row in plain.documents(data_dir, 3)]
    levels = {"party": "political_party", "member": "member_name", "all": "archive"}
    groups = {
        (level, row[column]): row
        for level, column in levels.items()
        for row in plain.merge_documents_by(documents, column)
    }
    actual = collect_records(corpus.approx_distinct_terms(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row["level"], row["name"]]
        assert (row["n_documents"], row["n_tokens"]) == (
            group["n_speeches"],
            len(group["tokens"]),
        )
        assert row["approx_terms"] == pytest.approx(
            len(set(group["tokens"])), rel=0.05, abs=3
        )


def test_frequent_terms(spark, data_dir):
    actual = plain.group_rows(
        collect_records(corpus.approx_frequent_terms(spark, data_dir)),
        "political_party",
    )
    for party in plain.merge_documents_by(
        plain.documents(data_dir, 3), "political_party"
    ):
        counts, n_tokens = Counter(party["tokens"]), len(party["tokens"])
        reported = {
            row["term"]: row for row in actual.pop(party["political_party"], [])
        }
        assert {
            term for term, n in counts.items() if n >= 0.002 * n_tokens
        } <= reported.keys()
        for term, row in reported.items():
            assert row["n_tokens"] == n_tokens
            assert counts[term] >= 0.001 * n_tokens
            assert abs(row["approx_count"] - counts[term]) <= 0.001 * n_tokens
    assert not actual


def test_speech_length_quantiles(spark, data_dir):
    quantiles_df = corpus.approx_speech_length_quantiles(spark, data_dir)
    actual = plain.group_rows(
        sorted(collect_records(quantiles_df), key=lambda r: r["percentile"]),
        "political_party",
    )
    parties = plain.group_rows(plain.tokenise_documents(data_dir, 3), "political_party")
    assert actual.keys() == parties.keys()
    for party, quantiles in actual.items():
        lengths = [len(row["tokens"]) for row in parties[party]]
        assert [row["percentile"] for row in quantiles] == [10, 25, 50, 75, 90, 99]
        for row in quantiles:
            fraction, length, n = (
                row["percentile"] / 100,
                row["approx_length"],
                len(lengths),
            )
            assert row["n_speeches"] == n and length in lengths
            assert sum(other < length for other in lengths) <= math.ceil(
                (fraction + 0.001) * n
            )
            assert sum(other <= length for other in lengths) >= math.floor(
                (fraction - 0.001) * n
            )
