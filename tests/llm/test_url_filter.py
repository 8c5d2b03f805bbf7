"""Tests comparing URL rules, segmentation and classification with pure-Python references.

All sites are fictional.
"""

import math
import re
from collections import Counter
from itertools import product

import pytest

from hemicycle.llm import queries
from hemicycle.llm.segmentation import count_words, segment
from hemicycle.llm.url_filter import RULE_SCHEMA, classify_urls
from hemicycle.operators import joins
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records, rows

WORDS = "best casino bonus free spins city library garden news ex expert experts exchange change"
PAGE_SCHEMA = "page_id bigint, url string"


@pytest.fixture
def unigrams(spark):
    return count_words(
        create_local_df(spark, zip([WORDS, "Experts!", None]), "text string"), "text"
    )


def match_url_rule(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_matches_url_rules(classified_df, pages: list[tuple]) -> None:
    actual = rows(classified_df.select("page_id", "host", "path", "rule", "verdict"))
    assert {row[4] for row in actual} <= {"allow", "block"}
    rule_results = [(*row[:4], row[4] if row[3] else None) for row in actual]
    assert_same_rows(
        rule_results, [(page_id, *match_url_rule(url)) for page_id, url in pages]
    )


def test_segmentation_returns_maximum_likelihood_split(spark, unigrams):
    counts = Counter([*WORDS.split(), "experts"])

    def likelihood(words: list[str]) -> float:
        return math.prod(
            counts.get(w, 0.1 ** len(w)) / (counts.total() + 2) for w in words
        )

    def generate_splits(name: str):
        for separators in product(("", " "), repeat=len(name) - 1):
            yield "".join(map("".join, zip(name, (*separators, "")))).split()

    names = ["expertsexchange", "bestzzqcasino", "x", "qqqq", "freeéspins"]
    actual_df = segment(
        create_local_df(spark, zip([*names, "x", "", None]), "name string"), unigrams
    )
    assert_same_rows(
        actual_df,
        [(name, max(generate_splits(name), key=likelihood)) for name in names],
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_longest_matching_rule_takes_precedence(spark, unigrams, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.b.www.example.com/en/",
        "http://xwww.example.com/en/1",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com",
        "http://example.com?x=/en/",
        "http://example.com:80/en/",
        "http://É.net/es/\nx://com/",
        "://net/fr/",
        "file:///en/",
        "http://" + "ab" * 2000 + ".org/" + "long/" * 2000,
    ]
    pages = [*enumerate(urls), (None, urls[3]), (3, urls[3]), (3, urls[5])]
    pages_df = with_clashing_columns(create_local_df(spark, pages, PAGE_SCHEMA))
    invalid_rules = [(None, "/", "block"), ("org", "/", None), ("org", None, "maybe")]
    rules_df = create_local_df(
        spark, [*queries.URL_RULES * 2, *invalid_rules], RULE_SCHEMA
    )
    assert_matches_url_rules(classify_urls(pages_df, rules_df, unigrams), pages)


def test_classifies_unseen_hosts_by_hostname_words(spark, unigrams):
    known_hosts = {"bestcasino": "block", "freespins": "block", "citylibrary": "allow"}
    rules_df = create_local_df(
        spark,
        [(host, None, verdict) for host, verdict in known_hosts.items()],
        RULE_SCHEMA,
    )
    examples_df = create_local_df(
        spark, [("x://gardennews/free", "allow")], "url string, verdict string"
    )
    hosts = [*known_hosts, "casinospins", "librarynews/free", "unheard"]
    pages_df = create_local_df(
        spark, enumerate(f"http://{host}" for host in hosts), PAGE_SCHEMA
    )
    actual = sorted(
        collect_records(classify_urls(pages_df, rules_df, unigrams, examples_df)),
        key=str,
    )[3:]
    # The vocabulary has nine words: four from blocked URLs and five from allowed URLs.
    odds = [(2 / 13 * 14) ** 2, (1 / 13 * 14 / 2) ** 3, 1]
    assert_same_rows(
        [
            (row["verdict"], row["host_words"], row["block_probability"])
            for row in actual
        ],
        [
            ("block", ["casino", "spins"], odds[0] / (1 + odds[0])),
            ("allow", ["library", "news"], odds[1] / (1 + odds[1])),
            ("allow", ["unheard"], 0.5),
        ],
    )


def test_handles_empty_inputs(spark, unigrams):
    pages_df = create_local_df(spark, [(1, "http://a.org/")], PAGE_SCHEMA)
    empty_rules_df = create_local_df(spark, [], RULE_SCHEMA)
    assert (
        classify_urls(pages_df, empty_rules_df, unigrams.limit(0)).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0), empty_rules_df, unigrams).isEmpty()


@pytest.mark.tables("sf0.001")
def test_query_classifies_every_stored_page(spark, data_dir):
    pages = [(row["page_id"], row["url"]) for row in plain.table(data_dir, "pages")]
    assert_matches_url_rules(queries.url_verdicts(spark, data_dir), pages)
