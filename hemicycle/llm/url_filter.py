"""URL filtering with explicit allow/block rules, falling back to a classifier if none matches.

Hostnames concatenate words, so an unseen ``bestcasinobonus.example`` shares no label with any
known host. Names (runs of letters) are therefore segmented into words first, and a multinomial
naive Bayes classifier scores the words of the host and path.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from hemicycle.functions.numbers import total
from hemicycle.llm.rows import document_key
from hemicycle.llm.segmentation import segment
from hemicycle.llm.storage import store, store_with_metrics
from hemicycle.llm.words import lower_case_matches
from hemicycle.operators.joins import LookupTable

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Host labels are limited to 63 characters. Longer runs of letters are split into several names.
_NAME = r"\p{L}{1,63}"


def parse_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return each row's ``key`` (see :mod:`hemicycle.llm.rows`), ``host`` and ``path``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.
    """
    url = coalesce(url_col, lit(""))
    return pages.select(
        document_key(id_col, url_col).alias("key"),
        _lowercase_host(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` to parsed ``urls``; null if none matches.

    ``rules`` follows ``RULE_SCHEMA`` and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then
    the longest host, then block over allow. A null path is treated as empty. Rules without a host,
    or with a verdict other than allow or block, are ignored.
    """
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _lowercase_host(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    lookup = LookupTable.stored(valid_rules)
    # Generate one candidate per distinct prefix length in a domain, rather than one per rule.
    prefix_lengths = lookup.table.select(
        "domain", length("prefix").alias("length")
    ).distinct()
    n_labels = size(split("host", r"\."))
    max_depth = lookup.table.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = transform(
        sequence(lit(1), least(n_labels, lit(max_depth))),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    candidates = (
        LookupTable.stored(prefix_lengths)
        .join(urls.withColumn("domain", explode(domains)), ["domain"], spread_by="key")
        .withColumn("prefix", left("path", "length"))
    )
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    best_matches = (
        lookup.join(candidates, ["domain", "prefix"], spread_by="key")
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    return urls.join(best_matches, "key", "left")


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes with add-one smoothing, expressed as the log odds of a block.

    ``weights`` has one row per ``field`` (host or path) and ``word``. It stays distributed.
    """

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, segmentations: DataFrame) -> Self:
        """Train on parsed URLs with a ``verdict``. ``segmentations`` maps their names to words."""
        labelled = examples.filter(col("verdict").isin(ALLOW, BLOCK))
        counts = [
            count_if(col("verdict") == label).alias(label) for label in (BLOCK, ALLOW)
        ]
        sums = {label: total(label) for label in (BLOCK, ALLOW)}
        word_counts, totals = store_with_metrics(
            extract_url_names(labelled)
            .groupBy("field", "name")
            .agg(*counts)
            .join(segmentations, "name")
            .withColumn("word", explode("words"))
            .groupBy("field", "word")
            .agg(*(value.alias(label) for label, value in sums.items())),
            n_words=count("*"),
            **sums,
        )

        def log_likelihood(label: str) -> Column:
            return log1p(label) - math.log(max(totals[label] + totals["n_words"], 1))

        n_blocked, n_allowed = labelled.agg(*counts).first()
        weight = (log_likelihood(BLOCK) - log_likelihood(ALLOW)).alias("weight")
        prior = math.log((n_blocked + 1) / (n_allowed + 1))
        return cls(prior, word_counts.select("field", "word", weight))

    def score(self, urls: DataFrame, segmentations: DataFrame) -> DataFrame:
        """Add ``host_words`` and ``block_probability`` to parsed ``urls``.

        Out-of-vocabulary words are ignored, so a URL with no known words gets the prior.
        """
        names = extract_url_names(urls.select("key", "host", "path").distinct()).drop(
            "host", "path"
        )
        name_weights = (
            names.select("field", "name")
            .distinct()
            .join(segmentations, "name")
            .withColumn("word", explode("words"))
            .join(self.weights, ["field", "word"], "left")
            .groupBy("field", "name", "words")
            .agg(F.sum("weight").alias("weight"))
        )
        host_part = when(col("field") == "host", struct("place", "words"))
        url_scores = (
            LookupTable.stored(name_weights)
            .join(names, ["field", "name"], spread_by="key")
            .groupBy("key")
            .agg(
                F.sum("weight").alias("evidence"),
                flatten(sort_array(collect_list(host_part))["words"]).alias(
                    "host_words"
                ),
            )
        )
        log_odds = F.round(self.prior + coalesce("evidence", lit(0.0)), 9)
        return (
            urls.join(url_scores, "key", "left")
            .withColumn("host_words", coalesce("host_words", array()))
            .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
            .drop("evidence")
        )


def extract_url_names(urls: DataFrame) -> DataFrame:
    """Explode URLs into one row per run of letters: ``field``, ``place`` (index) and ``name``."""
    text = when(col("field") == "host", col("host")).otherwise(col("path"))
    return urls.withColumn("field", explode(lit(["host", "path"]))).select(
        "*", posexplode(lower_case_matches(text, _NAME)).alias("place", "name")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    unigrams: DataFrame,
    examples: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and classifier outputs.

    The classifier is trained on every page that matches a rule, plus the optional ``examples``
    (``url``, ``verdict``). Unmatched pages are blocked if ``block_probability`` exceeds 0.5, so
    they are allowed on a tie or without training data. ``unigrams`` is the output of
    :func:`~hemicycle.llm.segmentation.count_words`. Null and duplicate ids and URLs are classified
    like any others, extra columns are ignored, and empty input gives an empty result.
    """
    urls = store(apply_rules(parse_urls(pages, id_col, url_col), rules))
    all_urls = urls.select("host", "path", "verdict")
    if examples is not None:
        all_urls = all_urls.union(
            parse_urls(examples, "verdict").select("host", "path", "key.id")
        )
    segmentations = store(segment(extract_url_names(all_urls), unigrams))
    prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        UrlClassifier.fit(all_urls, segmentations)
        .score(urls, segmentations)
        .withColumns(
            {id_col: col("key.id"), "verdict": coalesce("verdict", prediction)}
        )
        .select(
            id_col, "host", "path", "rule", "verdict", "host_words", "block_probability"
        )
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
