"""Word segmentation of concatenated names, such as ``cheappills``, using a unigram model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    sequence,
    struct,
    substring,
    transform,
)

from hemicycle.functions.numbers import total
from hemicycle.llm.storage import store_with_metrics
from hemicycle.llm.words import lower_case_matches

MAX_WORD_LENGTH = 24
# Each letter makes an unknown word this many times less likely than a word seen once.
UNKNOWN_LETTER_PENALTY = 10


def count_words(texts: DataFrame, text: str | Column) -> DataFrame:
    """Build a unigram model of ``texts``: each lowercased alphabetic ``word`` and its ``count``."""
    words = explode(lower_case_matches(text, r"\p{L}+")).alias("word")
    return texts.select(words).groupBy("word").count()


def segment(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into the ``words`` with the highest unigram probability.

    The model grows with its corpus, so it is not broadcast. Each name's substrings are joined to
    it instead, which gives a lattice of bounded size for the Viterbi search. Ties are broken
    alphabetically. Null and empty names are dropped.
    """
    unigrams, metrics = store_with_metrics(
        unigrams.filter(col("count") > 0).select("word", "count"),
        n_words=total("count"),
    )
    start = col("start")
    end = col("end")
    length = F.length("name")
    unknown_log_count = (end - start) * -math.log(UNKNOWN_LETTER_PENALTY)
    cost = math.log(metrics["n_words"] + 2) - coalesce(log("count"), unknown_log_count)
    ends = sequence(start + 1, least(start + MAX_WORD_LENGTH, length))
    lattices = (
        names.select("name")
        .filter(length > 0)
        .distinct()
        .withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("end", explode(ends))
        .withColumn("word", substring("name", start + 1, end - start))
        .join(unigrams, "word", "left")
        .groupBy("name")
        .agg(
            collect_list(struct(start, end, "word", cost.alias("cost"))).alias("edges")
        )
    )
    return lattices.select("name", _viterbi(col("edges"), length).alias("words"))


def _viterbi(edges: Column, length: Column) -> Column:
    """Return the lowest-cost path's words. ``best[i]`` is the best split of the first i letters."""

    def make_path(cost: Column, words: Column) -> Column:
        return struct(cost.alias("cost"), words.alias("words"))

    def append_best_path(best: Column, end: Column) -> Column:
        candidates = transform(
            F.filter(edges, lambda edge: edge["end"] == end),
            lambda edge: make_path(
                best[edge["start"]]["cost"] + edge["cost"],
                array_append(best[edge["start"]]["words"], edge["word"]),
            ),
        )
        return array_append(best, array_min(candidates))

    initial = array(make_path(lit(0.0), array())).cast(
        "array<struct<cost:double,words:array<string>>>"
    )
    return aggregate(sequence(lit(1), length), initial, append_best_path)[length][
        "words"
    ]
