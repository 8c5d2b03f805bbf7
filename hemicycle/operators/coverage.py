"""Corpus coverage metrics for different vocabulary settings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hemicycle.functions.numbers import total
from hemicycle.functions.tokens import is_document_marker
from hemicycle.operators.ranking import top_k
from hemicycle.operators.vocabulary import term_statistics, with_idf
from hemicycle.sources.workspace import cached, checkpoint


def compare_vocabularies(
    documents: DataFrame, key: str, sizes: Sequence[int], max_df_percents: Sequence[int]
) -> DataFrame:
    """Return ``n_terms``, ``token_share`` and ``n_uncovered`` for each vocabulary setting.

    ``n_uncovered`` counts documents with no vocabulary terms. A smaller vocabulary is a prefix of
    a larger one, so one ranking per percentage and each document's best rank in it are enough to
    evaluate all settings in two passes over the tokens.
    """
    settings = list(product(sizes, max_df_percents))
    rank_cols = [f"rank_{percent}" for percent in max_df_percents]
    vocab_filters = [col(f"rank_{percent}") <= size for size, percent in settings]
    with cached(documents.select(key, "tokens")) as tokens_df:
        term_stats = checkpoint(term_statistics(tokens_df))
        ranked_terms = checkpoint(_rank_terms(term_stats, max(sizes), max_df_percents))
        # Safe to broadcast: each percentage contributes at most max(sizes) terms.
        best_ranks = (
            tokens_df.select(key, explode("tokens").alias("term"))
            .join(broadcast(ranked_terms), "term")
            .groupBy(key)
            .agg(*(F.min(rank_col).alias(rank_col) for rank_col in rank_cols))
        )
        covered_counts = best_ranks.agg(*map(count_if, vocab_filters)).first()
    n_tokens, n_documents = term_stats.agg(
        total("cf"), total(when(is_document_marker(), col("df")))
    ).first()
    reports = [
        struct(
            lit(size).alias("vocab_size"),
            lit(percent).alias("max_df_percent"),
            count_if(in_vocab).cast("int").alias("n_terms"),
            try_divide(total(when(in_vocab, col("cf"))), lit(n_tokens)).alias(
                "token_share"
            ),
            lit(n_documents - n_covered).cast("bigint").alias("n_uncovered"),
        )
        for (size, percent), in_vocab, n_covered in zip(
            settings, vocab_filters, covered_counts
        )
    ]
    return ranked_terms.agg(array(*reports).alias("reports")).select(inline("reports"))


def _rank_terms(term_stats: DataFrame, size: int, percents: Sequence[int]) -> DataFrame:
    """Return (term, cf, rank_<percent>...) for terms in the top ``size`` of any ranking."""
    candidates = (
        with_idf(term_stats)
        .withColumn("percent", explode(lit(list(percents))))
        .filter(col("df") * 100 <= col("percent") * col("n_documents"))
    )
    ranked_df = top_k(
        candidates, size, ["percent"], [desc("cf"), "term"], spread_by="term"
    )
    return ranked_df.groupBy("term", "cf").agg(
        *(
            F.min(when(ranked_df.percent == percent, ranked_df["rank"])).alias(
                f"rank_{percent}"
            )
            for percent in percents
        )
    )
