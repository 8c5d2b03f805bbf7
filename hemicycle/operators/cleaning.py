"""Speech preprocessing: normalise tokens, remove stop words and drop rows with too few tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from hemicycle.functions.numbers import total
from hemicycle.functions.tokens import is_document_marker, filter_tokens, split_tokens
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vocabulary import term_statistics
from hemicycle.settings import MIN_DOCUMENT_TOKENS, MIN_MODEL_TOKEN_LENGTH
from hemicycle.sources.workspace import checkpoint

MAX_INLINE_STOP_WORDS = 10_000


class StopList:
    """Stop words to remove. Lines are lowercased, but neither trimmed nor split.

    A list of up to ``MAX_INLINE_STOP_WORDS`` lines is inlined in the query plan as a hash set,
    which avoids a shuffle. A longer list remains a DataFrame and is applied with an anti-join.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines.select(lower("word").alias("word")).dropna()
        head = self.lines.take(MAX_INLINE_STOP_WORDS + 1)
        can_inline = len(head) <= MAX_INLINE_STOP_WORDS
        self._inline = sorted({row.word for row in head}) if can_inline else None

    def remove(
        self, df: DataFrame, input_col: str, output_col: str, min_length: int = 0
    ) -> DataFrame:
        """Add ``output_col``: ``input_col`` without stop words or tokens under ``min_length``."""
        if self._inline is None:
            return self._remove_by_join(df, input_col, output_col, min_length)
        # Exploding a one-element array stops Catalyst from inlining the whole expression into
        # each downstream filter on the result, which would tokenise every speech twice.
        filtered = filter_tokens(input_col, self._inline, min_length)
        return df.withColumn(output_col, explode(array(filtered)))

    def remove_terms(self, statistics: DataFrame) -> DataFrame:
        """Drop rows whose ``term`` is a stop word. The document marker is always kept."""
        checked = self.remove(
            statistics.withColumn("_term", array("term")), "_term", "_kept"
        )
        return checked.filter(is_document_marker() | (size("_kept") > 0)).drop(
            "_term", "_kept"
        )

    def _remove_by_join(
        self, df: DataFrame, input_col: str, output_col: str, min_length: int
    ) -> DataFrame:
        with_row_ids = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        words = with_row_ids.select(
            "_row",
            posexplode(filter_tokens(input_col, min_length=min_length)).alias(
                "place", "word"
            ),
        )
        filtered = (
            lookup_join(
                words,
                self.lines.distinct(),
                ["word"],
                spread_by="_row",
                how="left_anti",
            )
            .groupBy("_row")
            .agg(
                sort_array(collect_list(struct("place", "word")))["word"].alias(
                    output_col
                )
            )
        )
        joined = with_row_ids.join(filtered.hint("merge"), "_row", "left").drop("_row")
        return joined.withColumn(output_col, coalesce(output_col, array()))


def tokenise(
    speeches: DataFrame, stop_list: StopList, min_length: int = 0
) -> DataFrame:
    """Tokenise ``cleaned_speech`` into ``spoken`` (all tokens) and ``tokens`` (after filtering)."""
    tokenised = speeches.withColumn("spoken", split_tokens("cleaned_speech"))
    return stop_list.remove(tokenised, "spoken", "tokens", min_length)


def prepare_documents(
    speeches: DataFrame, stop_list: StopList, min_length: int = 0
) -> DataFrame:
    """Apply :func:`tokenise` and keep speeches with at least ``MIN_DOCUMENT_TOKENS`` tokens."""
    return tokenise(speeches, stop_list, min_length).filter(
        size("tokens") >= MIN_DOCUMENT_TOKENS
    )


def stop_word_usage(speeches: DataFrame, stop_list: StopList) -> DataFrame:
    """Count the stop list lines, tokens and speeches that match each distinct stop word."""
    words = stop_list.lines.groupBy(col("word").alias("term")).agg(
        count("*").alias("n_lines")
    )
    stats = term_statistics(
        speeches.select(split_tokens("cleaned_speech").alias("tokens"))
    )
    # Spark pushes the semi-join below the aggregation, so other words are never shuffled.
    stop_terms = stop_list.lines.toDF("term")
    matches = lookup_join(
        stats.filter(~is_document_marker()),
        stop_terms,
        ["term"],
        "left_semi",
        spread_by=None,
    )
    return words.join(matches, "term", "left").select(
        col("term").alias("word"),
        "n_lines",
        coalesce("cf", lit(0)).alias("n_tokens"),
        coalesce("df", lit(0)).alias("n_speeches"),
    )


def count_removed_by_rule(
    speeches: DataFrame,
    stop_list: StopList,
    group_cols: Sequence[str],
    min_length: int = MIN_MODEL_TOKEN_LENGTH,
) -> DataFrame:
    """Count, per group, the tokens each cleaning rule removes and the speeches that remain.

    A short stop word is counted as a short token. Topic documents only have stop words removed;
    model documents also have short tokens removed.
    """
    sizes = tokenise(speeches, stop_list).select(
        *group_cols,
        size("spoken").alias("n_spoken"),
        size("tokens").alias("n_topic"),
        size(filter_tokens("spoken", min_length=min_length)).alias("n_long"),
        size(filter_tokens("tokens", min_length=min_length)).alias("n_model"),
    )
    return sizes.groupBy(*group_cols).agg(
        count("*").alias("n_speeches"),
        count_if(sizes.n_spoken == 0).alias("n_without_tokens"),
        total("n_spoken").alias("n_tokens"),
        total(sizes.n_spoken - sizes.n_long).alias("n_short_tokens"),
        total(sizes.n_long - sizes.n_model).alias("n_stop_tokens"),
        count_if(sizes.n_topic >= MIN_DOCUMENT_TOKENS).alias("n_topic_documents"),
        count_if(sizes.n_model >= MIN_DOCUMENT_TOKENS).alias("n_model_documents"),
    )
