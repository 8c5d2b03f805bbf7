"""Corpus-wide line deduplication, by exact match or by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from hemicycle.llm.edit_join import EditJoin
from hemicycle.llm.rows import join_by_key, keyed_texts, unique_column_name
from hemicycle.llm.storage import store, store_and_clean_shuffles
from hemicycle.sources.workspace import checkpoint, ensure_min_parallelism

MIN_LINE_LENGTH = 20


class RepeatedLines:
    """Finds duplicate lines in ``docs``. The search runs eagerly on construction.

    Texts are split on line feeds, and lines are trimmed for comparison and ordered by document id,
    then position. A line of any length is an exact duplicate if it equals an earlier line in any
    document. It is a near-duplicate if an earlier line is within ``join.max_edits`` edits and both
    have at least ``min_length`` characters, since a few edits can turn a shorter line into an
    unrelated one. Blank lines are kept as paragraph separators.

    Null texts stay null and have no lines. A text whose lines are all removed becomes empty; no
    rows are dropped. Empty input gives empty results. For null and duplicate ids see
    :mod:`hemicycle.llm.rows`: all rows for the same document get the same result.
    """

    def __init__(
        self,
        docs: DataFrame,
        join: EditJoin = EditJoin(),
        min_length: int = MIN_LINE_LENGTH,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        lines = _explode_lines(
            ensure_min_parallelism(keyed_texts(docs, id_col, text_col), "key")
        )
        exact_duplicates = store(_exact_duplicate_edges(lines))
        long_lines = lines.filter(substring("text", max(min_length, 1), 1) != "")
        self._repeats = exact_duplicates.union(
            store(join.earliest_partners(long_lines))
        )

    def links(self) -> DataFrame:
        """Return each duplicate's id, ``line``, ``source_id``, ``source_line`` and ``distance``.

        Line numbers are zero-based. The source of an exact duplicate is the first occurrence of
        its text. If that line is itself a near-duplicate, its source is the earliest line within
        the edit distance threshold.
        """
        return self._repeats.select(
            col("label.key.id").alias(self._id_col),
            col("label.line").alias("line"),
            col("partner.key.id").alias("source_id"),
            col("partner.line").alias("source_line"),
            "distance",
        )

    def removed(self) -> DataFrame:
        """Return all input rows and columns, with duplicate lines removed from the text."""
        deduplicated, details_col = self._rewrite(self._docs)
        return deduplicated.drop(details_col)

    def report(self) -> DataFrame:
        """Return the id, deduplicated text, ``n_copies`` and ``n_near_copies`` per input row."""
        deduplicated, details_col = self._rewrite(
            self._docs.select(self._id_col, self._text_col)
        )
        counts = (
            coalesce(col(details_col)[name], lit(0)).alias(name)
            for name in ("n_copies", "n_near_copies")
        )
        return deduplicated.select(self._id_col, self._text_col, *counts)

    def _rewrite(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Return ``docs`` with deduplicated text, and the name of an added removal details column."""
        details_col = unique_column_name(docs, "repeats")
        lines_col = unique_column_name(docs, "lines")
        duplicates_by_doc = self._repeats.groupBy("label.key").agg(
            struct(
                collect_list("label.line").alias("numbers"),
                count_if(col("distance") == 0).alias("n_copies"),
                count_if(col("distance") > 0).alias("n_near_copies"),
            ).alias(details_col)
        )
        joined, key_col = join_by_key(
            docs, duplicates_by_doc, self._id_col, self._text_col, "left"
        )
        line_numbers = sequence(lit(0), size(lines_col) - 1)
        retained_lines = transform(
            array_except(line_numbers, col(details_col)["numbers"]),
            lambda i: col(lines_col)[i],
        )
        deduplicated_text = when(
            col(details_col).isNotNull(), array_join(retained_lines, "\n")
        )
        deduplicated = joined.withColumn(
            lines_col, split(self._text_col, "\n")
        ).withColumn(self._text_col, coalesce(deduplicated_text, self._text_col))
        return deduplicated.drop(key_col, lines_col), details_col


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line: a ``label`` struct (``key``, ``line``) and ``text``."""
    # A generator blocks predicate pushdown, so each line is trimmed once instead of per filter.
    trimmed = explode(array(_trim_line(col("text"))))
    return (
        texts.select("key", posexplode(split("text", "\n")).alias("line", "text"))
        .select(struct("key", "line").alias("label"), trimmed.alias("text"))
        .filter(col("text") != "")
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _exact_duplicate_edges(lines: DataFrame) -> DataFrame:
    """Link each exact duplicate to its first occurrence, shuffling digests instead of text."""
    digest = substring(unhex(sha2("text", 256)), 1, 16)
    occurrences = checkpoint(lines.select("label", digest.alias("digest")))
    first_occurrences = store_and_clean_shuffles(
        occurrences.groupBy("digest")
        .agg(F.min("label").alias("partner"), count("*").alias("n_places"))
        .filter(col("n_places") > 1)
    )
    return (
        occurrences.join(first_occurrences, "digest")
        .filter(col("label") != col("partner"))
        .select("label", "partner", lit(0).alias("distance"))
        .distinct()
    )
