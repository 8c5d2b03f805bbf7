"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each *window* of consecutive words in a benchmark item is represented as a set of word shingles
tagged with their offsets. It matches any document span of equal length that has enough of them.

1. Scan the corpus once to find and count the shingles it shares with the benchmark.
2. Order each window's shingles by frequency. A match can only miss a known number of them, so it
   must contain one of the rarest few, the window's prefix. Only prefixes are joined.
3. Derive the window's start from each prefix match, then apply length and position filters.
4. Verify the remaining candidates against all of the window's shingles, compared as text.

Only DataFrame functions are used. A passage that appears in many documents costs one row per
occurrence, and the benchmark is broadcast only if its measured size is small enough.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    split,
    when,
    xxhash64,
)

from hemicycle.llm.rows import join_by_key, keyed_texts
from hemicycle.llm.screen import BitmapFilter
from hemicycle.llm.storage import store, store_with_metrics
from hemicycle.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    ascii_folded_words,
    shingle_starts,
    shingle_words,
)
from hemicycle.operators.joins import LookupTable


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark window against a document.

    Text is split into words on ASCII punctuation, space and control characters, with A-Z
    lower-cased. An item shorter than ``window_words`` words forms a single window. ``containment``
    is the fraction of a window's shingles that must match at their offsets: 1 requires an exact
    word-for-word match, while lower values allow some word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError("shingle_words must be between 1 and window_words")
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")

    def may_lack(self, n_shingles: Column) -> Column:
        """Return the maximum number of a window's shingles that may be missing from a match."""
        miss_ratio = 1 - Fraction(self.containment).limit_denominator(10_000)
        return floor(n_shingles * miss_ratio.numerator / miss_ratio.denominator)


class BenchmarkOverlap:
    """Occurrences of ``items`` (``item_id``, ``text``) in ``docs``, computed on construction.

    Null and empty texts have no words and never match. Items with the same id are treated as one,
    and an item with a null id can match but is not listed. If either input is empty, there are no
    matches. See :mod:`hemicycle.llm.rows` for the handling of null and duplicate document ids.
    """

    def __init__(
        self,
        docs: DataFrame,
        items: DataFrame,
        rule: OverlapRule = OverlapRule(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        self._item_windows = LookupTable.stored(_item_windows(items, rule))
        item_shingles, metrics = store_with_metrics(
            _window_shingles(self._item_windows.table, rule), sizes=collect_set("size")
        )
        texts = keyed_texts(docs, id_col, text_col)
        sizes = sorted(metrics["sizes"]) or [rule.shingle_words]
        self._shingles = store(_prefilter_shingles(texts, item_shingles, sizes))
        candidates = _find_candidates(
            self._shingles, _build_prefix_index(item_shingles, self._shingles, rule)
        )
        self._occurrences = store(_verify_candidates(candidates, self._shingles, rule))

    def spans(self) -> DataFrame:
        """Return one row per document id, ``item_id`` and matched passage.

        A passage merges the item's windows that overlap or are adjacent in the document. ``start``
        (inclusive) and ``end`` (exclusive) are word offsets.
        """
        group_cols = ("key", "item_id")
        is_new_passage = coalesce(
            col("start") > _max_previous_end(*group_cols), lit(True)
        )
        return (
            self._with_items(self._occurrences)
            .withColumn("opens", is_new_passage)
            .withColumn(
                "passage", count_if("opens").over(_window_by_start(*group_cols))
            )
            .groupBy(*group_cols, "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select(col("key.id").alias(self._id_col), "item_id", "start", "end")
        )

    def summary(self) -> DataFrame:
        """Return the id, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each input row.

        ``n_hit`` is the number of words covered by at least one occurrence.
        """
        uncovered_start = greatest("start", _max_previous_end("key"))
        hit_counts = (
            self._occurrences.withColumn(
                "n_new", greatest(col("end") - uncovered_start, lit(0))
            )
            .groupBy("key")
            .agg(F.sum("n_new").alias("n_hit"))
        )
        matched_items = (
            self._with_items(self._occurrences.select("key", "window").distinct())
            .groupBy("key")
            .agg(collect_set("item_id").alias("item_ids"))
        )
        return (
            self._shingles.filter("is_first")
            .join(hit_counts.join(matched_items, "key"), "key", "left")
            .select(
                col("key.id").alias(self._id_col),
                col("n_words").cast("bigint"),
                coalesce("n_hit", lit(0)).alias("n_hit"),
                sort_array(coalesce("item_ids", array())).alias("item_ids"),
            )
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that match no benchmark window, preserving all columns."""
        matched_keys = self._occurrences.select("key").distinct()
        clean_docs, key_col = join_by_key(
            self._docs, matched_keys, self._id_col, self._text_col, "left_anti"
        )
        return clean_docs.drop(key_col)

    def _with_items(self, occurrences: DataFrame) -> DataFrame:
        return self._item_windows.join(occurrences, ["window"], spread_by="key")


def _window_by_start(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("start")


def _max_previous_end(*partition_cols: str) -> Column:
    """Return the maximum ``end`` over the preceding occurrences in the window partition."""
    return F.max("end").over(
        _window_by_start(*partition_cols).rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_words(text_col: str) -> Column:
    return ascii_folded_words(text_col, ASCII_NON_ALPHANUMERIC)


def _phrase(words_col: str, start: Column, length: int | Column) -> Column:
    return array_join(F.slice(words_col, start + 1, length), " ")


def _item_windows(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with window words joined by spaces."""
    return (
        items.select("item_id", _split_words("text").alias("words"))
        .withColumn("start", explode(shingle_starts("words", rule.window_words)))
        .select(
            "item_id", _phrase("words", col("start"), rule.window_words).alias("window")
        )
        .filter(col("window") != "")
        .distinct()
    )


def _explode_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each ``window`` into one row per ``shingle``, with its ``offset`` in the window."""
    offsets = shingle_starts("words", rule.shingle_words)
    return (
        windows.withColumn("words", split("window", " "))
        .withColumns({"length": F.size("words"), "n_shingles": F.size(offsets)})
        .withColumn("offset", explode(offsets))
        .withColumn("shingle", _phrase("words", col("offset"), rule.shingle_words))
    )


def _window_shingles(item_windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the shingles of each distinct window, with their ``size`` in words and ``hash``."""
    words = shingle_words("words", col("offset"), rule.shingle_words)
    return (
        _explode_shingles(item_windows.select("window").distinct(), rule)
        .withColumn("size", least("length", lit(rule.shingle_words)))
        .withColumn("hash", xxhash64(*words))
        .drop("words")
    )


def _prefilter_shingles(
    texts: DataFrame, item_shingles: DataFrame, sizes: list[int]
) -> DataFrame:
    """Generate corpus shingles of the given ``sizes``, dropping most that are not in the benchmark.

    The first shingle of each input row is always kept, flagged ``is_first``, to carry ``n_words``.
    """
    position, size = col("position"), col("size")
    doc_shingles = (
        texts.select("key", _split_words("text").alias("words"))
        .withColumn("size", explode(lit(sizes)) if len(sizes) > 1 else lit(sizes[0]))
        .withColumn("position", explode(shingle_starts("words", sizes[0])))
        .withColumn("is_first", (position == 0) & (size == sizes[0]))
    )
    # xxhash64 skips nulls, so hash the words directly and only build the text after filtering.
    words = shingle_words("words", position, sizes[-1])
    hashed = doc_shingles.withColumn(
        "hash", xxhash64(*(when(size > i, word) for i, word in enumerate(words)))
    )
    return (
        BitmapFilter(item_shingles, col("hash"))
        .keep(hashed, col("hash"), also=col("is_first"))
        .select(
            "key",
            "position",
            _phrase("words", position, size).alias("shingle"),
            F.size("words").alias("n_words"),
            "is_first",
        )
    )


def _build_prefix_index(
    item_shingles: DataFrame, doc_shingles: DataFrame, rule: OverlapRule
) -> LookupTable:
    """Index each window's rarest shingles, taking one more than a match is allowed to miss."""
    frequencies = doc_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return LookupTable.stored(
        item_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= rule.may_lack(col("n_shingles")) + 1)
        .filter(col("frequency").isNotNull())
        .select("shingle", "window", "offset", "length")
    )


def _find_candidates(doc_shingles: DataFrame, prefix_index: LookupTable) -> DataFrame:
    """Return ``key``, ``window`` and ``start`` of prefix matches whose window fits the document."""
    start = col("position") - col("offset")
    length = col("length")
    n_words = col("n_words")
    return (
        prefix_index.join(doc_shingles, ["shingle"], spread_by="key")
        .filter((n_words >= length) & start.between(0, n_words - length))
        .select("key", "window", start.alias("start"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, doc_shingles: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Keep the candidates whose document span meets the containment threshold."""
    expected_shingles = _explode_shingles(candidates, rule).withColumns(
        {"position": col("start") + col("offset"), "end": col("start") + col("length")}
    )
    n_shingles = col("n_shingles")
    return (
        expected_shingles.join(
            doc_shingles, ["key", "position", "shingle"], "left_semi"
        )
        .groupBy("key", "window", "start", "end", "n_shingles")
        .count()
        .filter(col("count") >= n_shingles - rule.may_lack(n_shingles))
        .select("key", "window", "start", "end")
    )
