"""Licence detection by matching digests of normalised text.

Copies of a licence differ in case, punctuation, layout, list numbers, copyright lines and
spelling. After normalisation, equivalent texts have the same digest and can be matched with a hash
join. A match always covers an entire segment: a document, a paragraph or a line. A licence with a
changed word, or one that is only mentioned in a sentence, is not reported.

Only DataFrame functions are used, and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    substr,
    substring,
    trim,
    url_decode,
    when,
    xxhash64,
)

from hemicycle.llm.licence_catalogue import EQUIVALENT_SPELLINGS, iter_licence_variants
from hemicycle.llm.rows import keyed_texts
from hemicycle.llm.screen import BitmapFilter
from hemicycle.llm.storage import store
from hemicycle.operators.joins import LookupTable
from hemicycle.sources.workspace import create_local_df

SCOPES = ("document", "paragraph", "line")

# Require a symbol or a year, since a line in the licence body may also start with "copyright".
_COPYRIGHT_NOTICE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})[^\n]*"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_LINE_BOILERPLATE = (
    rf"\n[^\p{{L}}\p{{N}}\n]{{0,16}}?(?:{_COPYRIGHT_NOTICE}|{_LIST_NUMBER})"
)
_INLINE_LIST_NUMBER = r"[.:;] +\(?\d{1,2}[.)](?=\s)"
_ALL_RIGHTS_RESERVED = "all rights reserved "
_PREFIX_LENGTH = 12


def standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence variants, with ``licence`` and ``text`` columns."""
    return create_local_df(
        spark, iter_licence_variants(), "licence string, text string"
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read ``licence`` and ``text`` from a directory of full licence texts, such as the SPDX list.

    Each UTF-8 file holds one variant. The licence is the file name without ``.txt`` or ``.md``.
    """
    # Spark URI-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(file_name, r"\.(?:txt|md)$", "").alias("licence"),
        col("value").alias("text"),
    )


def find_licences(
    docs: DataFrame,
    catalogue: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match: the id, ``licence``, ``scope``, ``position`` and ``digest``.

    ``catalogue`` has ``licence`` and ``text`` columns. Entries with a null licence or no words are
    ignored, and a text listed under two licences matches both. Positions are zero-based. A segment
    that spans its entire enclosing segment is reported under each scope. Null and empty texts
    match nothing.
    """
    matches = _match_catalogue(keyed_texts(docs, id_col, text_col), catalogue)
    return matches.select(
        col("key.id").alias(id_col), "licence", "scope", "position", "digest"
    )


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, sorted ``licences`` and ``is_licence_text`` for each input row.

    ``is_licence_text`` is true if the whole text matches a catalogue entry. In that case only
    document-level matches are reported, not embedded copyright notices or quoted headers. Rows
    with null or duplicate ids are scanned normally, other columns are ignored, and empty input
    gives an empty result.
    """
    texts = keyed_texts(docs, id_col, text_col)
    full_text_licences = collect_set(when(col("scope") == "document", col("licence")))
    is_full_match = size(full_text_licences) > 0
    licences = when(is_full_match, full_text_licences).otherwise(collect_set("licence"))
    licences_by_doc = (
        _match_catalogue(texts, catalogue)
        .groupBy("key")
        .agg(
            sort_array(licences).alias("licences"),
            is_full_match.alias("is_licence_text"),
        )
    )
    return (
        texts.select("key")
        .join(licences_by_doc, "key", "left")
        .select(
            col("key.id").alias(id_col),
            coalesce("licences", array()).alias("licences"),
            coalesce("is_licence_text", lit(False)).alias("is_licence_text"),
        )
    )


def _match_catalogue(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    catalogue_hashes = store(
        catalogue.select(
            "licence", _join_lines(_normalise_lines("text")).alias("words")
        )
        .filter(col("licence").isNotNull() & (col("words") != ""))
        .select(
            "licence",
            _prefix_hash("words").alias("opening"),
            _digest("words").alias("digest"),
        )
        .distinct()
    )
    normalised, scope = col("plain"), col("scope")
    segment_array = (
        when(scope == "line", split(normalised, "\n"))
        .when(scope == "paragraph", split(normalised, r"\n ?\n[ \n]*"))
        .otherwise(array(normalised))
    )
    segments = (
        texts.select("key", _normalise_lines("text").alias("plain"))
        # Using explode evaluates its inputs and outputs once, instead of in every later filter.
        .withColumn("scope", explode(when(normalised != "", lit(list(SCOPES)))))
        .select("key", "scope", posexplode(segment_array).alias("position", "unit"))
        .withColumn("words", explode(array(_join_lines(col("unit")))))
        .withColumn("opening", explode(array(_prefix_hash("words"))))
    )
    # Spelling normalisation is expensive, so filter out most segments by prefix hash first.
    candidates = BitmapFilter(catalogue_hashes, col("opening")).keep(
        segments, col("opening")
    )
    digests = candidates.select(
        "key", "scope", "position", _digest("words").alias("digest")
    )
    return LookupTable(catalogue_hashes.drop("opening")).join(
        digests, ["digest"], spread_by="key"
    )


def _normalise_lines(text_col: str) -> Column:
    """Lowercase and strip punctuation, copyright notices and list numbers, keeping line breaks."""
    lines = concat(lit("\n"), lower(text_col))
    without_boilerplate = substr(regexp_replace(lines, _LINE_BOILERPLATE, "\n"), lit(2))
    without_list_numbers = regexp_replace(without_boilerplate, _INLINE_LIST_NUMBER, " ")
    ampersands_expanded = replace(without_list_numbers, lit("&"), lit(" and "))
    return regexp_replace(ampersands_expanded, r"[^\p{L}\p{N}\n]+", " ")


def _join_lines(text: Column) -> Column:
    joined = when(text.contains("\n"), regexp_replace(text, r" ?\n[ \n]*", " "))
    # "All rights reserved" is copyright boilerplate if text follows, but a licence notice if alone.
    return replace(trim(coalesce(joined, text)), lit(_ALL_RIGHTS_RESERVED), lit(""))


def _normalise_spelling(text: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _prefix_hash(text_col: str) -> Column:
    """Hash the prefix of the canonical form, normalising the spelling of only the leading words."""
    head = substring(
        text_col, 1, 2 * _PREFIX_LENGTH + max(map(len, EQUIVALENT_SPELLINGS))
    )
    return xxhash64(substring(_normalise_spelling(head), 1, _PREFIX_LENGTH))


def _digest(text_col: str) -> Column:
    """Return the SHA-256 digest of the canonical form."""
    return sha2(_normalise_spelling(col(text_col)), 256)
