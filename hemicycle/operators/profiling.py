"""Data profiling for an archive: missing values, shard sizes and term statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from hemicycle.functions.numbers import compare_to_share, total
from hemicycle.functions.tokens import SEPARATOR
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.workspace import checkpoint

# Placeholders that exports write for missing values, matched as case-sensitive substrings.
NULL_MARKERS = ("NULL", "null")

# 2**13 HyperLogLog registers give distinct counts a standard error of about 1%.
_SKETCH_BITS = 13


def count_missing(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_null_like`` (nulls plus null markers) per column."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(_quoted_column(field).isNull()).alias("n_null"),
            count_if(is_null_like(field)).alias("n_null_like"),
        )
        for field in df.schema
    ]
    return df.agg(array(*column_stats).alias("reports")).select(inline("reports"))


def is_null_like(field: StructField) -> Column:
    """Check whether the field is null or is a string containing one of the :data:`NULL_MARKERS`."""
    is_missing = _quoted_column(field).isNull()
    if isinstance(field.dataType, StringType):
        for marker in NULL_MARKERS:
            is_missing |= _quoted_column(field).contains(marker)
    return is_missing


def count_shards(speeches: DataFrame) -> DataFrame:
    """Count the rows, distinct member names, null texts and non-empty tokens in each shard."""
    tokens = split(concat_ws(SEPARATOR, "cleaned_speech"), SEPARATOR)
    return speeches.groupBy("shard").agg(
        count("*").alias("n_speeches"),
        count_distinct("member_name").alias("n_members"),
        count_if(col("cleaned_speech").isNull()).alias("n_null_texts"),
        total(size(array_remove(tokens, ""))).alias("n_tokens"),
    )


def estimate_distinct_terms(documents: DataFrame) -> DataFrame:
    """Return ``approx_terms`` and exact document and token counts by party, by member and overall.

    One HyperLogLog sketch is built per speaker. All three levels merge those fixed-size sketches,
    so terms are never shuffled.
    """
    terms = documents.select(
        "political_party",
        "member_name",
        # Spark uses sort-based aggregation for many sketches; a leading numeric key speeds that up.
        xxhash64("political_party", "member_name").alias("sort_key"),
        size("tokens").alias("length"),
        array_distinct(transform("tokens", lambda token: xxhash64(token))).alias(
            "hashes"
        ),
    ).select("*", posexplode("hashes").alias("place", "hash"))
    speaker_stats = terms.groupBy("sort_key", "political_party", "member_name").agg(
        count_if(terms.place == 0).alias("n_documents"),
        F.sum(when(terms.place == 0, terms.length)).alias("n_tokens"),
        hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
    )
    levels = create_map(
        lit("party"),
        "political_party",
        lit("member"),
        "member_name",
        lit("all"),
        lit(None),
    )
    return (
        speaker_stats.select("*", explode(levels).alias("level", "name"))
        .groupBy("level", "name")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"),
        )
    )


def frequent_terms(
    documents: DataFrame, by: Sequence[str], min_share: float
) -> DataFrame:
    """Return terms with at least ``min_share`` of their group's tokens: (by, term, cf, n_tokens)."""
    counts = checkpoint(
        documents.select(*by, explode("tokens").alias("term"))
        .groupBy(*by, "term")
        .agg(count("*").alias("cf"))
    )
    totals = checkpoint(counts.groupBy(*by).agg(F.sum("cf").alias("n_tokens")))
    shares = lookup_join(counts, totals, by, spread_by="term")
    return shares.filter(compare_to_share(shares.cf, min_share, shares.n_tokens) >= 0)


def length_quantiles(
    tokenised: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_speeches`` and the nearest-rank ``length`` for each group and ``percentile``.

    Percentiles come from a histogram with one row per distinct length, regardless of group size.
    """
    histogram = tokenised.groupBy(*by, size("tokens").alias("length")).count()
    window = Window.partitionBy(*by)
    cumulative = histogram.withColumns(
        {
            "n_no_longer": F.sum("count").over(window.orderBy("length")),
            "n_speeches": F.sum("count").over(window),
        }
    )
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(
            cumulative.n_no_longer * 100 >= cumulative.n_speeches * col("percentile")
        )
        .groupBy(*by, "percentile", "n_speeches")
        .agg(F.min("length").alias("length"))
    )


def _quoted_column(field: StructField) -> Column:
    escaped = field.name.replace("`", "``")
    return col(f"`{escaped}`")
