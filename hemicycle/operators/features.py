"""Feature transforms beyond plain TF-IDF: exploding to rows, hashing, assembly and scaling."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    try_divide,
    when,
)

from hemicycle.functions.vectors import vector_entries, vector_indices
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vocabulary import Vocabulary
from hemicycle.settings import HASH_BUCKETS
from hemicycle.sources.workspace import checkpoint


def tfidf_rows(vectors: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Return (key, term, term_id, tf, tfidf) for each vocabulary term present in each document."""
    term_counts = vectors.select(key, inline(vector_entries("counts", "term_id", "tf")))
    return vocabulary.look_up(term_counts, "term_id").select(
        key,
        "term",
        "term_id",
        col("tf").cast("bigint"),
        (col("tf") * col("idf")).alias("tfidf"),
    )


def hash_counts(documents: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``counts``, a vector of each document's token counts by MurmurHash3 bucket."""
    hashing_tf = HashingTF(numFeatures=n_buckets, inputCol="tokens", outputCol="counts")
    return hashing_tf.transform(documents)


def term_buckets(documents: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Return each term's hash ``bucket`` and collision statistics.

    These are the number of terms in the bucket and the term's share of the bucket's occurrences.
    """
    terms = (
        documents.select(explode("tokens").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("cf"))
        .withColumn("tokens", array("term"))
    )
    hashed_terms = checkpoint(
        hash_counts(terms, n_buckets).select(
            "term", vector_indices("counts")[0].alias("bucket"), "cf"
        )
    )
    bucket_stats = hashed_terms.groupBy("bucket").agg(
        count("*").alias("n_bucket_terms"), F.sum("cf").alias("bucket_cf")
    )
    return (
        lookup_join(hashed_terms, bucket_stats, ["bucket"], spread_by="term")
        .withColumn("bucket_share", col("cf") / col("bucket_cf"))
        .drop("bucket_cf")
    )


def assemble(df: DataFrame, input_cols: Sequence[str], output_col: str) -> DataFrame:
    """Concatenate numeric and vector ``input_cols`` into the vector column ``output_col``."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col).transform(
        df
    )


def l2_normalise(vectors: DataFrame) -> DataFrame:
    """Scale each ``features`` vector to unit L2 norm. Zero vectors are unchanged."""
    scaled_df = Normalizer(p=2.0, inputCol="features", outputCol="_unit").transform(
        vectors
    )
    return scaled_df.drop("features").withColumnRenamed("_unit", "features")


def feature_ranges(vectors: DataFrame) -> DataFrame:
    """Return each observed feature's ``least`` and ``greatest`` value, including implicit zeros."""
    n_vectors = vectors.agg(count("*")).scalar()
    feature_stats = (
        vectors.select(inline(vector_entries("features", "term_id", "value")))
        .groupBy("term_id")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("n"),
        )
    )
    implicit_zero = when(feature_stats.n < n_vectors, 0.0)
    return feature_stats.select(
        "term_id",
        least(feature_stats.low, implicit_zero).alias("least"),
        greatest(feature_stats.high, implicit_zero).alias("greatest"),
    )


def minmax_rows(
    vectors: DataFrame,
    vocabulary: Vocabulary,
    key: str,
    low: float = -1.0,
    high: float = 1.0,
) -> DataFrame:
    """Return :func:`tfidf_rows` with each term's weights min-max ``scaled`` to ``low``..``high``.

    Absent terms are omitted and implicitly equal ``low``. A constant feature maps to the midpoint.
    """
    tfidf_df = tfidf_rows(vectors, vocabulary, key)
    # Safe to broadcast: there is at most one range per vocabulary term.
    joined_df = tfidf_df.join(broadcast(feature_ranges(vectors)), "term_id")
    fraction = try_divide(
        joined_df.tfidf - joined_df.least, joined_df.greatest - joined_df.least
    )
    scaled = coalesce(fraction, lit(0.5)) * (high - low) + low
    return joined_df.select(key, "term", "tfidf", scaled.alias("scaled"))


def minmax_scale(vectors: DataFrame, n_features: int, span: float = 2.0) -> DataFrame:
    """Scale each feature so that its range has length ``span``.

    Full min-max scaling to -1..1 would also add the same offset to every vector, which leaves
    distances unchanged but makes the vectors dense. Omitting the offset preserves sparsity.
    """
    scale_factors = np.zeros(n_features)
    for term_id, min_value, max_value in feature_ranges(vectors).collect():
        scale_factors[term_id] = (
            span / (max_value - min_value) if max_value > min_value else 0.0
        )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scale_factors),
        inputCol="features",
        outputCol="_stretched",
    )
    scaled_df = scaler.transform(vectors)
    return scaled_df.drop("features").withColumnRenamed("_stretched", "features")
