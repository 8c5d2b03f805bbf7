"""Term statistics, vocabularies and TF-IDF vectors.

Throughout, ``cf`` is a term's collection frequency (total occurrences), ``df`` is its document
frequency, and ``idf`` is ``ln((N + 1) / (df + 1))`` for N documents. A vocabulary is sorted by
descending ``cf`` and then by code point, so it does not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    col,
    concat,
    desc,
    lit,
    log,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from hemicycle.functions.numbers import SCORE_DECIMALS, compare_to_share, total
from hemicycle.functions.tokens import (
    DOCUMENT_MARKER,
    is_document_marker,
    prepend_document_marker,
)
from hemicycle.linalg.batches import spool_batches
from hemicycle.linalg.counts import count_cells, count_terms, lookup_term_indices
from hemicycle.linalg.nearest import group_values_by_row
from hemicycle.operators.joins import LookupTable, row_bytes
from hemicycle.operators.ranking import top_k
from hemicycle.settings import VocabularyRule
from hemicycle.sources.workspace import cached, checkpoint, checkpoint_with_metrics

MAX_TERMS_IN_ONE_TASK = 1_000_000

_ARROW_SAFE_KEY_TYPES = {
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
}


def term_statistics(
    documents: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``cf`` and ``df`` per group and ``term`` of the ``tokens`` column, in one shuffle.

    The document marker row holds the group's document count. Each document is counted ``weight``
    times, so a weight of -1 retracts it when the result is added to existing statistics.
    """
    # Each document emits its distinct terms (counted in df), then all its tokens (counted in cf).
    term_arrays = documents.select(
        *by,
        (col(weight) if weight else lit(1)).alias("weight"),
        prepend_document_marker(array_distinct("tokens")).alias("distinct"),
        "tokens",
    ).withColumn("n_distinct", size("distinct"))
    exploded = term_arrays.select(
        *by,
        "weight",
        "n_distinct",
        posexplode(concat("distinct", "tokens")).alias("place", "term"),
    )
    is_token = exploded.place >= exploded.n_distinct
    return exploded.groupBy(*by, "term").agg(
        F.sum(when(is_token, exploded.weight).otherwise(0)).alias("cf"),
        F.sum(when(is_token, 0).otherwise(exploded.weight)).alias("df"),
    )


def bulk_term_statistics(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`term_statistics`, optimised for a few large groups.

    Each Arrow batch of documents is pre-aggregated, so Spark sums one row per term and batch
    instead of two rows per token.
    """
    if not are_arrow_safe_keys(documents, by):
        return term_statistics(documents, by)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return spool_batches(count_terms(batch, by) for batch in batches)

    unit_weight = lit(1).cast("bigint").alias("_weight")
    term_arrays = documents.select(
        *by, prepend_document_marker("tokens").alias("_tokens"), unit_weight
    )
    schema = StructType([term_arrays.schema[name] for name in by]).add("term", "string")
    cf = when(is_document_marker(), 0).otherwise(col("cf"))
    return (
        term_arrays.mapInArrow(
            aggregate_batches, schema.add("cf", "long").add("df", "long")
        )
        .groupBy(*by, "term")
        .agg(F.sum(cf).alias("cf"), F.sum("df").alias("df"))
    )


def are_arrow_safe_keys(frame: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the key columns have the same equality semantics in Arrow and Spark."""
    types = dict(frame.dtypes)
    return all(types.get(key) in _ARROW_SAFE_KEY_TYPES for key in keys)


def with_idf(statistics: DataFrame) -> DataFrame:
    """Add ``n_documents`` and ``idf`` to the terms of one corpus's materialised ``statistics``."""
    n_documents = statistics.filter(is_document_marker()).select("df").scalar()
    return _add_idf(
        statistics.filter(~is_document_marker()).withColumn("n_documents", n_documents)
    )


def _add_idf(terms: DataFrame) -> DataFrame:
    return terms.withColumn("idf", log((col("n_documents") + 1) / (col("df") + 1)))


def is_eligible(max_df: float | None) -> Column:
    """Return a predicate for :func:`with_idf` rows with a positive ``df`` within ``max_df``."""
    df = col("df")
    if max_df is None:
        return df > 0
    if max_df >= 1:
        return df.between(1, max_df)
    return (df > 0) & (compare_to_share(df, max_df, col("n_documents")) <= 0)


def select_vocabulary(statistics: DataFrame, rule: VocabularyRule) -> DataFrame:
    """Select one corpus's vocabulary from :func:`with_idf` rows, with a zero-based ``term_id``."""
    # The selected terms are bounded in number and share n_documents, so use it as the group key.
    return _assign_term_ids(
        _select_most_frequent_terms(with_idf(statistics), rule), rule, ["n_documents"]
    )


def fit_vocabularies(
    statistics: DataFrame, rule: VocabularyRule, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`select_vocabulary` per ``by`` group, and the checkpointed ``statistics``."""
    checkpointed, metrics = checkpoint_with_metrics(
        statistics,
        n_terms=F.count("*"),
        group_bytes=total(when(is_document_marker(), row_bytes(statistics))),
    )
    if not by:
        return select_vocabulary(checkpointed, rule), checkpointed
    group_sizes = checkpointed.filter(is_document_marker()).select(
        *by, col("df").alias("n_documents")
    )
    terms = LookupTable(group_sizes, metrics["group_bytes"]).join(
        checkpointed.filter(~is_document_marker()), by, spread_by="term"
    )
    eligible = _add_idf(terms).filter(is_eligible(rule.max_df))
    spread_by = "term" if metrics["n_terms"] > MAX_TERMS_IN_ONE_TASK else None
    return _assign_term_ids(eligible, rule, by, spread_by), checkpointed


def _assign_term_ids(
    terms: DataFrame,
    rule: VocabularyRule,
    by: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    top_terms = top_k(terms, rule.size, by, _frequency_order(), spread_by)
    return top_terms.withColumn("term_id", col("rank") - 1).drop("rank")


def _select_most_frequent_terms(terms: DataFrame, rule: VocabularyRule) -> DataFrame:
    return (
        terms.filter(is_eligible(rule.max_df))
        .orderBy(_frequency_order())
        .limit(rule.size)
    )


def _frequency_order() -> list[Column]:
    return [desc("cf"), asc("term")]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The vocabulary of one corpus. Its rule limits its size, so it is safe to broadcast."""

    terms: list[str]
    df: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, rule: VocabularyRule) -> Vocabulary:
        """Fit on materialised or cached ``documents``, retaining only the selected terms."""
        terms = bulk_term_statistics(documents).filter(~is_document_marker())
        terms_with_idf = _add_idf(
            terms.withColumn("n_documents", lit(documents.count()).cast("bigint"))
        )
        return cls.from_table(
            _select_most_frequent_terms(terms_with_idf, rule).toArrow()
        )

    @classmethod
    def select(cls, statistics: DataFrame, rule: VocabularyRule) -> Vocabulary:
        """Build a vocabulary by applying ``rule`` to materialised :func:`term_statistics`."""
        return cls.from_table(
            _select_most_frequent_terms(with_idf(statistics), rule).toArrow()
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> Vocabulary:
        """Build from (term, df, idf) rows, in ``term_id`` order if present, else in row order."""
        if "term_id" in table.column_names:
            table = table.sort_by("term_id")
        return cls(
            table["term"].to_pylist(), table["df"].to_numpy(), table["idf"].to_numpy()
        )

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "term_id": pa.array(range(len(self)), pa.int32()),
                "term": pa.array(self.terms, pa.string()),
                "df": pa.array(self.df, pa.int64()),
                "idf": pa.array(self.idf, pa.float64()),
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of (term_id, term, df, idf)."""
        return spark.createDataFrame(self.to_table())

    def __len__(self) -> int:
        return len(self.terms)

    @property
    def width(self) -> int:
        """The vector size: at least 1, as MLlib requires a feature even if there are no terms."""
        return max(len(self), 1)

    def heaviest(self, weights: np.ndarray, n: int) -> list[str]:
        """Return the top ``n`` terms by weight, given one weight per term."""
        order = np.argsort(-weights[: len(self)].round(SCORE_DECIMALS), kind="stable")
        return [self.terms[term_id] for term_id in order[:n]]

    def look_up(self, rows: DataFrame, key: str) -> DataFrame:
        """Broadcast join (term_id, term, idf) to ``rows`` on ``key``: ``term_id`` or ``term``."""
        return rows.join(broadcast(self.to_frame(rows.sparkSession).drop("df")), key)

    def count(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the sparse vector ``counts``. Unknown terms are ignored."""
        model = _counting_model(documents.sparkSession, self.terms or [DOCUMENT_MARKER])
        model.setInputCol("tokens").setOutputCol("counts")
        return model.transform(documents).drop("tokens")

    def count_in_bulk(self, documents: DataFrame) -> DataFrame:
        """Compute :meth:`count` in Arrow batches, for vectors that will be fully materialised.

        This is faster per token, but blocks predicate pushdown and column pruning.
        """
        terms = pa.array(self.terms, pa.string())
        width = self.width

        def vectorise_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices, term_ids, counts = count_cells(
                    *lookup_term_indices(batch["tokens"], terms), width
                )
                vector_fields = {
                    "type": np.zeros(len(batch), np.int8),
                    "size": np.full(len(batch), width, np.int32),
                    "indices": group_values_by_row(
                        row_indices, len(batch), term_ids.astype(np.int32)
                    ),
                    "values": group_values_by_row(
                        row_indices, len(batch), counts.astype(float)
                    ),
                }
                vectors = pa.record_batch(vector_fields).to_struct_array()
                yield batch.append_column("counts", vectors).drop_columns("tokens")

        fields = [*documents.drop("tokens").schema, StructField("counts", VectorUDT())]
        # MLlib reads the vector size from the column metadata.
        metadata = {"ml_attr": {"num_attrs": width}}
        count_vectors = documents.mapInArrow(
            lambda batches: spool_batches(vectorise_batches(batches)),
            StructType(fields),
        )
        return count_vectors.withMetadata("counts", metadata)

    def weigh(self, count_vectors: DataFrame) -> DataFrame:
        """Add the TF-IDF vector ``features``: ``counts`` times ``idf``, without normalisation."""
        idf = Vectors.dense(self.idf if self.terms else [0.0])
        scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="features"
        )
        return scaler.transform(count_vectors)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the vectors ``counts`` and ``features``, without a shuffle."""
        return self.weigh(self.count(documents))


def vectorise(
    documents: DataFrame, rule: VocabularyRule, keep: Sequence[str]
) -> tuple[DataFrame, Vocabulary]:
    """Fit a vocabulary and return the ``keep`` columns with ``counts`` and ``features``.

    The text is read and tokenised once. Only the compact count vectors are checkpointed to the
    shared directory. Documents with no vocabulary terms are kept as zero vectors.
    """
    with cached(documents.select(*keep, "tokens")) as tokenised:
        vocabulary = Vocabulary.fit(tokenised, rule)
        count_vectors = checkpoint(vocabulary.count_in_bulk(tokenised))
    return vocabulary.weigh(count_vectors), vocabulary


def _counting_model(spark: SparkSession, terms: Sequence[str]) -> CountVectorizerModel:
    """Like ``CountVectorizerModel.from_vocabulary``, but avoids making one JVM call per term."""
    jvm, delimiter = spark._jvm, f"<{uuid4()}>"
    java_terms = jvm.java.util.regex.Pattern.compile(delimiter).split(
        delimiter.join(terms), -1
    )
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
