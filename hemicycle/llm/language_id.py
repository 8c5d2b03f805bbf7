"""Telling languages apart by the nearest of several centroids each.

A text is a unit-length TF-IDF vector of its hashed character n-grams. The training texts of each
language are clustered, so that one language can have several scripts or registers, and a text
gets the language of the centroid with the largest cosine.

A text that is far from even that centroid is rejected: it is in another language, or in none.
Short texts lie further out than long ones, so the distance is set against what is usual for texts
of the same length in that language.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from hemicycle.llm.kernels.ngrams import (
    N_BUCKETS,
    Centroids,
    count_ngrams,
    fit_language,
)
from hemicycle.llm.rows import document_key, keyed_texts, unique_column_name
from hemicycle.llm.sampling import bounded_sample
from hemicycle.llm.storage import store_with_metrics

UNDETERMINED = "und"

SAMPLE_BYTES_PER_LANGUAGE = 4 * 2**20
CENTROIDS_PER_LANGUAGE = 4
# Each centroid takes 256 KB on every executor.
MAX_LANGUAGES = 256
DISTANCE_TOLERANCE = 4.0
# However long a text is, it is not rejected at this cosine or above.
AUTO_ACCEPT_COSINE = 0.7

_FITTED_SCHEMA = (
    "label string, centroids array<array<float>>, scale double, power double"
)
_NEAREST_SCHEMA = "language string, cosine double, remoteness double"


@dataclass(frozen=True)
class LanguageModel:
    """The centroids of the learned languages, in the order of their names."""

    centroids: Centroids

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_bytes_per_language: int = SAMPLE_BYTES_PER_LANGUAGE,
        centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "lang",
    ) -> Self:
        """Learn from at most ``sample_bytes_per_language`` of whole texts with each label.

        Each language is clustered by a task of its own. Rows without a label or without a letter
        teach nothing, and a repeated text counts once. More than ``max_languages`` is an error.
        """
        usable = docs.where(_has_letter(text_col))
        offers = usable.select(
            document_key(id_col, text_col).alias("key"),
            col(label_col).cast("string").alias("label"),
            octet_length(text_col).alias("n_bytes"),
        )
        drawn = bounded_sample(
            keyed_texts(usable, id_col, text_col), offers, sample_bytes_per_language
        )
        sample, measures = store_with_metrics(
            drawn.select("label", _normalise_text("text").alias("letters")),
            n_texts=count("*"),
        )
        if sample.select("label").distinct().count() > max_languages:
            raise ValueError(f"{label_col} has more than {max_languages} values")
        idf = _compute_idf(sample, measures["n_texts"])
        schema = to_arrow_schema(StructType.fromDDL(_FITTED_SCHEMA))

        def cluster(texts: pa.Table) -> pa.Table:
            fitted = fit_language(
                texts["letters"].to_pylist(), idf, centroids_per_language
            )
            return pa.Table.from_pylist(
                [{"label": texts["label"][0].as_py(), **fitted}], schema
            )

        fitted = (
            sample.groupBy("label")
            .applyInArrow(cluster, _FITTED_SCHEMA)
            .select(
                "label",
                "scale",
                "power",
                posexplode("centroids").alias("number", "vector"),
            )
            .toArrow()
            .sort_by([("label", "ascending"), ("number", "ascending")])
        )
        vectors = (
            np.array(list(fitted["vector"].to_numpy())).reshape(-1, N_BUCKETS).T.copy()
        )
        languages = list(
            zip(*(fitted[name].to_pylist() for name in ("label", "scale", "power")))
        )
        return cls(Centroids(idf, vectors, languages))

    def predict(
        self,
        docs: DataFrame,
        tolerance: float = DISTANCE_TOLERANCE,
        text_col: str = "text",
    ) -> DataFrame:
        """``docs`` with ``lang_pred``, its cosine as ``score``, and ``rejected``. No shuffle.

        A text is rejected if the squared tangent of its angle to the centroid is over
        ``tolerance`` times the usual one; ``lang_pred`` still names the nearest language. Of
        equally near languages the first by name wins. A null text, one without a letter, and any
        text when no language was learned, is ``und`` with score 0, and is rejected. Columns that
        have one of the three names are replaced, and all others are kept.
        """
        name = unique_column_name(docs, "nearest")
        nearest = col(name)
        outputs = {
            "lang_pred": coalesce(nearest["language"], lit(UNDETERMINED)),
            "score": coalesce(nearest["cosine"], lit(0.0)),
            "rejected": ~_is_accepted(nearest, tolerance),
        }
        return (
            docs.withColumn(name, self._nearest(docs, text_col))
            .withColumns(outputs)
            .drop(name)
        )

    def accepted(
        self,
        docs: DataFrame,
        tolerance: float = DISTANCE_TOLERANCE,
        text_col: str = "text",
    ) -> DataFrame:
        """The rows that :meth:`predict` does not reject, with their own columns only."""
        name = unique_column_name(docs, "nearest")
        placed = docs.withColumn(name, self._nearest(docs, text_col))
        return placed.where(_is_accepted(col(name), tolerance)).drop(name)

    def _nearest(self, docs: DataFrame, text_col: str) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(vars(self.centroids))
        kind = to_arrow_type(StructType.fromDDL(_NEAREST_SCHEMA))

        @arrow_udf(_NEAREST_SCHEMA)
        def nearest(texts: pa.Array) -> pa.Array:
            centroids = Centroids(**shared.value)
            found = (
                (
                    centroids.nearest(text.as_py())
                    if text.is_valid and centroids.languages
                    else None
                )
                for text in texts
            )
            return pa.array(found, kind)

        # Marked so, the function is not run a second time for a filter on its result.
        return nearest.asNondeterministic()(
            when(_has_letter(text_col), _normalise_text(text_col))
        )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _normalise_text(text_col: str) -> Column:
    """The lower-cased words of a text, each between single spaces."""
    padded = concat(lit(" "), lower(text_col), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")


def _is_accepted(nearest: Column, tolerance: float) -> Column:
    is_near = (nearest["remoteness"] <= tolerance) | (
        nearest["cosine"] >= AUTO_ACCEPT_COSINE
    )
    return coalesce(is_near, lit(False))


def _compute_idf(sample: DataFrame, n_texts: int) -> np.ndarray:
    @arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        found = [count_ngrams(text.as_py())[0].astype(np.int32) for text in texts]
        return pa.array(found, pa.list_(pa.int32()))

    counted = (
        sample.select(explode(buckets("letters")).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts = counted.toArrow()
    frequencies = np.zeros(N_BUCKETS, np.float32)
    frequencies[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    return 1 + np.log((n_texts + 1) / (frequencies + 1))
