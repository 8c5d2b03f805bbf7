"""Toxicity scoring with a factorization machine over hashed terms.

A linear model sums one weight per term, so it cannot flag an insult combined with the mention of
a group while allowing either on its own. A factorization machine also learns latent factors for
every term, and weights each pair of terms in a text by the dot product of their factors.

Terms are a text's distinct lowercased words and the stems of its longer words, so the model
generalises to word forms missing from the training data. Features are binary rather than term
frequencies, so a slur is not diluted by the length of the surrounding text.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    lit,
    octet_length,
    substring,
    transform,
    unwrap_udt,
    xxhash64,
)

from hemicycle.llm.kernels import factorization
from hemicycle.llm.kernels.factorization import FactorizationMachine, TrainingConfig
from hemicycle.llm.rows import keyed_texts, unique_column_name
from hemicycle.llm.sampling import bounded_sample
from hemicycle.llm.words import lower_case_matches

N_BUCKETS = 2**20
SAMPLE_BYTES_PER_LABEL = 32 * 2**20
STEM_LENGTH = 5

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Its size depends on the number of buckets and factors, not on the data."""

    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_bytes_per_label: int = SAMPLE_BYTES_PER_LABEL,
        n_buckets: int = N_BUCKETS,
        training: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Train on the texts in ``docs`` and their ``labels`` (an id column and ``toxic``).

        Samples at most ``sample_bytes_per_label`` of text per class and collects its hashed terms
        to the driver. Rows with a null id, a null text or a label other than 0 or 1 are ignored.
        With only one class, every text scores on that class's side of 0.5; with no labels, every
        text is classified as non-toxic.
        """
        texts = keyed_texts(docs, id_col, text_col)
        targets = labels.select(
            col(id_col).alias("id"), col("toxic").cast("int").alias("label")
        )
        candidates = (
            texts.select("key", "key.id", octet_length("text").alias("n_bytes"))
            .join(targets.filter(col("label").isin(0, 1)).distinct(), "id")
            .drop("id")
        )
        sampled_texts = bounded_sample(texts, candidates, sample_bytes_per_label)
        sample = (
            _with_hashed_terms(sampled_texts, "text", "terms", n_buckets)
            .select(xxhash64("label", "text").alias("order"), "label", "terms")
            .toArrow()
            .sort_by("order")
        )
        documents = list(sample["terms"].to_numpy())
        sample_labels = sample["label"].to_numpy()
        return cls(factorization.fit(documents, sample_labels, n_buckets, training))

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add ``output_col``, a toxicity score from 0 to 1 for each full text, without a shuffle.

        A null or empty text has no terms and is scored on the bias alone. An existing
        ``output_col`` is overwritten, and all other columns are preserved.
        """
        model_params = docs.sparkSession.sparkContext.broadcast(vars(self.machine))

        @arrow_udf("double")
        def predict_probability(terms: pa.Array) -> pa.Array:
            documents = terms.to_numpy(zero_copy_only=False)
            return pa.array(
                FactorizationMachine(**model_params.value).probabilities(documents)
            )

        terms_col = unique_column_name(docs, f"{output_col}_terms")
        hashed = _with_hashed_terms(
            docs, text_col, terms_col, self.machine.table.shape[1]
        )
        return hashed.withColumn(output_col, predict_probability(terms_col)).drop(
            terms_col
        )


def _with_hashed_terms(
    docs: DataFrame, text_col: str, output_col: str, n_buckets: int
) -> DataFrame:
    """Add the distinct hash buckets of each text's words and stems."""
    words = unique_column_name(docs, "words")
    vector = unique_column_name(docs, "vector")
    stems = transform(
        F.filter(words, lambda word: length(word) > STEM_LENGTH),
        lambda word: concat(substring(word, 1, STEM_LENGTH), lit("-")),
    )
    tokenised = docs.withColumn(words, lower_case_matches(text_col, _WORD))
    hashing_tf = HashingTF(
        inputCol=words, outputCol=vector, numFeatures=n_buckets, binary=True
    )
    hashed = hashing_tf.transform(tokenised.withColumn(words, concat(words, stems)))
    return hashed.withColumn(output_col, unwrap_udt(vector)["indices"]).drop(
        words, vector
    )
