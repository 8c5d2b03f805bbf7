"""Classification metrics for rows with ``political_party`` and ``predicted_party``.

A null prediction, from a model with no training data, counts towards the actual party's support
but not towards any party's predictions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, stack, try_divide, when

from hemicycle.functions.numbers import divide_or_zero, total
from hemicycle.functions.parties import party_names

_COUNT_COLUMNS = ("n_actual", "n_predicted", "n_correct")


def confusion_matrix(predictions: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Return ``n_documents`` per (actual, predicted) pair and its ``share`` of the actual party."""
    all_pairs = _party_rows(predictions.sparkSession, parties).select(
        "political_party", explode(party_names(parties)).alias("predicted_party")
    )
    pair_counts = (
        predictions.select("political_party", "predicted_party", lit(1).alias("n"))
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("political_party", "predicted_party")
        .agg(total("n").alias("n_documents"))
    )
    n_actual = F.sum("n_documents").over(Window.partitionBy("political_party"))
    shares = pair_counts.withColumn("share", try_divide("n_documents", n_actual))
    return shares.dropna(subset="predicted_party")


def party_counts(
    predictions: DataFrame, by: Sequence[str] = (), parties: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_actual``, ``n_predicted`` and ``n_correct`` per ``by`` group and party.

    When ``by`` is empty, ``parties`` can list parties to include even if they never occur.
    """
    actual = col("political_party")
    predicted = col("predicted_party")
    correct = actual.eqNullSafe(predicted).cast("int")
    one, zero = lit(1), lit(0)
    increments = stack(lit(2), actual, one, zero, correct, predicted, zero, one, zero)
    rows = predictions.select(*by, increments.alias("political_party", *_COUNT_COLUMNS))
    if parties:
        required_parties = _party_rows(predictions.sparkSession, parties)
        rows = rows.unionByName(required_parties, allowMissingColumns=True)
    return (
        rows.dropna(subset="political_party")
        .groupBy(*by, "political_party")
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
    )


def with_party_scores(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to :func:`party_counts`; 0 where undefined."""
    return counts.withColumns(
        {
            "precision": divide_or_zero(counts.n_correct, counts.n_predicted),
            "recall": divide_or_zero(counts.n_correct, counts.n_actual),
            "f1": _f1(),
        }
    )


def overall_scores(sum_fn: Callable[[Column], Column] = F.sum) -> list[Column]:
    """Return ``accuracy`` and ``weighted_f1`` expressions for one model's :func:`party_counts`.

    They are aggregates, or window expressions if ``sum_fn`` sums over a window. Both are null if
    the model made no predictions.
    """
    n_actual = col("n_actual")
    n_scored = when(sum_fn(col("n_predicted")) > 0, sum_fn(n_actual))
    return [
        (sum_fn(col("n_correct")) / n_scored).alias("accuracy"),
        (sum_fn(n_actual * _f1()) / n_scored).alias("weighted_f1"),
    ]


def _f1() -> Column:
    return divide_or_zero(2 * col("n_correct"), col("n_actual") + col("n_predicted"))


def _party_rows(spark: SparkSession, parties: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        explode(party_names(parties)).alias("political_party")
    )
