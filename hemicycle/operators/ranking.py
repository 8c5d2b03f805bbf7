"""Top-k rows per group, without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from hemicycle.functions.numbers import hash_bucket

NUM_SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    k: int,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    spread_by: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based ``rank``.

    For a small ``k``, Spark already keeps only ``k`` rows per group and task before the shuffle.
    For a larger ``k``, pass a high-cardinality ``spread_by`` column: each group is then salted into
    buckets, and only the top ``k`` rows of each bucket enter the final ranking.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if spread_by is not None and k > int(pushdown_threshold):
        df = _filter_top_k(
            df, k, [*by, hash_bucket(spread_by, NUM_SALT_BUCKETS)], order_by
        ).drop("rank")
    return _filter_top_k(df, k, by, order_by)


def _filter_top_k(
    df: DataFrame, k: int, by: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
