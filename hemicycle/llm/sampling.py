"""Sample labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from hemicycle.operators.joins import LookupTable

# Each text counts as at least this many bytes, so that a byte budget also bounds the row count.
MIN_BYTES_PER_TEXT = 512

_RANDOM_BITS = 52
_TIERS_PER_DOUBLING = 16


def crc32_fold(id_col: str, n_folds: int) -> Column:
    """Return the CRC-32 of the id as a string, modulo ``n_folds``. A null id is treated as empty."""
    return crc32(coalesce(col(id_col).cast("string"), lit(""))) % n_folds


def bounded_sample(
    texts: DataFrame, labels: DataFrame, bytes_per_label: int
) -> DataFrame:
    """Sample whole texts uniformly per label, returning distinct ``label`` and ``text`` pairs.

    ``texts`` has ``key`` and ``text``. ``labels`` has ``key``, ``label`` and the text's
    ``n_bytes``; rows containing a null are dropped. Each label's texts are selected in hash order,
    in tiers of increasing size, while they fit within ``bytes_per_label``. The first tier, usually
    a single text, is always included. Only the sampled texts are shuffled.
    """
    sample_hash = shiftrightunsigned(xxhash64("key"), 64 - _RANDOM_BITS) + 1
    candidates = labels.dropna().withColumn(
        "tier", floor(log2(sample_hash) * _TIERS_PER_DOUBLING)
    )
    label_window = Window.partitionBy("label").orderBy("tier")
    tiers = LookupTable.stored(
        candidates.groupBy("label", "tier")
        .agg(F.sum(greatest("n_bytes", lit(MIN_BYTES_PER_TEXT))).alias("cost"))
        .withColumn("spent", F.sum("cost").over(label_window))
        .filter((col("spent") <= bytes_per_label) | (col("spent") == col("cost")))
        .select("label", "tier")
    )
    sampled_keys = (
        tiers.join(candidates, ["label", "tier"], spread_by="key")
        .select("key", "label")
        .distinct()
    )
    sample = LookupTable.stored(sampled_keys).join(texts, ["key"], spread_by=None)
    return sample.select("label", "text").distinct()
