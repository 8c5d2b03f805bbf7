"""Deterministic hash-based sampling and splitting.

A row's bucket depends only on its key and a salt. It is therefore stable across repartitioning
and task retries, and different salts give independent assignments.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, floor, lit, md5, substring

from hemicycle.settings import SAMPLE_FRACTION, TRAIN_FRACTION

N_HASH_BUCKETS = 10_000


def salted_hash_bucket(salt: str, key: str = "speech_id") -> Column:
    """Return a bucket from 0 to 9999: the first eight hex digits of MD5('salt:key') mod 10000."""
    digest = md5(concat(lit(f"{salt}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % N_HASH_BUCKETS


def is_sampled(fraction: float = SAMPLE_FRACTION, key: str = "speech_id") -> Column:
    """Return true for approximately ``fraction`` of the keys."""
    return salted_hash_bucket("sample", key) < _bucket_threshold(fraction)


def is_training(fraction: float = TRAIN_FRACTION, key: str = "speech_id") -> Column:
    """Return true for about ``fraction`` of the keys. A larger fraction selects a superset."""
    return salted_hash_bucket("split", key) < _bucket_threshold(fraction)


def assign_fold(n_folds: int, key: str = "speech_id") -> Column:
    """Return the zero-based cross-validation fold for a key."""
    return floor(salted_hash_bucket("split", key) * n_folds / N_HASH_BUCKETS).cast(
        "int"
    )


def _bucket_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1; got {fraction}")
    return round(fraction * N_HASH_BUCKETS)
