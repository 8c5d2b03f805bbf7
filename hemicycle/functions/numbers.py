"""Small numeric expressions shared by the reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    lit,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

# Compare scores at this precision so floating-point noise cannot affect rankings.
SCORE_DECIMALS = 6


def fast_round(value: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round to ``decimals`` places, avoiding the slow decimal arithmetic in ``F.round``."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def total(value: str | Column) -> Column:
    """Sum ``value`` over a group, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compare_to_share(count: Column, share: float, total_count: Column) -> Column:
    """Return a value with the sign of ``count - share * total_count``, for integer counts.

    Uses integer arithmetic to avoid rounding errors: in floating point, 0.29 * 100 is below 29.
    """
    ratio = Fraction(share).limit_denominator(1_000_000)
    return count * ratio.denominator - total_count * ratio.numerator


def hash_bucket(key: str | Column, n_buckets: int | Column) -> Column:
    """Hash ``key`` uniformly into one of ``n_buckets`` buckets, numbered from 0."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def array_argmax(values: str | Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def array_argmin(values: str | Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's minimum."""
    return (array_position(values, array_min(values)) - 1).cast("int")
