"""A fixed-size broadcast filter that drops most unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
)

from hemicycle.llm.storage import store

# Maximum number of 64-bit rows in the bitmap table: about 30 MB as a hash table.
N_SLOTS = 2**19


class BitmapFilter:
    """A bitmap over an arbitrarily large set of 64-bit hashes, similar to a Bloom filter.

    There are no false negatives, but the false positive rate grows with the set, so an exact join
    must follow. A saturated filter costs time but never changes the result.
    """

    def __init__(self, members: DataFrame, value: Column):
        bits = bit_or(_bit_mask(value)).alias("_bits")
        self._table = store(members.groupBy(_slot(value).alias("_slot")).agg(bits))

    def keep(
        self, rows: DataFrame, value: Column, also: Column | None = None
    ) -> DataFrame:
        """Keep the rows whose ``value`` may be in the set or for which ``also`` is true."""
        might_contain = col("_bits").bitwiseAND(_bit_mask(value)) != 0
        return (
            rows.join(broadcast(self._table), _slot(value) == col("_slot"), "left")
            .filter(might_contain if also is None else also | might_contain)
            .drop("_slot", "_bits")
        )


def _slot(value: Column) -> Column:
    return value.bitwiseAND(N_SLOTS - 1)


def _bit_mask(value: Column) -> Column:
    bit_index = shiftrightunsigned(value, 58).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
