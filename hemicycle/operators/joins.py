"""Joining many rows to a lookup table of unknown size, when one key may hold most of the rows."""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.types import ArrayType, StringType

from hemicycle.functions.numbers import hash_bucket, total
from hemicycle.sources.workspace import (
    checkpoint_with_metrics,
    reduce_output_partitions,
    create_local_df,
)

MAX_BROADCAST_BYTES = 128 * 2**20
# A key is hot if it holds more than this share of the rows. It gets one salt per such share.
HOT_KEY_SHARE = 1 / 1024

# Keys are weighed in this many hash buckets, which bounds what is collected about them.
_N_KEY_BUCKETS = 16_384
# What a row and each of its fields take up in a hash table, beyond strings and arrays.
_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 16


def row_bytes(table: DataFrame) -> Column:
    """The size of a row of numbers, strings and arrays of either."""
    width = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for field in table.schema:
        kind = field.dataType
        if isinstance(kind, ArrayType):
            width += 8 * coalesce(array_size(field.name), lit(0))
            kind = kind.elementType
        if isinstance(kind, StringType):
            width += octet_length(concat_ws("", field.name))
    return width


class LookupTable:
    """A table of known size. A small one is broadcast. A large one is joined by a shuffle.

    Without ``n_bytes`` it is measured by a job, so it should be stored or cheap to compute.
    """

    def __init__(self, table: DataFrame, n_bytes: int | None = None):
        self.table = table
        if n_bytes is None:
            n_bytes = table.agg(total(row_bytes(table))).first()[0]
        self.is_small = n_bytes <= MAX_BROADCAST_BYTES

    @classmethod
    def stored(cls, table: DataFrame) -> Self:
        """Compute ``table`` into the shared folder, and measure it on the way."""
        stored, measures = checkpoint_with_metrics(
            reduce_output_partitions(table), n_bytes=total(row_bytes(table))
        )
        return cls(stored, measures["n_bytes"])

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        spread_by: str | None,
    ) -> DataFrame:
        """An inner or left join of ``rows`` to the table on ``keys``, with null as a value.

        In a shuffle, the rows of hot keys are salted by their ``spread_by`` column, so that they
        are shared among tasks. Pass ``None`` only where keys cannot be hot.
        """
        table = self.table
        if not self.is_small and spread_by is not None:
            rows, table = _salt_hot_keys(rows, table, keys, spread_by)
            keys = [*keys, "_salt"]
        twins = {key: f"_table_{key}" for key in keys}
        table = table.withColumnsRenamed(twins).hint(
            "broadcast" if self.is_small else "merge"
        )
        matches = [col(key).eqNullSafe(col(twin)) for key, twin in twins.items()]
        return rows.join(table, matches, how).drop("_salt", *twins.values())


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt``. Only the table's rows for hot keys are repeated."""
    # As text, a key hashes alike on both sides even where their number types differ.
    bucket = hash_bucket(
        array(*(col(key).cast("string") for key in keys)), _N_KEY_BUCKETS
    )
    loads = dict(rows.groupBy(bucket).count().collect())
    share = max(HOT_KEY_SHARE * sum(loads.values()), 1)
    hot = create_local_df(
        rows.sparkSession,
        [
            (number, math.ceil(load / share))
            for number, load in loads.items()
            if load > share
        ],
        "_bucket int, _n_salts int",
    )
    n_salts = coalesce("_n_salts", lit(1))

    def salted(side: DataFrame, salt: Column) -> DataFrame:
        weighed = side.join(broadcast(hot), bucket == col("_bucket"), "left")
        return weighed.withColumn("_salt", salt).drop("_bucket", "_n_salts")

    every_salt = explode(sequence(lit(0), n_salts - 1))
    return salted(rows, hash_bucket(spread_by, n_salts)), salted(table, every_salt)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
) -> DataFrame:
    """:meth:`LookupTable.join` for a table that is used once."""
    return LookupTable(table).join(rows, keys, how, spread_by=spread_by)


def with_group_values(
    rows: DataFrame, groups: DataFrame, by: Sequence[str], *, spread_by: str | None
) -> DataFrame:
    """Add the columns of ``groups``, which has one row per ``by`` group, to the group's ``rows``.

    Without ``by`` there is one group, and its values come from scalar subqueries.
    """
    if by:
        return lookup_join(rows, groups, by, spread_by=spread_by)
    return rows.withColumns(
        {name: groups.select(name).scalar() for name in groups.columns}
    )
