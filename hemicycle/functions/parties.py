"""Convert between party names and their indices in a short list of parties."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, col, get, lit


def party_names(parties: Sequence[str]) -> Column:
    return array(*map(lit, parties)).cast("array<string>")


def party_index(parties: Sequence[str]) -> Column:
    """Return the zero-based index of ``political_party`` in ``parties``, or -1 if not listed."""
    return (array_position(party_names(parties), col("political_party")) - 1).cast(
        "int"
    )


def party_at(parties: Sequence[str], index: Column) -> Column:
    return get(party_names(parties), index.cast("int"))
