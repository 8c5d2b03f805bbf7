"""Sampling and filtering of speeches for analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hemicycle.functions.draws import is_sampled
from hemicycle.functions.parties import party_index
from hemicycle.settings import SAMPLE_FRACTION


def sample_shards(
    speeches: DataFrame, fraction: float = SAMPLE_FRACTION, full_shard: int = 0
) -> DataFrame:
    """Keep all of ``full_shard`` and a deterministic ``fraction`` of other shards, in one scan."""
    return speeches.filter((col("shard") == full_shard) | is_sampled(fraction))


def drop_incomplete(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop the ``ignore`` columns, then drop rows with a null in any remaining column."""
    return df.drop(*ignore).dropna()


def filter_by_parties(speeches: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Return the speeches whose party exactly matches one of ``parties``."""
    return speeches.filter(col("political_party").isin(list(parties)))


def index_parties(documents: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Filter materialised documents to ``parties`` and add ``label_index``.

    The most frequent party gets index 0. Ties are broken by code-point order.
    """
    filtered = filter_by_parties(documents, parties)
    return filtered.withColumn(
        "label_index", party_index(parties_by_size(filtered, parties))
    )


def parties_by_size(documents: DataFrame, parties: Sequence[str]) -> list[str]:
    """Return the ``parties`` that have documents, sorted by descending count, then code point."""
    counts = count_documents_by_party(documents, parties)
    return sorted(counts.keys() - {None}, key=lambda party: (-counts[party], party))


def count_documents_by_party(
    documents: DataFrame, parties: Sequence[str]
) -> dict[str | None, int]:
    """Count documents for each of ``parties`` that has any, grouping all others under None."""
    party_or_null = when(
        col("political_party").isin(list(parties)), col("political_party")
    )
    return dict(documents.groupBy(party_or_null).count().collect())
