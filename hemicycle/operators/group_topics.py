"""Separate topic models for each group of documents, such as each shard or period.

All groups are decomposed the same way, by :mod:`hemicycle.operators.group_svd`, and their results
are independent. One row of sizes per group is collected to the driver, so there should be at most
a few hundred groups.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    when,
    zip_with,
)

from hemicycle.functions.tokens import DOCUMENT_MARKER, prepend_document_marker
from hemicycle.linalg.batches import spool_batches
from hemicycle.linalg.counts import lookup_term_indices
from hemicycle.linalg.nearest import group_values_by_row
from hemicycle.operators.cleaning import StopList
from hemicycle.operators.group_svd import MatrixShape, compute_batched_svd
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vocabulary import bulk_term_statistics, fit_vocabularies
from hemicycle.settings import N_TOPICS, TOPIC_VOCABULARY, VocabularyRule
from hemicycle.sources.workspace import (
    checkpoint,
    reduce_output_partitions,
    create_local_df,
)

# Each group's SVD solver holds up to 40 MB while it iterates.
GROUPS_AT_ONCE = 24

_FACTORS_SCHEMA = "matrix int, singular_values array<double>, by_term array<double>"


def fit_group_topics(
    documents: DataFrame,
    by: str,
    key: str = "speech_id",
    n_topics: int = N_TOPICS,
    rule: VocabularyRule = TOPIC_VOCABULARY,
    stop_list: StopList | None = None,
) -> DataFrame:
    """Fit a topic model for each ``by`` group and return the checkpointed topic table.

    ``documents`` should be checkpointed or cached. Groups too small for a vocabulary produce no
    rows. Pass ``stop_list`` if its stop words have not yet been removed from the tokens.
    """
    term_stats = bulk_term_statistics(documents, [by])
    if stop_list:
        term_stats = stop_list.remove_terms(term_stats)
    vocabularies, _ = fit_vocabularies(term_stats, rule, [by])
    terms = checkpoint(
        reduce_output_partitions(
            vocabularies.select(by, "term", "term_id", "idf", "cf")
        )
    )
    sizes = terms.groupBy(by).agg(count("*"), F.sum("cf")).collect()
    batches = list(batched(sizes, GROUPS_AT_ONCE)) or [()]
    rows = documents.select(by, col(key).alias("row"), "tokens")
    return reduce(
        DataFrame.union, (_fit(rows, terms, by, batch, n_topics) for batch in batches)
    )


def group_document_weights(
    documents: DataFrame,
    topics: DataFrame,
    by: str,
    key: str = "speech_id",
    n_topics: int = N_TOPICS,
) -> DataFrame:
    """Return left singular vectors for each group's ``topics`` as (by, key, concept, weight)."""
    projection = zip_with(
        "weights", "singular_values", lambda w, sigma: w * col("idf") / sigma
    )
    # The document marker ensures that documents with no vocabulary terms get zero weights.
    marker_rows = topics.filter(col("term_id") == 0).select(
        by, lit(DOCUMENT_MARKER), array_repeat(lit(0.0), F.size("weights"))
    )
    term_projections = topics.select(by, "term", projection.alias("steps")).union(
        marker_rows
    )
    occurrences = documents.select(
        by, key, explode(prepend_document_marker("tokens")).alias("term")
    )
    weight_sums = array(*(F.sum(get("steps", concept)) for concept in range(n_topics)))
    weights_df = checkpoint(
        lookup_join(occurrences, term_projections, [by, "term"], spread_by=key)
        .groupBy(by, key)
        .agg(array_compact(weight_sums).alias("weights"))
    )
    return weights_df.select(by, key, posexplode("weights").alias("concept", "weight"))


def _fit(
    rows: DataFrame, terms: DataFrame, by: str, sizes: Sequence[tuple], n_topics: int
) -> DataFrame:
    """Build the topic table for one batch of groups. ``sizes`` holds (group, n_terms, n_tokens)."""
    matrix_id = _index_in(by, [group for group, *_ in sizes]).alias("matrix")
    batch_df = rows.select(matrix_id, "row", "tokens").dropna(subset="matrix")
    vocabularies = terms.select(matrix_id, "term", "term_id", "idf").dropna(
        subset="matrix"
    )
    shapes = [MatrixShape(*size) for _, *size in sizes]
    svds = (
        compute_batched_svd(
            _build_matrix_cells(batch_df, vocabularies), shapes, n_topics
        )
        if shapes
        else []
    )
    factors = create_local_df(
        rows.sparkSession,
        [
            (index, values, vectors.T.ravel())
            for index, (values, vectors) in enumerate(svds)
        ],
        _FACTORS_SCHEMA,
    )
    n_components = F.size("singular_values")
    weights = F.slice("by_term", col("term_id") * n_components + 1, n_components).alias(
        "weights"
    )
    joined_df = terms.select("*", matrix_id).join(broadcast(factors), "matrix")
    return checkpoint(
        joined_df.select(by, "term_id", "term", "idf", weights, "singular_values")
    )


def _build_matrix_cells(documents: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Encode each document as ``term_id`` and ``value`` arrays using its matrix's vocabulary.

    ``vocabularies`` covers one batch of groups, so it is bounded in size and safe to broadcast.
    """
    vocabularies_bc = documents.sparkSession.sparkContext.broadcast(
        vocabularies.toArrow()
    )

    def encode_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = vocabularies_bc.value
        terms = entries["term"].combine_chunks().dictionary_encode()
        matrix_ids, term_ids, idf = (
            entries[c].to_numpy() for c in ("matrix", "term_id", "idf")
        )
        entry_lookup = np.full(
            (matrix_ids.max() + 1, len(terms.dictionary)), -1, np.int32
        )
        entry_lookup[matrix_ids, terms.indices.to_numpy()] = np.arange(len(entries))
        for batch in batches:
            rows, term_indices = lookup_term_indices(batch["tokens"], terms.dictionary)
            entry_ids = entry_lookup[batch["matrix"].to_numpy()[rows], term_indices]
            rows = rows[entry_ids >= 0]
            entry_ids = entry_ids[entry_ids >= 0]
            yield (
                batch.select(["matrix", "row"])
                .append_column(
                    "term_id",
                    group_values_by_row(rows, len(batch), term_ids[entry_ids]),
                )
                .append_column(
                    "value", group_values_by_row(rows, len(batch), idf[entry_ids])
                )
                .filter(np.bincount(rows, minlength=len(batch)) > 0)
            )

    row_id_type = dict(documents.dtypes)["row"]
    schema = f"matrix int, row {row_id_type}, term_id array<int>, value array<double>"
    return documents.mapInArrow(
        lambda batches: spool_batches(encode_tokens(batches)), schema
    )


def _index_in(column: str, values: Sequence) -> Column:
    """Return the index of the column's value in ``values`` (null-safe), or null if not found."""
    cases = (
        when(col(column).eqNullSafe(value), index) for index, value in enumerate(values)
    )
    return coalesce(*cases, lit(None).cast("int"))
