"""Keyword extraction for groups of speeches, such as all speeches by one member for one party.

Speeches are aggregated into term counts per group, never into a single token list, so a skewed
group (say, one speaker with a third of the archive) costs no more than any other data of that size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hemicycle.functions.numbers import fast_round, hash_bucket, total
from hemicycle.functions.tokens import (
    is_document_marker,
    prepend_document_marker,
    concat_ordered_terms,
)
from hemicycle.functions.vectors import vector_entries, sparse_vector
from hemicycle.linalg.counts import count_terms
from hemicycle.operators.joins import LookupTable, lookup_join
from hemicycle.operators.ranking import top_k
from hemicycle.operators.vocabulary import (
    Vocabulary,
    are_arrow_safe_keys,
    fit_vocabularies,
    is_eligible,
    with_idf,
)
from hemicycle.settings import KEYWORD_THRESHOLD, KEYWORD_VOCABULARY, VocabularyRule
from hemicycle.sources.workspace import checkpoint

MIN_KEYWORDS = 2
TOKENS_PER_TASK = 2**20

# Group sizes are measured in this many hash buckets, which bounds the data collected to the driver.
_N_GROUP_BUCKETS = 16_384


def build_group_bags(
    documents: DataFrame,
    keys: Sequence[str],
    tokens: str = "tokens",
    weight: str | None = None,
) -> DataFrame:
    """Build one bag of words per group: (keys, term, tf). The document marker counts its speeches.

    Each input partition holds a few rows of every group, so map-side aggregation would need an
    entry for nearly every token. Speeches are therefore repartitioned by group first. One pass
    measures group sizes to allocate a task per ``TOKENS_PER_TASK``, regardless of the session's
    partition count. Groups larger than half a task are split, and only their counts are merged.
    """
    if documents.isStreaming or not are_arrow_safe_keys(documents, keys):
        return _build_bags_two_phase(documents, keys, tokens, weight)
    bucket = hash_bucket(struct(*keys), _N_GROUP_BUCKETS)
    bucket_sizes = dict(
        documents.groupBy(bucket).agg(total(array_size(tokens) + 1)).collect()
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > TOKENS_PER_TASK / 2
    ]
    n_tokens = sum(bucket_sizes.values()) - sum(
        bucket_sizes[bucket_id] for bucket_id in skewed_buckets
    )
    if n_tokens <= TOKENS_PER_TASK:
        return _build_bags_two_phase(documents, keys, tokens, weight)

    skewed_bags = _build_bags_two_phase(
        documents.filter(bucket.isin(skewed_buckets)), keys, tokens, weight
    )
    row_weight = coalesce(weight, lit(0)) if weight else lit(1)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        documents.filter(~bucket.isin(skewed_buckets))
        .repartition(max(parallelism, math.ceil(n_tokens / TOKENS_PER_TASK)), *keys)
        .select(
            *keys,
            prepend_document_marker(tokens).alias("_tokens"),
            row_weight.cast(skewed_bags.schema["tf"].dataType).alias("_weight"),
        )
    )
    return _build_bags_within_partitions(partitioned, keys, skewed_bags.schema).union(
        skewed_bags
    )


def _build_bags_within_partitions(
    partitioned: DataFrame, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Build bags of words for groups that are each contained in one partition of bounded size."""

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            [combined] = (
                pa.Table.from_batches(non_empty_batches).combine_chunks().to_batches()
            )
            yield count_terms(combined, keys).drop_columns("df").rename_columns(
                schema.names
            )

    return partitioned.mapInArrow(count_partition_terms, schema)


def _build_bags_two_phase(
    documents: DataFrame, keys: Sequence[str], tokens: str, weight: str | None
) -> DataFrame:
    """Build bags for groups of any size by counting in advisory-sized partitions, then merging."""
    # Rebalancing on a hash instead of the keys themselves lets Spark split a skewed group.
    hashed = documents.withColumn("_group", xxhash64(struct(*keys)))
    occurrences = hashed.hint("rebalance", "_group").withColumn(
        "term", explode(prepend_document_marker(tokens))
    )
    tf = F.sum(weight) if weight else count("*")
    return occurrences.groupBy(*keys, "term").agg(tf.alias("tf"))


def bag_term_statistics(bags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute term statistics, treating each bag from :func:`build_group_bags` as one document."""
    return bags.groupBy(*by, "term").agg(
        F.sum("tf").alias("cf"), count("*").alias("df")
    )


def with_bag_sizes(bags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``n_speeches`` and ``n_tokens`` to the terms of materialised ``bags``."""
    sizes = bags.groupBy(*keys).agg(
        total(when(is_document_marker(), col("tf"))).alias("n_speeches"),
        total(when(~is_document_marker(), col("tf"))).alias("n_tokens"),
    )
    return LookupTable.stored(sizes).join(
        bags.filter(~is_document_marker()), keys, spread_by="term"
    )


def compare_terms_to_group(
    documents: DataFrame, key: str, group_keys: Sequence[str]
) -> DataFrame:
    """Compare the terms of each materialised or cached document with the rest of its group.

    ``n_terms`` counts the document's distinct terms and ``n_own_terms`` those that appear in no
    other document of the group. ``n_speeches`` is the size of the group.
    """
    # A term is unique to one document if its minimum and maximum document keys are equal.
    key_ranges = (
        documents.select(key, *group_keys, explode("tokens").alias("term"))
        .groupBy(*group_keys, "term")
        .agg(F.min(key).alias(key), F.max(key).alias("last_user"))
    )
    own_term_counts = (
        key_ranges.filter(key_ranges[key] == key_ranges.last_user).groupBy(key).count()
    )
    term_counts = documents.select(
        key, *group_keys, F.size(array_distinct("tokens")).alias("n_terms")
    )
    group_sizes = LookupTable.stored(
        documents.groupBy(*group_keys).agg(count("*").alias("n_speeches"))
    )
    n_own_terms = coalesce("count", lit(0)).cast("int")
    return (
        group_sizes.join(term_counts, group_keys, spread_by=key)
        .join(own_term_counts.hint("merge"), key, "left")
        .select(
            key, *group_keys, "n_speeches", "n_terms", n_own_terms.alias("n_own_terms")
        )
    )


def threshold_keywords(
    bags: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    *,
    keep: Literal["below", "above"] = "below",
    threshold: float = KEYWORD_THRESHOLD,
    rule: VocabularyRule = KEYWORD_VOCABULARY,
) -> DataFrame:
    """Return comma-separated ``keywords`` and ``n_keywords`` for bags with at least two keywords.

    ``bags`` must be materialised. Each ``by`` group has its own vocabulary. ``keep="below"``
    selects the vocabulary terms whose TF-IDF is under the threshold: distinctive words that the
    group rarely uses. ``"above"`` selects the rest, the words it uses heavily.
    """
    if keep not in ("below", "above"):
        raise ValueError(f"keep is 'below' or 'above', not {keep!r}")
    vocabulary, _ = fit_vocabularies(bag_term_statistics(bags, by), rule, by)
    is_below_threshold = col("tf") * col("idf") < threshold
    return (
        LookupTable.stored(vocabulary.select(*by, "term", "term_id", "idf"))
        .join(bags, [*by, "term"], spread_by=keys[0])
        .filter(is_below_threshold if keep == "below" else ~is_below_threshold)
        .groupBy(*by, *keys)
        .agg(
            concat_ordered_terms("term_id").alias("keywords"),
            count("*").cast("int").alias("n_keywords"),
        )
        .filter(col("n_keywords") >= MIN_KEYWORDS)
    )


def top_group_keywords(
    bags: DataFrame, keys: Sequence[str], n: int, max_df: float
) -> DataFrame:
    """Return the top ``n`` of all eligible terms by TF-IDF ``score`` for each materialised bag."""
    statistics = checkpoint(bag_term_statistics(bags))
    eligible = with_idf(statistics).filter(is_eligible(max_df)).select("term", "idf")
    scored = lookup_join(bags, eligible, ["term"], spread_by=None).withColumn(
        "score", col("tf") * col("idf")
    )
    top_terms = top_k(
        scored, n, keys, [fast_round(scored.score).desc(), "term"], spread_by="term"
    )
    return top_terms.select(*keys, "rank", "term", "tf", "score")


def top_document_keywords(
    vectors: DataFrame, vocabulary: Vocabulary, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` terms by TF-IDF for each document, without a shuffle.

    Ties are broken by vocabulary order.
    """
    sortable = transform(
        vector_entries("features", "term_id", "tfidf"),
        lambda entry: struct(
            (-fast_round(entry["tfidf"])).alias("lightness"),
            entry["term_id"].alias("term_id"),
            entry["tfidf"].alias("tfidf"),
        ),
    )
    top_terms = vectors.select(
        key, posexplode(F.slice(sort_array(sortable), 1, n)).alias("place", "cell")
    ).select(key, (col("place") + 1).alias("rank"), "cell.term_id", "cell.tfidf")
    return vocabulary.look_up(top_terms, "term_id").select(key, "rank", "term", "tfidf")


def vectorise_groups(
    documents: DataFrame, keys: Sequence[str], rule: VocabularyRule
) -> tuple[DataFrame, Vocabulary]:
    """Return per-group TF-IDF vectors (keys, n_speeches, counts, features) and their vocabulary."""
    bags = checkpoint(build_group_bags(documents, keys))
    vocabulary = Vocabulary.select(checkpoint(bag_term_statistics(bags)), rule)
    term_ids = broadcast(
        vocabulary.to_frame(bags.sparkSession).select("term", "term_id")
    )
    in_vocabulary = col("term_id").isNotNull()
    entry = when(in_vocabulary, struct("term_id", "tf"))
    # collect_list is bounded: at most one entry per vocabulary term, regardless of group size.
    groups = (
        bags.join(term_ids, "term", "left")
        .filter(in_vocabulary | is_document_marker())
        .groupBy(*keys)
        .agg(
            total(when(is_document_marker(), col("tf"))).alias("n_speeches"),
            sort_array(collect_list(entry)).alias("cells"),
        )
    )
    counts = sparse_vector(
        vocabulary.width, groups.cells["term_id"], groups.cells["tf"]
    )
    count_vectors = checkpoint(
        groups.select(*keys, "n_speeches", counts.alias("counts"))
    )
    return vocabulary.weigh(count_vectors), vocabulary
