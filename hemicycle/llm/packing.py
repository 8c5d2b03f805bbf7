"""Pack tokenised documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length. The chunks are hash-partitioned into
pools of bounded size, each representative of the corpus's length distribution, and every pool is
packed by :func:`~hemicycle.llm.kernels.bins.best_fit_decreasing`. Texts are tokenised once and
their token ids shuffled once. The result does not depend on how the input is partitioned.
"""

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
)

from hemicycle.functions.numbers import hash_bucket, total
from hemicycle.llm.kernels.bins import best_fit_decreasing
from hemicycle.llm.rows import keyed_texts
from hemicycle.llm.tokenizer import Tokenizer
from hemicycle.operators.joins import LookupTable
from hemicycle.sources.workspace import ensure_min_parallelism

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_BYTES = 4 * 2**20

# Per-document overhead in a pool, in addition to its text.
_BYTES_PER_DOCUMENT = 64
_POOL_SHIFT = 32
# Duplicate rows hash to the same pool, so they are salted if they would exceed this share of it.
_HOT_KEY_SHARE = 1 / 8
_LISTINGS_PER_BATCH = 2**14


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    Each sequence has a fixed ``overhead``. Attention is quadratic in the length and doubles the
    cost at ``attention_span`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pool_bytes: int = POOL_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into one row per sequence, including every token exactly once.

    ``costs`` maps each allowed length to its cost and defaults to :func:`training_costs`. Each row
    has a ``sequence_id``, its ``capacity``, ``n_tokens``, ``n_padding`` and the unpadded
    ``token_ids``. Three parallel arrays describe its chunks in order: ``doc_ids``, ``starts``
    (token offsets within the document) and ``lengths``.

    Every document ends with the end-of-text token, so a null or empty text yields only that token.
    Each input row is packed, even if its id is null or duplicated. Other columns are ignored, and
    empty input yields no sequences. A pool holds about ``pool_bytes`` of text, regardless of
    duplicate texts or rows.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    texts = keyed_texts(docs, id_col, text_col)
    size_bytes = total(octet_length("text")) + _BYTES_PER_DOCUMENT * count("*")
    key_stats = texts.groupBy("key").agg(
        count("*").alias("n_rows"), size_bytes.alias("n_bytes")
    )
    is_hot_key = (col("n_rows") > 1) & (col("n_bytes") > _HOT_KEY_SHARE * pool_bytes)
    n_bytes, n_hot_keys = key_stats.agg(total("n_bytes"), count_if(is_hot_key)).first()
    n_pools = max(math.ceil(n_bytes / pool_bytes), 1)
    texts = ensure_min_parallelism(texts, "key")
    if n_hot_keys:
        chunks = _chunk_and_replicate(
            texts, key_stats.filter(is_hot_key), tokenizer, max(costs)
        )
    else:
        chunks = _chunk_documents(texts, tokenizer, max(costs)).withColumn(
            "listing", lit(None)
        )
    token_dtype = tokenizer.id_type

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in ("id", "start", "tokens")])
        capacities, bins = zip(*best_fit_decreasing(pool["length"].to_pylist(), costs))
        packed = pool.take(np.concatenate(bins)).combine_chunks().to_batches()[0]
        chunk_offsets = np.cumsum([0, *map(len, bins)])
        token_offsets = np.append(0, np.cumsum(packed["length"]))[chunk_offsets]
        token_ids = np.frombuffer(b"".join(packed["tokens"].to_pylist()), token_dtype)
        return pa.table(
            {
                "sequence_id": (pool["pool"][0].as_py() << _POOL_SHIFT)
                + np.arange(len(bins)),
                "capacity": np.int32(capacities),
                "doc_ids": pa.ListArray.from_arrays(chunk_offsets, packed["id"]),
                "starts": pa.ListArray.from_arrays(chunk_offsets, packed["start"]),
                "lengths": pa.ListArray.from_arrays(chunk_offsets, packed["length"]),
                "token_ids": pa.ListArray.from_arrays(
                    token_offsets, token_ids.astype(np.int32)
                ),
            }
        )

    array_fields = (
        f"doc_ids array<{chunks.schema['id'].dataType.simpleString()}>, starts array<int>,"
        " lengths array<int>, token_ids array<int>"
    )
    n_tokens = size("token_ids")
    return (
        chunks.withColumn(
            "pool", hash_bucket(struct("id", "start", "tokens", "listing"), n_pools)
        )
        .drop("listing")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"sequence_id bigint, capacity int, {array_fields}")
        .withColumns({"n_tokens": n_tokens, "n_padding": col("capacity") - n_tokens})
    )


def _chunk_documents(
    texts: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Tokenise texts and split them into chunks of at most ``max_length`` tokens.

    Each chunk has ``id``, ``start``, ``length`` and ``tokens``.
    """
    token_bytes = tokenizer.id_type.itemsize
    n_tokens = (octet_length("tokens") / token_bytes).cast("int")
    return (
        texts.select(
            "*", "key.id", tokenizer.encode(texts.sparkSession, "text").alias("tokens")
        )
        .drop("key", "text")
        .withColumn("start", explode(sequence(lit(0), n_tokens - 1, lit(max_length))))
        .withColumn(
            "tokens",
            substring(
                "tokens", col("start") * token_bytes + 1, max_length * token_bytes
            ),
        )
        .withColumn("length", n_tokens)
    )


def _chunk_and_replicate(
    texts: DataFrame, hot_keys: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Apply :func:`_chunk_documents`, salting the duplicates of each hot key.

    The salt column, ``listing``, numbers the key's ``n_rows`` duplicates. Its text is tokenised
    once, and the chunks are then replicated in parallel across tasks.
    """
    hot_key_counts = LookupTable.stored(hot_keys.select("key", "n_rows"))
    with_task_id = texts.withColumn("task", spark_partition_id())
    regular_texts = hot_key_counts.join(
        with_task_id, ["key"], "left_anti", spread_by="task"
    ).drop("task")
    hot_texts = (
        hot_key_counts.join(with_task_id, ["key"], spread_by="task")
        .drop("task")
        .distinct()
    )
    batch_start = col("first")
    max_salt = col("n_rows") - 1
    batch_salts = sequence(
        batch_start, least(batch_start + _LISTINGS_PER_BATCH - 1, max_salt)
    )
    replicated = (
        _chunk_documents(hot_texts, tokenizer, max_length)
        .withColumn(
            "first", explode(sequence(lit(0), max_salt, lit(_LISTINGS_PER_BATCH)))
        )
        .repartition(
            texts.sparkSession.sparkContext.defaultParallelism, "id", "start", "first"
        )
        .withColumn("listing", explode(batch_salts))
        .drop("first", "n_rows")
    )
    return _chunk_documents(regular_texts, tokenizer, max_length).unionByName(
        replicated, allowMissingColumns=True
    )
