"""Near-duplicate detection with SimHash: group documents whose fingerprints differ in few bits.

Fingerprints are deduplicated before comparison, so exact copies add no comparison cost. Similar
fingerprints are linked by :class:`~hemicycle.llm.popcount_grid.PopcountGrid`, and the groups are
the connected components of the resulting graph.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from hemicycle.llm.components import find_component_roots
from hemicycle.llm.popcount_grid import N_BITS, PopcountGrid
from hemicycle.llm.rows import join_by_key, keyed_texts
from hemicycle.llm.storage import store
from hemicycle.llm.words import (
    ASCII_WHITESPACE,
    ascii_folded_words,
    shingle_starts,
    shingle_words,
)
from hemicycle.sources.workspace import ensure_min_parallelism

SHINGLE_LENGTH = 3
MAX_DISTANCE = 3

_HALF_BITS = N_BITS // 2


class NearDuplicates:
    """Groups of near-duplicate ``docs``. The constructor runs the search eagerly.

    Texts are split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the word shingles, so a tie leaves it clear. A text
    shorter than a shingle counts as one shingle. Null and blank texts have fingerprint 0 and are
    grouped like any others. Empty input gives empty results. For the handling of null and
    duplicate ids, see :mod:`hemicycle.llm.rows`.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_length: int = SHINGLE_LENGTH,
        grid: PopcountGrid = PopcountGrid(radius=MAX_DISTANCE),
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if shingle_length < 1:
            raise ValueError("shingle_length must be at least 1")
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        texts = ensure_min_parallelism(keyed_texts(docs, id_col, text_col), "key")
        self._fingerprints = store(_fingerprints(texts, shingle_length))
        # Sort null ids last so that a group with any non-null id gets a non-null component id.
        sort_key = struct(col("key.id").isNull().alias("is_unnamed"), "key")
        distinct = store(
            self._fingerprints.groupBy("fingerprint").agg(
                F.min(sort_key).alias("first")
            )
        )
        self._leaders = store(
            _leaders(distinct, find_component_roots(grid.links(distinct)))
        )

    def groups(self) -> DataFrame:
        """Return the id, ``fingerprint`` and ``component_id`` of each input row.

        ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
        """
        return (
            self._fingerprints.join(self._leaders, "fingerprint")
            .withColumn("listing", explode(sequence(lit(1), "n_rows")))
            .select(
                col("key.id").alias(self._id_col),
                "fingerprint",
                col("leader.id").alias("component_id"),
            )
        )

    def representatives(self) -> DataFrame:
        """Return the input row with the smallest id in each group, with all its columns."""
        leaders = self._leaders.filter("holds_leader").select(
            col("leader").alias("key")
        )
        deduped, key = join_by_key(
            self._docs, leaders, self._id_col, self._text_col, "left_semi"
        )
        # dropDuplicates sorts the texts, so run it only in the rare case of duplicate keys.
        if not self._fingerprints.filter(col("n_rows") > 1).isEmpty():
            deduped = deduped.dropDuplicates([key])
        return deduped.drop(key)


def _fingerprints(texts: DataFrame, shingle_length: int) -> DataFrame:
    """Compute the ``fingerprint`` and input row count (``n_rows``) of each ``key``."""
    shingle = concat_ws(" ", *shingle_words("words", col("start"), shingle_length))
    hashes = (
        texts.select("key", ascii_folded_words("text", ASCII_WHITESPACE).alias("words"))
        .withColumn("start", explode(shingle_starts("words", shingle_length)))
        .withColumn("hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0))
    )
    # Each sum packs two bit counters, one per half. No text has enough words to overflow a half.
    bit_counts = hashes.groupBy("key.id", "key.version").agg(
        count("*").alias("n_shingles"),
        count_if(col("start") == 0).alias("n_rows"),
        *(
            F.sum(shiftright("hash", bit).bitwiseAND(2**_HALF_BITS + 1)).alias(
                f"ones_{bit}"
            )
            for bit in range(_HALF_BITS)
        ),
    )
    ones = [
        col(f"ones_{bit}").bitwiseAND(2**_HALF_BITS - 1) for bit in range(_HALF_BITS)
    ]
    ones += [shiftright(f"ones_{bit}", _HALF_BITS) for bit in range(_HALF_BITS)]
    bits = (
        shiftleft((2 * n_ones > col("n_shingles")).cast("bigint"), bit)
        for bit, n_ones in enumerate(ones)
    )
    fingerprint = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return bit_counts.select(
        struct("id", "version").alias("key"), fingerprint.alias("fingerprint"), "n_rows"
    )


def _leaders(distinct: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to its group's ``leader`` key, and flag the leader's fingerprint."""
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    # Checkpointing this side forces a new shuffle, which lets Spark split skewed join partitions.
    leaders = store(members.groupBy("root").agg(F.min("first")["key"].alias("leader")))
    return members.join(leaders, "root").select(
        "fingerprint",
        "leader",
        (col("first.key") == col("leader")).alias("holds_leader"),
    )
