"""Edit-distance self-join of strings using segment partitioning (Li et al., 2011).

Each string is split into ``max_edits + 1`` segments, so any match must contain one segment
unchanged at a nearby position. A *bucket* identifies one segment of strings of a given length.
Each string is *indexed* in the buckets of its own segments (flagged by ``hosts``), and *probes*
the buckets its substrings would have as segments of an equally long or slightly shorter string.

Buckets are first joined by hash, and only strings that share a bucket are fetched. Strings in an
oversized bucket, such as instances of a template, are stripped of their common text and split
again. The remaining candidates are verified in tiles of bounded size. None is ever dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemicycle.functions.numbers import hash_bucket, total
from hemicycle.llm.kernels.edits import verify_tiles
from hemicycle.llm.screen import BitmapFilter
from hemicycle.llm.storage import store, store_and_clean_shuffles, store_with_metrics
from hemicycle.operators.joins import LookupTable, lookup_join

# ``rest`` is a member's text with the segments used so far removed. Its length is ``width`` for
# indexed members and ``width + excess`` for probing members.
_MEMBER_COLUMNS = ("bucket", "hash", "hosts", "rest", "width", "excess")

# Allow slight growth in the pair count: a split may only remove constant text, leaving about as
# many pairs, before a later split reduces them.
_GROWTH_TOLERANCE = 1.1


@dataclass(frozen=True)
class EditJoin:
    """Edit-distance self-join. ``max_edits`` sets the result; ``block_size`` only affects cost.

    A bucket with more than ``block_size`` strings is oversized (``crowded``). Oversized buckets
    are split repeatedly as long as their pair count does not grow. Any that remain oversized are
    divided into blocks of that size, and each pair of blocks forms one tile.

    Variants of one text that each differ at a different position take many splits to separate. A
    bucket is flagged ``vast``, and always split again, if tiling would replicate its strings more
    than those splits would. This bounds the work per variant by its length, regardless of the
    number of variants.
    """

    max_edits: int = 2
    block_size: int = 256

    def __post_init__(self):
        if self.max_edits < 0 or self.block_size < 1:
            raise ValueError("max_edits must be at least 0, and block_size at least 1")

    def earliest_partners(self, strings: DataFrame) -> DataFrame:
        """Match each distinct ``text`` to the earliest preceding text within ``max_edits``.

        ``strings`` must have a non-null ``text``, which may contain duplicates, and a sortable
        ``label``. Each text is identified by its smallest label. Returns ``label``, ``partner``
        and their Levenshtein ``distance`` in characters. ``strings`` is scanned three times.
        """
        candidates = store(
            self._contested(strings.withColumn("hash", xxhash64("text")))
        )
        members = self._first_cut(candidates).where(
            array_contains("buckets", col("bucket"))
        )
        tiles = reduce(DataFrame.union, self._tiles(members.select(*_MEMBER_COLUMNS)))
        label_type = strings.schema["label"].dataType
        edge_schema = (
            StructType()
            .add("label", label_type)
            .add("partner", label_type)
            .add("distance", "integer")
        )
        verify = partial(
            verify_tiles,
            limit=self.max_edits,
            schema=to_arrow_schema(edge_schema.toNullable()),
        )
        return (
            tiles.join(candidates, "hash")
            .select("tile", "label", "text", "hosts")
            .repartition("tile")
            .sortWithinPartitions("tile", "label")
            .mapInArrow(verify, edge_schema.toNullable())
            .groupBy("label")
            .agg(F.min(struct("partner", "distance")).alias("earliest"))
            .select("label", "earliest.*")
        )

    def _contested(self, strings: DataFrame) -> DataFrame:
        """Return the distinct strings that share a bucket, along with those ``buckets``."""
        indexed = self._cut(_initial_bucket_members(strings, shorter_by=lit(0))).where(
            "hosts"
        )
        # The index has one row per bucket, so the join does not fan out. Materialising it lets
        # Spark split the skewed probe partitions caused by very frequent strings.
        index = store_and_clean_shuffles(
            indexed.groupBy("bucket").agg(F.min("hash").alias("first_host"))
        )
        shared_buckets = store_and_clean_shuffles(
            self._first_cut(strings)
            .join(index.hint("shuffle_hash"), "bucket")
            .where(col("hash") != col("first_host"))
            .select("bucket", explode(array("hash", "first_host")).alias("hash"))
            .groupBy("hash")
            .agg(collect_set("bucket").alias("buckets"))
        )
        return (
            BitmapFilter(shared_buckets, col("hash"))
            .keep(strings, col("hash"))
            .groupBy("hash", "text")
            .agg(F.min("label").alias("label"))
            .join(shared_buckets, "hash")
        )

    def _first_cut(self, strings: DataFrame) -> DataFrame:
        length_diffs = explode(sequence(lit(0), least("length", lit(self.max_edits))))
        return self._cut(_initial_bucket_members(strings, shorter_by=length_diffs))

    def _cut(self, members: DataFrame) -> DataFrame:
        """Explode each member into its segment buckets, removing the segment from ``rest``.

        Segment boundaries follow the bucket's indexed members, whose ``rest`` has length ``width``.
        Probes must allow for at most ``i`` edits before segment ``i`` and the remainder after it.
        """
        max_edits = self.max_edits
        n_segments = self.max_edits + 1
        segment = col("segment")
        shift = col("shift")
        width = col("width")
        probes = [
            struct(lit(i).alias("segment"), lit(offset).alias("shift"))
            for i in range(n_segments)
            for offset in range(-min(i, max_edits - i), i + 1)
        ]
        start = (width * segment / n_segments).cast("int")
        size = (width * (segment + 1) / n_segments).cast("int") - start
        position = start + shift + 1
        return (
            members.select("*", inline(array(*probes)))
            .where(F.abs(col("excess") - shift) <= max_edits - segment)
            .where(position.between(1, width + col("excess") - size + 1))
            .withColumns(
                {
                    "bucket": xxhash64(
                        "bucket", segment, substring("rest", position, size)
                    ),
                    "hosts": col("hosts") & (shift == 0),
                    "rest": overlay("rest", lit(""), position, size),
                    "width": width - size,
                }
            )
            .drop("segment", "shift")
        )

    def _tiles(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield ``tile``, ``hash`` and ``hosts`` for the buckets finalised after each split."""
        bucket_size = count("*")
        width = F.min("width")
        prev_pairs = math.inf
        n_blocks = ceil(bucket_size / self.block_size).cast("int")
        is_oversized = (n_blocks > 1) & (width > self.max_edits)
        while True:
            buckets, pair_counts = store_with_metrics(
                members.groupBy("bucket")
                .agg(
                    (bool_or("hosts") & (F.min("hash") != F.max("hash"))).alias(
                        "is_shared"
                    ),
                    (bucket_size.cast("double") * count_if("hosts")).alias("n_pairs"),
                    n_blocks.alias("n_blocks"),
                    is_oversized.alias("crowded"),
                    (is_oversized & (n_blocks > self._repeats_by_cutting(width))).alias(
                        "vast"
                    ),
                )
                .where("is_shared"),
                crowded=total(when(col("crowded"), col("n_pairs"))),
                vast=total(when(col("vast"), col("n_pairs"))),
            )
            split_flag = (
                "crowded"
                if pair_counts["crowded"] <= _GROWTH_TOLERANCE * prev_pairs
                else "vast"
            )
            if not pair_counts[split_flag]:
                yield _assign_blocks(members.join(buckets, "bucket"))
                return
            yield _assign_blocks(
                members.join(buckets.where(~col(split_flag)), "bucket")
            )
            members_to_split = lookup_join(
                members,
                buckets.where(split_flag),
                ["bucket"],
                "left_semi",
                spread_by="hash",
            )
            members = self._cut(_trim_common_affixes(store(members_to_split)))
            prev_pairs = pair_counts[split_flag]

    def _repeats_by_cutting(self, width: Column) -> Column:
        """Estimate a variant's bucket count after fully splitting a ``rest`` of length ``width``.

        At each split, every segment except the one containing the variant's edit keeps it in an
        oversized bucket, and its ``rest`` shrinks by one segment.
        """
        n_common = max(self.max_edits, 1)
        return F.pow(width / (n_common + 1), math.log(n_common, 1 + 1 / n_common))


def _initial_bucket_members(strings: DataFrame, shorter_by: Column) -> DataFrame:
    """Assign each unsplit string to the bucket for its length minus ``shorter_by``."""
    width = col("length") - col("excess")
    return (
        strings.withColumn("length", length("text"))
        .withColumn("excess", shorter_by)
        .withColumns(
            {
                "bucket": width,
                "width": width,
                "rest": col("text"),
                "hosts": col("excess") == 0,
            }
        )
    )


def _trim_common_affixes(members: DataFrame) -> DataFrame:
    """Trim each bucket's common prefix and suffix from ``rest``. This preserves edit distances."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        char_matches = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    prefix_len = least(common_prefix_length(col("rest")), F.min("width"))
    suffix_len = least(
        common_prefix_length(reverse("rest")), F.min("width") - prefix_len
    )
    affix_lengths = members.groupBy("bucket").agg(
        prefix_len.alias("head"), (prefix_len + suffix_len).alias("trimmed")
    )
    trimmed_text = substring("rest", col("head") + 1, col("width") + col("excess"))
    return (
        LookupTable.stored(affix_lengths)
        .join(members, ["bucket"], spread_by="hash")
        .withColumn("width", col("width") - col("trimmed"))
        .withColumn("rest", trimmed_text)
        .select(*_MEMBER_COLUMNS)
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its bucket and replicate it to that block's tiles."""
    block = hash_bucket("hash", col("n_blocks"))
    other_block = col("other_block")
    tile = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    return members.withColumn("other_block", block_ids).select(tile, "hash", "hosts")
