"""Format chosen and rejected conversations as preference pairs.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of
each form its completion, with a loss mask over the characters that a model is to be trained on.

Only DataFrame functions are used, and the texts are shuffled once. Conversations with very many
turns are split into parts, so no single row or task has to hold a whole one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from hemicycle.llm.storage import store
from hemicycle.operators.joins import LookupTable

TURNS_PER_PART = 1024

_TURN_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A template for rendering conversation turns. The default is ChatML.

    A turn is rendered as ``turn_start``, its role, ``role_end``, its text, ``turn_end`` and
    ``separator``. The loss mask covers the text and ``turn_end`` of ``trained_role`` turns.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.turn_end + self.separator)
        texts = transform(
            turns, lambda turn: concat(self._header(turn), turn["text"], suffix)
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for :meth:`render` as half-open ``[start, end)`` character spans."""

        def accumulate_spans(state: Column, turn: Column) -> Column:
            start = state["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.turn_end)
            span = struct(start.alias("start"), end.alias("end"))
            extended = array_append(state["spans"], span)
            spans = when(turn["role"] == self.trained_role, extended).otherwise(
                state["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial_state = struct(lit(0), array()).cast(
            "struct<length:int,spans:array<struct<start:int,end:int>>>"
        )
        return aggregate(turns, initial_state, accumulate_spans)["spans"]

    def is_imitated_in(self, turns: Column) -> Column:
        """Check whether any role or text contains a marker that could be read as a turn boundary."""
        markers = lit(
            [marker for marker in (self.turn_start, self.turn_end) if marker.strip()]
        )
        return exists(
            turns,
            lambda turn: exists(
                markers,
                lambda marker: concat(turn["role"], turn["text"]).contains(marker),
            ),
        )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    id_col: str = "conv_id",
) -> DataFrame:
    """Build preference pairs by id from two tables of turns (id, ``turn``, ``role``, ``text``).

    Each row has the id, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask`` and ``rejected_mask``. ``is_trainable`` is true if both masks are non-empty,
    and ``has_markers`` if a turn contains a template marker. Turns belong to the common prefix
    only if their number, role and text all match.

    Most pairs produce a single row, part 0. A pair with more than ``turns_per_part`` distinct turns
    is split into rows of up to that many, and each of its three texts is the concatenation of its
    parts. Masks and flags are then per part.

    A null text is treated as empty, and a null role as ``template.missing_role``. Turns are sorted
    by number (nulls first), role and text, and duplicate rows are dropped. Ids are matched
    null-safely. A missing side has no turns, which leaves the prompt empty; identical sides leave
    both completions empty. Other columns are ignored, and empty inputs give an empty result.
    """
    turns = _normalise_turns(chosen, id_col, template, True).union(
        _normalise_turns(rejected, id_col, template, False)
    )
    turn = struct(*_TURN_COLUMNS)
    side_filters = {"chosen": col("is_chosen"), "rejected": ~col("is_chosen")}
    pairs = (
        _with_parts(turns, turns_per_part)
        .groupBy("id", "part", "is_after_fork")
        .agg(
            *(
                sort_array(collect_set(when(is_on_side, turn))).alias(side)
                for side, is_on_side in side_filters.items()
            )
        )
    )
    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = array_position(array_append(turn_matches, False), False) - 1
    n_prompt = col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt + 1, size(side)) for side in side_filters
    }
    return (
        pairs.withColumn(
            "n_prompt_turns",
            when(col("is_after_fork"), 0).otherwise(prefix_length).cast("int"),
        )
        .select(
            col("id").alias(id_col),
            "part",
            n_prompt,
            template.render(F.slice("chosen", 1, n_prompt)).alias("prompt"),
            *(
                template.render(completion).alias(side)
                for side, completion in completions.items()
            ),
            *(
                template.mask(completion).alias(f"{side}_mask")
                for side, completion in completions.items()
            ),
            template.is_imitated_in(concat("chosen", completions["rejected"])).alias(
                "has_markers"
            ),
        )
        .withColumn(
            "is_trainable", least(size("chosen_mask"), size("rejected_mask")) > 0
        )
    )


def _normalise_turns(
    turns: DataFrame, id_col: str, template: ChatTemplate, is_chosen: bool
) -> DataFrame:
    return turns.select(
        col(id_col).alias("id"),
        col("turn").cast("bigint"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(is_chosen).alias("is_chosen"),
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and ``is_after_fork``, true if the sides diverge in an earlier part."""
    unsplit_turns = turns.withColumns(
        {"part": lit(0).cast("bigint"), "is_after_fork": lit(False)}
    )
    long_pairs = LookupTable.stored(
        turns.groupBy("id").count().filter(col("count") > turns_per_part).select("id")
    )
    if long_pairs.table.isEmpty():
        return unsplit_turns
    short_pair_turns = long_pairs.join(
        unsplit_turns, ["id"], "left_anti", spread_by="text"
    )
    long_pair_turns = long_pairs.join(turns, ["id"], "left_semi", spread_by="text")
    return short_pair_turns.union(
        _split_into_parts(long_pair_turns, turns_per_part).select(
            *short_pair_turns.columns
        )
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    merged = turns.groupBy("id", *_TURN_COLUMNS).agg(
        collect_set("is_chosen").alias("sides")
    )
    with_part = _with_positions(merged).withColumn(
        "part", floor(col("position") / turns_per_part)
    )
    first_divergence = (
        with_part.filter(size("sides") == 1)
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    return (
        LookupTable.stored(first_divergence)
        .join(with_part, ["id"], "left", spread_by="position")
        .withColumn("is_chosen", explode("sides"))
        .withColumn("is_after_fork", coalesce(col("part") > col("fork"), lit(False)))
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its pair, without a window over a whole pair.

    Turns are sorted globally and numbered within each partition, then offset by the number of the
    same pair's turns in preceding partitions.
    """
    index_columns = {
        "task": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    numbered = store(turns.orderBy("id", *_TURN_COLUMNS).withColumns(index_columns))
    n_preceding = F.sum("n_turns").over(Window.partitionBy("id").orderBy("task")) - col(
        "n_turns"
    )
    offsets = (
        numbered.groupBy("id", "task")
        .agg(count("*").alias("n_turns"), F.min("serial").alias("first_serial"))
        .select("id", "task", (n_preceding - col("first_serial")).alias("shift"))
    )
    with_offsets = LookupTable.stored(offsets).join(
        numbered, ["id", "task"], spread_by=None
    )
    return with_offsets.withColumn("position", col("serial") + col("shift"))
