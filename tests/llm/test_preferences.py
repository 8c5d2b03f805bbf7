"""Tests comparing preference pairs with a pure-Python reference. All conversations are synthetic."""

import random
from itertools import takewhile

import pytest

from hemicycle.llm.preferences import ChatTemplate, format_preferences
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import has_native_plan, generate_text, with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_preference_dfs(spark, chosen, rejected):
    return (
        with_clashing_columns(create_local_df(spark, turns, TURN_SCHEMA))
        for turns in (chosen, rejected)
    )


def sorted_turns(turns: list[tuple], conv_id) -> list[tuple]:
    distinct_turns = {
        (n, role or "unknown", text or "")
        for key, n, role, text in turns
        if key == conv_id
    }
    return sorted(
        distinct_turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )


def render_chatml(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)


def test_formats_pair_with_custom_template(spark, capsys):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 𝔸")]
    chosen = [
        *prompt_turns,
        (1, 2, "bot", "Hello"),
        (1, 3, "user", "Bye"),
        (1, 4, "bot", "Bye"),
    ]
    rejected = [*prompt_turns, (1, 2, "bot", "No]"), (1, 3, "user", "Bye")]
    template = ChatTemplate("[", ":", "]", " ", trained_role="bot")
    pairs_df = format_preferences(
        *make_preference_dfs(spark, chosen, rejected), template
    )
    assert collect_records(pairs_df) == [
        {
            "conv_id": 1,
            "part": 0,
            "n_prompt_turns": 2,
            "prompt": "[system:Be brief.] [user:Hi 𝔸] ",
            "chosen": "[bot:Hello] [user:Bye] [bot:Bye] ",
            "rejected": "[bot:No]] [user:Bye] ",
            "chosen_mask": [{"start": 5, "end": 11}, {"start": 28, "end": 32}],
            "rejected_mask": [{"start": 5, "end": 9}],
            "has_markers": True,
            "is_trainable": True,
        }
    ]
    assert has_native_plan(pairs_df, capsys)


@pytest.mark.parametrize("turns_per_part", [1024, 16])
def test_prompt_and_completion_reconstruct_each_conversation(spark, turns_per_part):
    rng = random.Random(18)
    turn_counts = {
        None: 4,
        1: 300,
        2: 300,
        **{conv_id: rng.randint(1, 8) for conv_id in range(3, 40)},
    }
    chosen = [
        (conv_id, i, ("user", "assistant")[i % 2], generate_text(rng, 3, "cc"))
        for conv_id, n_turns in turn_counts.items()
        for i in range(n_turns)
    ]
    diverges_at = {
        conv_id: rng.randrange(n_turns + 1) for conv_id, n_turns in turn_counts.items()
    } | {2: 300}
    rejected = [
        (*turn[:3], "other") if turn[1] == diverges_at[turn[0]] else turn
        for turn in chosen
    ]
    edge_cases = [
        (40, None, "user", "x"),
        (40, 1, None, None),
        (40, 1, "assistant", "é" * 100_000),
    ]
    chosen += [
        *edge_cases,
        *edge_cases,
        (41, 0, "assistant", ""),
        (3, 9, "assistant", "more"),
    ]
    rejected += [*edge_cases[:2], (42, 0, "user", "only here")]
    tied_turns = [(43, 0, "user", f"remark {i}") for i in range(60)]
    chosen, rejected = chosen + tied_turns, rejected + tied_turns[:-1]
    rng.shuffle(rejected)

    pairs_df = format_preferences(
        *make_preference_dfs(spark, chosen, rejected), turns_per_part=turns_per_part
    )
    parts_by_conv = plain.group_rows(
        sorted(collect_records(pairs_df), key=lambda row: row["part"]), "conv_id"
    )
    assert parts_by_conv.keys() == {*turn_counts, 40, 41, 42, 43}
    for conv_id, parts in parts_by_conv.items():
        turns_by_side = {
            "chosen": sorted_turns(chosen, conv_id),
            "rejected": sorted_turns(rejected, conv_id),
        }
        common_prefix = [
            a
            for a, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(*turns_by_side.values())
            )
        ]
        assert "".join(part["prompt"] for part in parts) == render_chatml(common_prefix)
        assert all(part["n_prompt_turns"] <= turns_per_part for part in parts)
        for side, turns in turns_by_side.items():
            completion = turns[len(common_prefix) :]
            assert "".join(part[side] for part in parts) == render_chatml(completion)
            masked = [
                p[side][s["start"] : s["end"]] for p in parts for s in p[f"{side}_mask"]
            ]
            assert masked == [
                f"{text}<|im_end|>"
                for _, role, text in completion
                if role == "assistant"
            ]


def test_handles_identical_conversations_and_empty_input(spark):
    turns = [(1, 0, "assistant", "same")]
    pairs_df = format_preferences(*make_preference_dfs(spark, turns, turns))
    assert_same_rows(
        pairs_df.select("chosen", "rejected", "is_trainable"), [("", "", False)]
    )
    assert format_preferences(*make_preference_dfs(spark, [], [])).isEmpty()
