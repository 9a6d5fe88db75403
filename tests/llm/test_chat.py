"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest

from quotemill.llm.chat import format_chats
from tests.llm.support import make_corpus_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_rendered_chats(spark, rows, **options):
    chats = {}
    for part in (
        format_chats(make_corpus_df(spark, rows, TURN_SCHEMA), **options)
        .orderBy("part")
        .collect()
    ):
        chats[part.conv_id] = chats.get(part.conv_id, "") + part.text
    return chats


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    chats = [
        [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 5))]
        for _ in range(150)
    ]
    rows = [
        (conv_id, conv_id % 3 - 1 + turn_index * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    expected = {
        chats.index(chat): "".join(f"{role}:{text};" for role, text in chat)
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    rng.shuffle(rows)
    assert (
        collect_rendered_chats(
            spark, rows, turn_format="%s:%s;", turns_per_part=turns_per_part
        )
        == expected
    )


def test_default_format_is_chatml(spark):
    rows = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "100%s")]
    assert collect_rendered_chats(spark, rows) == {
        2: "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n100%s<|im_end|>\n"
    }


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "u", "last"),
        (1, 5, "u", "b"),
        (1, 5, "u", "a"),
        (1, 5, "u", "a"),
        (1, 0, None, None),
        (None, 0, "u", "orphan"),
        (2, None, "u", "z" * 1_000_000),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    assert collect_rendered_chats(spark, rows, turn_format="%s:%s;") == {
        1: "unknown:;u:a;u:b;u:last;",
        2: f"u:{'z' * 1_000_000};",
        3: "ab:c;",
        4: "a:bc;",
    }


def test_splits_long_conversation_with_null_turn_numbers(spark):
    rows = [(1, n if n < 500 else None, "u", str(n)) for n in range(1000)]
    parts = format_chats(
        make_corpus_df(spark, rows, TURN_SCHEMA), turns_per_part=50
    ).collect()
    assert sum(part.n_turns for part in parts) == 1000
    assert max(part.n_turns for part in parts) < 150


def test_handles_empty_input(spark):
    assert collect_rendered_chats(spark, []) == {}
