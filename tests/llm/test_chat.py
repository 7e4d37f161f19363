"""Tests for conversation snapshot deduplication and rendering. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pantrylens.llm import chat
from pantrylens.llm.chat import (
    ChatTemplate,
    format_chats,
    maximal_conversations,
    render_chats,
)
from pantrylens.llm.cluster import store
from tests.llm.corpus import collect_multiset, uses_python_worker, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_keeps_only_maximal_conversations(frame, turns_per_part):
    rng = random.Random(2)
    messages = [("user", "a"), ("user", "b"), ("usera", "")]
    logs = {n: tuple(rng.choices(messages, k=rng.randint(1, 6))) for n in range(300)}
    rows = [
        (n, n % 4 + position * (n % 3 + 1), *turn)
        for n, log in logs.items()
        for position, turn in enumerate(log)
    ]
    prefixes = {log[:size] for log in logs.values() for size in range(len(log))}
    first_ids = {log: n for n, log in reversed(logs.items())}
    counts = Counter(logs.values())
    expected = Counter(
        (n, counts[log]) for log, n in first_ids.items() if log not in prefixes
    )
    turns_df = frame(rng.sample(rows, len(rows)) + rows[:100], TURN_SCHEMA)
    assert collect_multiset(maximal_conversations(turns_df, turns_per_part)) == expected


def test_renders_edge_case_turns_without_python_workers(frame, monkeypatch):
    def store_with_plan_check(df, *args):
        assert not uses_python_worker(df)
        return store(df, *args)

    monkeypatch.setattr(chat, "store", store_with_plan_check)
    rows = [
        (1, 0, "user", "Hi 😀"),
        (2, 0, "user", "Hi 😀"),
        (2, 1, "assistant", "Hello"),
        (2, 1, "assistant", "Hello"),
        (3, 5, "user", "b>"),
        (3, 5, "user", "a"),
        (3, None, None, None),
        (None, 0, "user", "lost"),
    ]
    template = ChatTemplate(opening="<", separator=":", closing=">", trailer=" ")
    formatted_df = format_chats(
        with_clashing_columns(frame(rows, TURN_SCHEMA)), template
    )
    assert not uses_python_worker(formatted_df)
    assert sorted(map(tuple, formatted_df.collect())) == [
        (2, 0, 2, "<user:Hi 😀> <assistant:Hello> ", [(23, 29)], False),
        (3, 0, 3, "<unknown:> <user:a> <user:b>> ", [], True),
    ]


def test_splits_long_conversation_into_parts_without_truncation(frame):
    texts = [f"turn {i}" for i in range(2500)] + ["long " * 200_000]
    parts_df = render_chats(
        frame([(1, n, "assistant", t) for n, t in enumerate(texts)], TURN_SCHEMA)
    )
    parts = sorted(parts_df.collect(), key=lambda row: row.part)
    assert [row.n_turns for row in parts] == [1024, 1024, 453]
    loss_texts = [row.text[start:end] for row in parts for start, end in row.loss_spans]
    assert loss_texts == [f"{text}<|im_end|>" for text in texts]
