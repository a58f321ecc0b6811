"""Tests for reconstructing and formatting conversations from chat event logs. All chat turns are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import table, with_conflicting_columns
from tillwise.llm.chat import (
    EVENT_SCHEMA,
    ChatTemplate,
    format_conversations,
    parse_turns,
    reconstruct_messages,
    extract_trainable_text,
)

INST_TEMPLATE = ChatTemplate("<s>[INST]", "[/INST]", "</s>")


def _replay_events(events: list[tuple]) -> dict[tuple, str]:
    messages: dict[tuple, str | None] = {}
    for conv_id, turn, message_id, _, event_type, _, text in sorted(set(events)):
        prev_text = messages.get(key := (conv_id, turn, message_id), "")
        messages[key] = {
            "delete": None,
            "delta": None if prev_text is None else prev_text + text,
        }.get(event_type, text)
    return {key: text for key, text in messages.items() if text is not None}


def test_reconstruction_matches_replay_with_out_of_order_and_duplicate_events(spark):
    rng = random.Random(0)
    event_types = ["create", "edit", "regenerate", "delete", *["delta"] * 6]
    events = [
        (
            rng.randrange(9),
            rng.randrange(7),
            rng.randrange(2),
            seq,
            rng.choice(event_types),
            "user",
            rng.choice("abc"),
        )
        for seq in range(700)
    ]
    events_df = table(spark, EVENT_SCHEMA, rng.sample([*events, *events[::3]], k=934))
    messages = reconstruct_messages(events_df, turns_per_part=2).collect()
    assert {
        (row.conv_id, row.turn, row.message_id): row.text for row in messages
    } == _replay_events(events)


def test_formats_conversation_with_loss_mask(spark):
    events = [
        (7, 0, 0, 1, "create", "user", "Helo"),
        (7, 1, 0, 2, "create", "assistant", "Go away"),
        (7, 0, 0, 3, "edit", None, "Hi \U0001f600"),
        (7, 1, 0, 4, "regenerate", None, None),
        (7, 1, 0, 5, "delta", None, "Use "),
        (7, 1, 0, 6, "delta", None, "</s>"),
    ]
    (example,) = format_conversations(
        table(spark, EVENT_SCHEMA, events), INST_TEMPLATE
    ).collect()
    assert (
        example.text
        == "<s>[INST]user[/INST]Hi \U0001f600</s><s>[INST]assistant[/INST]Use <\\/s></s>"
    )
    assert [
        example.text[start : start + length] for start, length in example.loss_spans
    ] == ["Use <\\/s>"]


@pytest.mark.parametrize("template", [ChatTemplate(), INST_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    tokens = [
        *template[:3],
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "|",
        "[",
        "s>",
        "\n",
        "$1",
        "é",
        "\U0001f600",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(300)
    ]
    events_df = table(
        spark,
        EVENT_SCHEMA,
        [(1, turn, 0, turn, "create", *message) for turn, message in enumerate(turns)],
    )
    text, spans = col("text"), col("loss_spans")
    examples_df = format_conversations(events_df, template, turns_per_part=64).orderBy(
        "part"
    )
    parts = examples_df.select(
        parse_turns(text, template), extract_trainable_text(text, spans), "n_turns"
    ).collect()
    assert [part.n_turns for part in parts] == [64, 64, 64, 64, 44]
    assert [tuple(turn) for part in parts for turn in part[0]] == turns
    assert "".join(part[1] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_handles_edge_cases_and_empty_input(spark):
    events = [
        (None, None, None, None, "create", None, None),
        (1, 0, 0, 1, "delta", "user", "!"),
        (1, 0, 0, 1, "edit", "user", "b" * 10**6),
        (1, 0, 0, 1, "edit", "user", "a"),
        (1, 0, 0, None, "edit", "user", "first"),
        (1, 0, 0, 2, None, "user", "ignored"),
        (2, 0, 0, 1, "delete", "user", None),
    ]
    events_df = with_conflicting_columns(
        table(spark, EVENT_SCHEMA, events)
    ).withColumns({"part": lit("x"), "event": lit("x")})
    texts = {
        row.conv_id: row.text
        for row in format_conversations(events_df, INST_TEMPLATE).collect()
    }
    assert texts == {
        None: "<s>[INST][/INST]</s>",
        1: f"<s>[INST]user[/INST]{'b' * 10**6}!</s>",
    }
    assert format_conversations(events_df.limit(0)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    format_conversations(
        table(spark, EVENT_SCHEMA, [(1, 0, 0, 0, "create", "user", "a")])
    ).explain()
    assert re.findall("Exchange|Python", capsys.readouterr().out) == ["Exchange"]
