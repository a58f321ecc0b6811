"""Reconstruct chat messages from event logs of streamed deltas, edits and regenerations, and apply a chat template.

A log has one row per event and follows :data:`EVENT_SCHEMA`. A message is keyed by its conversation, its ``turn`` and a
``message_id`` that orders messages within a turn; ``seq`` orders its events. The log is shuffled once, by conversation,
with long conversations split into parts of a bounded number of turns. Only built-in expressions are used.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    first,
    lag,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from tillwise.llm.texts import null_to_empty

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"

# A delta appends to the message text, a delete removes the message, and all other kinds reset it to the event's text.
CREATE, DELTA, EDIT, REGENERATE, DELETE = _KINDS = (
    "create",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]


class ChatTemplate(NamedTuple):
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Each marker contains a ``reserved`` string. Reserved strings in a role or text are escaped by inserting a backslash
    after their first character, and backslashes are doubled. Content therefore cannot be mistaken for a marker, and
    :func:`unescape_text` restores it exactly.
    """

    start: str = "<|start_header_id|>"
    separator: str = "<|end_header_id|>\n\n"
    end: str = "<|eot_id|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def escaped(self, text: Column | str) -> Column:
        escape_pattern = "|".join(re.escape(token) for token in ("\\", *self.reserved))
        return regexp_replace(text, f"(?s)(?={escape_pattern})(.)", r"$1\\")


def unescape_text(text: Column) -> Column:
    """Reverse the escaping applied by a chat template."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def reconstruct_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with the conversation ``part`` containing its turn.

    The text is that of the latest non-delta event followed by all subsequent deltas, and the role is the latest
    non-null one. A message is dropped if its latest non-delta event is a delete. One with only deltas starts empty.

    Events may arrive out of order, and redelivered events are deduplicated. Ties on ``seq`` are broken by applying
    deltas last, then by kind, text and role; a null ``seq`` sorts first. Events with a null or unknown kind are
    ignored. Null texts and roles become empty strings, null IDs and turns are valid key values, and other columns are
    dropped.
    """
    events = events.select(
        "conv_id",
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    events = events.where(col("kind").isin(*_KINDS)).withColumn(
        "part", expr(f"turn div {turns_per_part}")
    )

    event = struct(
        "seq", (col("kind") == DELTA).alias("is_delta"), "kind", "text", "role"
    )
    latest_first_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(desc("event"))
    later_events_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned_events = events.select(
        *_MESSAGE_KEYS, event.alias("event")
    ).repartition(*_PART_KEYS)
    flagged_events = partitioned_events.withColumns(
        {
            "is_superseded": count_if(~col("event.is_delta")).over(later_events_window)
            > 0,
            "is_redelivery": lag("event")
            .over(latest_first_window)
            .eqNullSafe(col("event")),
            "role": first("event.role", ignorenulls=True).over(all_events_window),
        }
    )
    messages = (
        flagged_events.where("not is_superseded and not is_redelivery")
        .groupBy(*_MESSAGE_KEYS, "role")
        .agg(sort_array(collect_list("event")).alias("events"))
    )
    return messages.where(col("events")[0].kind != DELETE).select(
        *_MESSAGE_KEYS,
        null_to_empty("role").alias("role"),
        concat_ws("", "events.text").alias("text"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render one training example per ``conv_id`` and ``part``, with ``n_turns``, ``text`` and ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length`` in code points, and covers exactly the text of one turn by the
    trained role. Concatenating the parts in order (nulls last) gives the full conversation; nothing is truncated.
    Messages come from :func:`reconstruct_messages` and are ordered by turn and message ID (null IDs first). Empty logs
    and conversations with no remaining messages produce no rows.
    """
    header = concat(
        lit(template.start), template.escaped("role"), lit(template.separator)
    )
    turns = reconstruct_messages(events, turns_per_part).select(
        *_MESSAGE_KEYS,
        "role",
        header.alias("header"),
        template.escaped("text").alias("body"),
    )
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "message_id")
    body_end = F.sum(length("header") + length("body") + len(template.end)).over(
        turn_window
    ) - len(template.end)
    span = struct(
        (body_end - length("body")).cast("int").alias("start"),
        length("body").alias("length"),
    )
    turns = turns.withColumns(
        {
            "rendered": concat("header", "body", lit(template.end)),
            "span": when(col("role") == template.trained_role, span),
        }
    )
    rendered_turns = sort_array(
        collect_list(struct("turn", "message_id", "rendered"))
    ).rendered
    return turns.groupBy(*_PART_KEYS).agg(
        count("*").alias("n_turns"),
        concat_ws("", rendered_turns).alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a rendered example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (
            split_part(turn, lit(template.separator), lit(part_num))
            for part_num in (1, 2)
        )
        role = substr(header, lit(len(template.start) + 1))
        return struct(
            unescape_text(role).alias("role"), unescape_text(body).alias("text")
        )

    return transform(array_remove(split(text, re.escape(template.end)), ""), parse_turn)


def extract_trainable_text(text: Column, loss_spans: Column) -> Column:
    """Unescape the text in an example's loss spans and concatenate it without a separator."""
    return concat_ws(
        "",
        transform(
            loss_spans,
            lambda span: unescape_text(substr(text, span.start + 1, span.length)),
        ),
    )
