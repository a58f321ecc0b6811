"""Quarantine invalid records so that they neither fail a load nor get silently dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tillwise.schemas import EVENTS, WIRE_EVENT
from tillwise.sources.event_json import decode_events
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import WriteStep, Table

# Takes records and the name of their text column, and adds the decoded columns and a reject_reason.
Decoder = Callable[[DataFrame, str], DataFrame]


def append_rejects(
    decoded: DataFrame, records: DataFrame, rejects: Table, step: WriteStep
) -> None:
    """Append invalid records with their reject reason, excluding internal columns prefixed with ``_``."""
    columns = [name for name in records.columns if not name.startswith("_")]
    rejects.append(
        decoded.where("reject_reason is not null")
        .select(*columns, "reject_reason")
        .hint("rebalance"),
        step,
    )


def quarantine_invalid_records(
    records: DataFrame, text_col: str, decode: Decoder, rejects: Table, step: WriteStep
) -> DataFrame:
    """Decode ``text_col`` once, append invalid records to ``rejects`` with their reason, and return the valid ones."""
    is_rejected = isnotnull("reject_reason")
    decoded = materialize(
        decode(records, text_col).withColumn(text_col, when(is_rejected, col(text_col)))
    )
    append_rejects(decoded, records, rejects, step)
    return decoded.where(~is_rejected).drop(text_col, "reject_reason")


def append_events(
    records: DataFrame,
    text_col: str,
    received_at: Column,
    events: Table,
    rejects: Table,
    step: WriteStep,
) -> int:
    """Append valid JSON records to ``events`` and invalid ones to ``rejects``. Return the number of events appended.

    Records are decoded and staged in a single pass. Invalid records have no date, so they land in a separate partition
    that is excluded from the event table.
    """
    if events.has_taken(step):
        return 0
    is_valid = isnull("reject_reason")
    staged = events.stage(
        decode_events(records, text_col).select(
            *[when(is_valid, col(name)).alias(name) for name in WIRE_EVENT.names],
            received_at.alias("received_at"),
            when(~is_valid, struct(*records.columns, "reject_reason")).alias(
                "rejected"
            ),
        )
    )
    rejects.append(staged.unplaced.select("rejected.*"), step)
    return events.append_staged(staged, EVENTS, step).rows
