"""Streaming event ingestion, either raw (including redeliveries) or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.utc import utc_date
from tillwise.ingest.events import deduplicate_deliveries
from tillwise.ingest.quarantine import append_events
from tillwise.schemas import WIRE_EVENT
from tillwise.sources.event_json import decode_events
from tillwise.sources.inputs import (
    Stream,
    event_table,
    stream_event_messages,
    stream_events,
)
from tillwise.sources.merges import consolidate, insert_missing
from tillwise.sources.warehouse import WriteStep, Warehouse
from tillwise.streaming.runner import run_available_now, for_each_batch

CLEAN_EVENTS = "clean_events"

# Compact a daily partition once it reaches this many folders, to bound the number of folders listed in each commit.
_MAX_FOLDERS_PER_DAY = 64


def extract_valid_events(messages: DataFrame) -> DataFrame:
    """Decode valid messages into events, so any of the streaming jobs can consume a topic directly."""
    valid_events = decode_events(messages, "payload").where("reject_reason is null")
    return valid_events.selectExpr(*WIRE_EVENT.names, "publish_time as received_at")


def ingest_messages(
    messages: DataFrame, warehouse: Warehouse, name: str = "message_ingest"
) -> DataStreamWriter:
    """Append valid messages, including redeliveries, to the event table and route invalid ones to ``dead_letters``.

    Progress is tracked by ``name``, so it must be unique for each source that writes to the warehouse.
    """
    events = event_table(warehouse)
    dead_letters = warehouse.table("dead_letters")

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        append_events(
            batch_df, "payload", col("publish_time"), events, dead_letters, step
        )
        for table in (events, dead_letters):
            consolidate(table, _MAX_FOLDERS_PER_DAY)

    return for_each_batch(messages, warehouse, name, write_batch)


def event_stream_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode the message stream into the event table and return that table.

    An event's ``received_at`` is its message's publish time. Invalid messages are written to ``dead_letters``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        ingest_messages(stream_event_messages(spark, data_dir), warehouse)
    )
    return event_table(warehouse).read()


def deduplicate_events(events: Stream, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first occurrence of each event to the clean table, dropping duplicates however late they arrive.

    The table itself serves as the deduplication state. Duplicates share a timestamp, so each batch is checked only
    against the ``event_id`` column of the date partitions it affects.
    """
    clean_table = warehouse.table(CLEAN_EVENTS, partition_by=utc_date())

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        insert_missing(
            clean_table,
            deduplicate_deliveries(batch_df).drop("deliveries"),
            ["event_id"],
            step,
        )
        consolidate(clean_table, _MAX_FOLDERS_PER_DAY)

    return for_each_batch(events, warehouse, CLEAN_EVENTS, write_batch)


def stream_event_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return a deduplicated copy of the event table."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(deduplicate_events(stream_events(spark, data_dir), warehouse))
    return warehouse.table(CLEAN_EVENTS).read()
