"""Streaming reports built from the shared event table, which both batch loads and streams write to."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    utc_date,
    utc_month,
)
from tillwise.ingest.events import history_feed, load_history
from tillwise.schemas import EVENTS, PURCHASE, VIEW
from tillwise.sources.changes import append_increments, build_sum_by_key_view
from tillwise.sources.inputs import event_table, stream_event_messages
from tillwise.sources.warehouse import WriteStep, Table, Warehouse
from tillwise.streaming.events import ingest_messages
from tillwise.streaming.runner import run_available_now, for_each_batch

DEFAULT_BACKFILL_TIME = datetime(2025, 6, 18, 18, 30, tzinfo=UTC)


class _ReportSpec(NamedTuple):
    event_type: str
    period_seconds: int
    divided_by: Callable[[str], Column]


_REPORT_SPECS = {
    "daily_revenue": _ReportSpec(PURCHASE, SECONDS_PER_DAY, utc_month),
    "hourly_revenue": _ReportSpec(PURCHASE, SECONDS_PER_HOUR, utc_month),
    "daily_product_views": _ReportSpec(VIEW, SECONDS_PER_DAY, utc_date),
}


def _get_report_table(warehouse: Warehouse, name: str) -> Table:
    view = build_sum_by_key_view(
        ["period_start", "product_id"], ["events", "total_revenue_cents"]
    )
    return warehouse.table(
        f"followed_{name}", _REPORT_SPECS[name].divided_by("period_start"), view
    )


def _compute_increments(events: DataFrame, spec: _ReportSpec) -> DataFrame:
    """Aggregate events per period: view counts by product, or store-wide purchase counts and revenue."""
    period_start = timestamp_seconds(
        period_number("event_timestamp", spec.period_seconds) * spec.period_seconds
    )
    is_view = lit(spec.event_type == VIEW)
    return (
        events.where(is_event_type(spec.event_type))
        .groupBy(
            period_start.alias("period_start"),
            when(is_view, col("product_id")).alias("product_id"),
        )
        .agg(
            count("*").alias("events"),
            F.sum(when(~is_view, line_cents())).alias("total_revenue_cents"),
        )
    )


def track_event_reports(warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the three ``followed_*`` tables from event table appends, with no lateness limit."""

    def process_batch(events: DataFrame, step: WriteStep) -> None:
        for name, spec in _REPORT_SPECS.items():
            append_increments(
                _get_report_table(warehouse, name),
                _compute_increments(events, spec),
                step,
            )

    return for_each_batch(
        event_table(warehouse), warehouse, "followed_reports", process_batch
    )


def followed_reports(warehouse: Warehouse) -> DataFrame:
    """Return the current rows of all three reports, with the report name in the ``report`` column."""
    reports = [
        _get_report_table(warehouse, name).read().select(lit(name).alias("report"), "*")
        for name in _REPORT_SPECS
    ]
    return convert_cents_to_currency(reduce(DataFrame.union, reports))


def live_reports_from_event_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    backfill_at: datetime = DEFAULT_BACKFILL_TIME,
) -> DataFrame:
    """Build streaming revenue and view reports that stay correct across a historical backfill.

    Ingests the messages published before ``backfill_at``, then the history, then the remaining messages, updating
    the reports from the event table after each stage. Returns the rows of all reports.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = stream_event_messages(spark, data_dir)
    event_table(warehouse).create(EVENTS)
    is_before_backfill = col("publish_time") < backfill_at

    run_available_now(
        ingest_messages(
            messages.where(is_before_backfill), warehouse, "messages_before_backfill"
        )
    )
    run_available_now(track_event_reports(warehouse))
    load_history(history_feed(data_dir), warehouse)
    run_available_now(track_event_reports(warehouse))
    run_available_now(
        ingest_messages(
            messages.where(~is_before_backfill), warehouse, "messages_after_backfill"
        )
    )
    run_available_now(track_event_reports(warehouse))
    return followed_reports(warehouse)
