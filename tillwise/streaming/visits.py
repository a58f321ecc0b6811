"""Streaming sessionization: group each user's events into visits using a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import period_number, add_seconds, seconds_between, utc_date
from tillwise.schemas import PURCHASE
from tillwise.sources.changes import CURRENT_ROWS_VIEW, apply_row_changes
from tillwise.sources.inputs import Stream, stream_events
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import WriteStep, Table, Warehouse
from tillwise.streaming.runner import run_available_now, for_each_batch

USER_VISITS = "user_visits"


def _visit_bounds_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _build_partial_visits(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events by user and tumbling window of ``gap_seconds``. Each group always belongs to a single visit."""
    return (
        events.withColumns(
            {"started_at": col("event_timestamp"), "ended_at": col("event_timestamp")}
        )
        .groupBy(
            "user_id", period_number("event_timestamp", gap_seconds).alias("stretch")
        )
        .agg(
            *_visit_bounds_aggregates(),
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            sum_or_zero(line_cents(), is_event_type(PURCHASE)).alias("revenue_cents"),
        )
        .drop("stretch")
    )


def _merge_visits(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial and existing visits that overlap or are at most ``gap_seconds`` apart.

    The input is pre-aggregated, so each user's window partition is bounded by the time range, not the event count.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "follows_gap", seconds_between(max_previous_end, "started_at") > gap_seconds
        )
        .withColumn("visit", count_if("follows_gap").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            *_visit_bounds_aggregates(),
            *sum_columns("events", "purchases", "revenue_cents"),
        )
        .drop("visit")
    )


def _find_mergeable_visits(
    table: Table, partial_visits: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored visits that could merge with ``partial_visits``."""
    earliest_end = add_seconds(F.min("started_at"), -gap_seconds)
    first_day = partial_visits.agg(utc_date(earliest_end).cast("string")).first()[0]
    stored_visits = table.read(
        [day for day in table.partitions() if first_day and day >= first_day]
    )
    activity_ranges = (
        partial_visits.groupBy("user_id")
        .agg(*_visit_bounds_aggregates())
        .toDF("active_user", "active_from", "active_to")
    )
    join_condition = (
        (col("user_id") == col("active_user"))
        & (seconds_between("ended_at", "active_from") <= gap_seconds)
        & (seconds_between("active_to", "started_at") <= gap_seconds)
    )
    return stored_visits.join(activity_ranges, join_condition, "left_semi")


def track_visits(
    events: Stream, warehouse: Warehouse, gap_seconds: int = 1800
) -> DataStreamWriter:
    """Incrementally update the ``user_visits`` table.

    A gap of exactly ``gap_seconds`` does not split a visit. A late event may merge two existing visits.
    """
    table = warehouse.table(USER_VISITS, utc_date("ended_at"), CURRENT_ROWS_VIEW)

    def process_batch(batch: DataFrame, step: WriteStep) -> None:
        partial_visits = _build_partial_visits(batch, gap_seconds)
        superseded_visits = None
        if table.exists():
            partial_visits = materialize(partial_visits)
            superseded_visits = materialize(
                _find_mergeable_visits(table, partial_visits, gap_seconds)
            )
            partial_visits = partial_visits.unionByName(superseded_visits)
        apply_row_changes(
            table, _merge_visits(partial_visits, gap_seconds), superseded_visits, step
        )

    def select_signed_in_events(df: DataFrame) -> DataFrame:
        columns = ["user_id", "event_timestamp", "event_type", "sale_price", "quantity"]
        return df.where("user_id is not null").select(*columns)

    return for_each_batch(
        events, warehouse, USER_VISITS, process_batch, select_signed_in_events
    )


def stream_user_visits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the event stream into user visits, split on gaps of over 30 minutes rather than by session ID.

    Returns all visits, including those that may still be open.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(track_visits(stream_events(spark, data_dir), warehouse))
    return convert_cents_to_currency(warehouse.table(USER_VISITS).read())
