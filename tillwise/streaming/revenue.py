"""Streaming revenue aggregations. Late purchases update their event-time period, with no lateness limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, window
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type, sum_or_zero, sum_columns
from tillwise.functions.money import convert_cents_to_currency, line_cents
from tillwise.functions.utc import utc_date, utc_month
from tillwise.ingest.quarantine import quarantine_invalid_records
from tillwise.plans.categories import with_category
from tillwise.plans.revenue import daily_revenue_table, hourly_revenue_table
from tillwise.schemas import PURCHASE
from tillwise.sources.event_json import decode_events
from tillwise.sources.inputs import (
    Stream,
    read_products,
    stream_event_messages,
    stream_events,
)
from tillwise.sources.merges import merge_aggregates, consolidate, filter_new_rows
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import WriteStep, Warehouse
from tillwise.streaming.runner import (
    run_available_now,
    for_each_batch,
    start_with_small_state,
    upsert_updates,
    await_termination,
)

HOURLY_REVENUE = "live_hourly_revenue"
DAILY_REVENUE = "live_daily_revenue"
SLIDING_REVENUE = "live_category_revenue"


def _revenue_aggregates() -> list[Column]:
    return [
        F.sum(line_cents()).alias("total_revenue_cents"),
        count("*").alias("purchases"),
    ]


def _aggregate_hourly_revenue(events: DataFrame) -> DataFrame:
    return convert_cents_to_currency(
        events.where(is_event_type(PURCHASE))
        .groupBy(window("event_timestamp", "1 hour"))
        .agg(*_revenue_aggregates())
        .selectExpr("window.start as sale_hour", "total_revenue_cents", "purchases")
    )


def track_hourly_revenue(events: Stream, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the hourly totals changed by each micro-batch.

    The state store holds one row per hour, so start it with :func:`tillwise.streaming.runner.start_with_small_state`.
    When the source is a warehouse table, the stored hourly totals are the only state.
    """
    table = hourly_revenue_table(warehouse, HOURLY_REVENUE)
    if isinstance(events, DataFrame):
        return upsert_updates(
            _aggregate_hourly_revenue(events),
            warehouse,
            HOURLY_REVENUE,
            table,
            ["sale_hour"],
        )

    def process_batch(hourly_totals: DataFrame, step: WriteStep) -> None:
        revenue = expr("round(sum(total_revenue), 2) as total_revenue")
        merge_aggregates(
            table,
            hourly_totals,
            ["sale_hour"],
            [revenue, *sum_columns("purchases")],
            step,
        )

    return for_each_batch(
        events, warehouse, HOURLY_REVENUE, process_batch, _aggregate_hourly_revenue
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream hourly revenue and purchase counts, matching the batch results for the events processed so far."""
    warehouse = Warehouse(spark, warehouse_dir)
    writer = track_hourly_revenue(stream_events(spark, data_dir), warehouse)
    await_termination(start_with_small_state(writer.trigger(availableNow=True), spark))
    return warehouse.table(HOURLY_REVENUE).read()


def _decode_purchases(messages: DataFrame, text: str) -> DataFrame:
    return decode_events(messages, text).where(
        is_event_type(PURCHASE) | isnotnull("reject_reason")
    )


def track_daily_revenue(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add purchases from raw messages to daily totals, deduplicating on event ID, timestamp, price and quantity."""
    dedup_keys = ["event_id", "event_timestamp", "sale_price", "quantity"]
    revenue_table = daily_revenue_table(warehouse, DAILY_REVENUE)
    seen_purchases = warehouse.table(
        f"{DAILY_REVENUE}_purchases", partition_by=utc_date()
    )
    dead_letters = warehouse.table(f"{DAILY_REVENUE}_dead_letters")

    def process_batch(batch: DataFrame, step: WriteStep) -> None:
        purchases = quarantine_invalid_records(
            batch, "payload", _decode_purchases, dead_letters, step
        )
        new_purchases = materialize(
            filter_new_rows(
                seen_purchases, purchases.select(*dedup_keys).distinct(), dedup_keys
            )
        )
        increments = new_purchases.groupBy(utc_date().alias("sale_date")).agg(
            *_revenue_aggregates()
        )
        # Write totals before marking purchases as seen, or a retried batch could drop uncounted ones as duplicates.
        merge_aggregates(
            revenue_table,
            increments,
            ["sale_date"],
            sum_columns("total_revenue_cents", "purchases"),
            step,
        )
        seen_purchases.append(new_purchases, step)
        consolidate(seen_purchases)

    return for_each_batch(messages, warehouse, DAILY_REVENUE, process_batch)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream daily revenue and purchase counts from raw messages, ignoring duplicate deliveries."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_daily_revenue(stream_event_messages(spark, data_dir), warehouse)
    )
    return convert_cents_to_currency(warehouse.table(DAILY_REVENUE).read())


def track_category_revenue(
    events: Stream,
    products: DataFrame,
    warehouse: Warehouse,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Update sliding-window sales per category. ``window_duration`` must be a multiple of ``slide_duration``.

    Products are joined inside each micro-batch, where Spark can split partitions skewed by bestsellers; a streaming
    plan cannot. Purchases are pre-aggregated per slide, so only a few totals are expanded into overlapping windows.
    """
    revenue_table = warehouse.table(
        SLIDING_REVENUE, partition_by=utc_month("window_start")
    )
    keys = ["window_start", "category", "window_end"]
    aggregates = sum_columns("purchases", "units_sold", "total_revenue_cents")

    def process_batch(batch: DataFrame, step: WriteStep) -> None:
        increments = (
            with_category(batch, products)
            .groupBy(
                "category",
                window("event_timestamp", slide_duration)["start"].alias("slide_start"),
            )
            .agg(
                count("*").alias("purchases"),
                sum_or_zero("quantity").alias("units_sold"),
                sum_or_zero(line_cents()).alias("total_revenue_cents"),
            )
            .withColumn(
                "window", window("slide_start", window_duration, slide_duration)
            )
            .selectExpr("*", "window.start as window_start", "window.end as window_end")
            .groupBy(*keys)
            .agg(*aggregates)
        )
        merge_aggregates(revenue_table, increments, keys, aggregates, step)

    def select_purchases(df: DataFrame) -> DataFrame:
        return df.where(is_event_type(PURCHASE)).select(
            "event_timestamp", "product_id", "sale_price", "quantity"
        )

    return for_each_batch(
        events, warehouse, SLIDING_REVENUE, process_batch, select_purchases
    )


def stream_category_sliding_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream sales per category in 60-minute windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_category_revenue(
            stream_events(spark, data_dir), read_products(spark, data_dir), warehouse
        )
    )
    return convert_cents_to_currency(warehouse.table(SLIDING_REVENUE).read())
