"""Streaming daily product view counts and the trending score derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.measures import is_event_type
from tillwise.plans.trending import count_daily_views, score_trends
from tillwise.schemas import VIEW
from tillwise.sources.changes import append_increments, build_sum_by_key_view
from tillwise.sources.inputs import Stream, read_products, stream_events
from tillwise.sources.warehouse import WriteStep, Warehouse
from tillwise.streaming.runner import run_available_now, for_each_batch

DAILY_VIEWS = "live_daily_views"


def track_daily_views(events: Stream, warehouse: Warehouse) -> DataStreamWriter:
    """Add each micro-batch's views to the stored counts by event date, with no lateness limit."""
    counts_table = warehouse.table(
        DAILY_VIEWS,
        col("view_date"),
        build_sum_by_key_view(["view_date", "product_id"], ["view_count"]),
    )

    def process_batch(batch: DataFrame, step: WriteStep) -> None:
        append_increments(counts_table, count_daily_views(batch), step)

    def select_views(df: DataFrame) -> DataFrame:
        return df.where(is_event_type(VIEW)).select(
            "event_timestamp", "event_type", "product_id"
        )

    return for_each_batch(events, warehouse, DAILY_VIEWS, process_batch, select_views)


def stream_daily_product_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream daily view counts per product, including unknown and null product IDs."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(track_daily_views(stream_events(spark, data_dir), warehouse))
    return warehouse.table(DAILY_VIEWS).read()


def stream_trending_score(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute trending scores from the streaming view counts, so a rerun reads only new events."""
    return score_trends(
        stream_daily_product_views(spark, data_dir, warehouse_dir),
        read_products(spark, data_dir),
    )
